"""Readers for ratings and catalogue CSV files with one header line per file.

Schemas are fixed at the scan (no inference).  Catalogue titles may hold
commas and doubled quotes; ``quoted=True`` (the default) honours CSV quoting
with ``"`` as both quote and escape character, while ``quoted=False``
splits on every comma, which cuts quoted titles short at their first comma
and shifts the rest of the line into the genres field.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.operators.joins import join_checked
from reelstat.session import ensure_checkpoint_dir

_RAW_MOVIES = "movie_id STRING, title STRING, genres STRING"


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """``userId,movieId,rating,timestamp`` files as typed ratings rows."""
    return (spark.read.schema(schemas.RATINGS).option("header", True).option("mode", "PERMISSIVE")
            .csv(path))


def read_movies_csv(spark: SparkSession, path: str, quoted: bool = True) -> DataFrame:
    """``movieId,title,genres`` files as typed catalogue rows."""
    reader = spark.read.option("header", True)
    if quoted:
        return reader.schema(schemas.MOVIES).option("quote", '"').option("escape", '"').csv(path)
    raw = reader.schema(_RAW_MOVIES).option("quote", "").csv(path)
    return raw.select(F.trim("movie_id").try_cast("bigint").alias("movie_id"), "title", "genres")


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files below ``folder`` as ``path`` (relative to it), ``line_no`` (from 1) and ``line``.

    Only a line feed ends a line.  A large file is read by many tasks: lines
    are numbered within each piece, and the pieces' line counts tell where
    each piece begins.
    """
    ensure_checkpoint_dir(spark)
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    lines = files.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")).checkpoint()
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("file", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "file", "piece", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    root = re.escape(urlparse(folder).path.rstrip("/") + "/")
    # File names come URL-encoded, but with "+" for itself.
    file = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    return join_checked(lines, pieces, ["file", "piece"]).select(
        F.get(F.split(file, root, 2), 1).alias("path"), (F.col("at") + F.col("shift")).alias("line_no"), "line")


def new_user_profile(spark: SparkSession, ratings: list[tuple[int, float]], user_id: int = 0) -> DataFrame:
    """A profile table for one new user from (movie_id, rating) pairs; user 0 is reserved for this."""
    rows = [(user_id, movie_id, float(rating)) for movie_id, rating in ratings]
    return spark.createDataFrame(rows, schemas.PROFILES)
