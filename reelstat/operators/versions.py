"""The catalogue as it was: each movie's versions with the time they hold, and ratings joined to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import export_day
from reelstat.operators.joins import join_checked
from reelstat.sources.catalogue_exports import MOVIES_CSV_INGEST_SQL
from reelstat.sources.rating_exports import RATINGS_UPSERT_SQL


def catalogue_versions(movies: DataFrame, incoming: DataFrame) -> DataFrame:
    """(movie_id, title, genres, version_day, starts, ends): when each version of a movie is in force.

    A row of ``movies`` holds from the beginning (``version_day`` null), an
    incoming one (movie_id, title, genres, path, line_no) from the UTC day that
    its path names.  Of several on one day the last line of the last file
    counts.  ``starts`` and ``ends`` are epoch seconds, the end not included.
    """
    arrived = incoming.withColumn("version_day", export_day(F.col("path"))).where("version_day is not null")
    last = arrived.groupBy("movie_id", "version_day").agg(
        F.max(F.struct("path", "line_no", "title", "genres")).alias("last"))
    first = movies.select("movie_id", "title", "genres", F.lit(None).cast("date").alias("version_day"),
                          F.lit(-2 ** 63).cast("long").alias("starts"))
    later = last.select("movie_id", "last.title", "last.genres", "version_day",
                        (F.unix_date("version_day").cast("long") * 86400).alias("starts"))
    next_start = F.lead("starts", 1, 2 ** 63 - 1).over(Window.partitionBy("movie_id").orderBy("starts"))
    return first.unionByName(later).withColumn("ends", next_start)


def as_rated(ratings: DataFrame, versions: DataFrame) -> DataFrame:
    """Ratings with the title, genres and version_day of their movie at the time; null where none was in force.

    At most one version holds at any time, so no rating is repeated.  Versions
    are broadcast after a size check; beyond it a movie with very many
    ratings is split over tasks.
    """
    versions = versions.withColumnRenamed("movie_id", "version_of")
    in_force = (F.col("movie_id") == F.col("version_of")) & (F.col("ts") >= F.col("starts")) & (F.col("ts") < F.col("ends"))
    return join_checked(ratings, versions, in_force, "left").select(*ratings.columns, "title", "genres", "version_day")


RATINGS_AS_OF_CATALOGUE_SQL = f"""
WITH c AS (SELECT movie_id, title, genres, NULL AS day FROM movies UNION ALL
           SELECT movie_id, title, genres, day FROM (
             SELECT *, CAST(regexp_extract(path, 'day=([0-9-]+)', 1) AS DATE) AS day FROM ({MOVIES_CSV_INGEST_SQL}))
           QUALIFY row_number() OVER (PARTITION BY movie_id, day ORDER BY path DESC, line_no DESC) = 1)
SELECT r.*, v.title, v.genres, v.day AS version_day
FROM ({RATINGS_UPSERT_SQL}) r LEFT JOIN c v ON v.movie_id = r.movie_id AND r.ts IS NOT NULL
  AND coalesce(v.day, DATE '0001-01-01') = (
    SELECT max(coalesce(o.day, DATE '0001-01-01')) FROM c o
    WHERE o.movie_id = r.movie_id AND (o.day IS NULL OR epoch(o.day) <= r.ts))
"""
