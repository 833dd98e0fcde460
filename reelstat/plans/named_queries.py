"""Run the seven named catalogue queries as a batch.

The catalogue and ratings are declared as named tables over their own
files (or staged from DataFrames); each search runs on them and its result is written, with a header, to its own folder.  An output folder inside an input table's location is refused (a
later scan of that table would read the results as input).  One failing
query is reported and does not stop the others.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import search
from reelstat.session import fresh_work_dir
from reelstat import schemas
from reelstat.sources.staging import inside, register_table, stage_table
from reelstat.sources.tables import table_path

log = logging.getLogger(__name__)

# Each search takes the staged movies and ratings.
NAMED_QUERIES = {
    "q1": lambda movies, ratings: search.genre_titles(movies),
    "q2": lambda movies, ratings: search.year_titles(movies),
    "q3": lambda movies, ratings: search.years_titles(movies),
    "q4": search.rated_titles,
    "q5": search.genre_rating_titles,
    "q6": search.low_rated_titles,
    "q7": search.title_ratings,
}

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_result(df: DataFrame, out: str, inputs: list[str]) -> None:
    """Write a query result as CSV with a header to a new folder, refusing locations inside an input."""
    for location in inputs:
        if inside(out, location):
            raise ValueError(f"output {out} lies inside input table location {location}")
    df.write.options(**CSV_OPTIONS).csv(out)


def read_result(spark: SparkSession, out: str, name: str) -> DataFrame:
    schema = "title string, rating double" if name == "q7" else "title string"
    df = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(out)
    if name != "q7":
        df = df.withColumn("rating", F.lit(None).cast("double"))
    return df.select(F.lit(name).alias("query"), "title", "rating")


def run_named_queries(spark: SparkSession, movies: DataFrame, ratings: DataFrame, stage_root: str,
                      out_root: str, names: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Stage both DataFrames as Parquet tables below ``stage_root`` and run the batch."""
    movies_loc, ratings_loc = f"{stage_root}/movies", f"{stage_root}/ratings"
    tag = uuid.uuid4().hex[:8]
    stage_table(spark, movies, f"staged_movies_{tag}", movies_loc)
    stage_table(spark, ratings, f"staged_ratings_{tag}", ratings_loc)
    return run_on_tables(spark, tag, movies_loc, ratings_loc, out_root, names)


def run_on_locations(spark: SparkSession, movies_loc: str, ratings_loc: str, out_root: str,
                     names: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Declare tables over the inputs' own Parquet files (no copy) and run the batch."""
    tag = uuid.uuid4().hex[:8]
    register_table(spark, f"staged_movies_{tag}", movies_loc, schema=schemas.MOVIES)
    register_table(spark, f"staged_ratings_{tag}", ratings_loc, schema=schemas.RATINGS)
    return run_on_tables(spark, tag, movies_loc, ratings_loc, out_root, names)


def run_on_tables(spark: SparkSession, tag: str, movies_loc: str, ratings_loc: str, out_root: str,
                  names: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Run each query on the declared tables and write it to ``out_root/<name>``.

    Returns the union of the written results (tagged by query, rating only
    for q7) and a dict of failures by query name.
    """
    failures: dict[str, str] = {}
    written = []
    for name in names or list(NAMED_QUERIES):
        out = f"{out_root}/{name}"
        try:
            result = NAMED_QUERIES[name](spark.table(f"staged_movies_{tag}"), spark.table(f"staged_ratings_{tag}"))
            write_result(result, out, [movies_loc, ratings_loc])
            written.append(read_result(spark, out, name))
        except Exception as exc:
            log.error("named query %s failed: %s", name, exc)
            failures[name] = str(exc)
    union = spark.createDataFrame([], "query string, title string, rating double")
    for df in written:
        union = union.unionByName(df)
    return union, failures


def named_queries_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_work_dir(spark, "named_queries")
    """All seven results; raises after the last query if any failed, naming them."""
    union, failures = run_on_locations(spark, table_path(tables_dir, "movies"), table_path(tables_dir, "ratings"),
                                       f"{root}/results")
    if failures:
        raise RuntimeError(f"named queries failed: {failures}; results of the others are in {root}/results")
    return union
