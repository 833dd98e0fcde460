"""Sittings: runs of a user's ratings with no long pause between them.

A sitting is kept as its first and last time and sums, so sittings found in
parts of the ratings merge into those of the whole: two belong together if
they overlap or the pause between them is short enough.  Batches can so be
summed up as they arrive, in any order, and late rows count like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60


def single_ratings(ratings: DataFrame) -> DataFrame:
    """Each rating with a time as a sitting of its own."""
    return ratings.where("ts is not null").select(
        "user_id", F.col("ts").alias("started"), F.col("ts").alias("ended"), F.lit(1).cast("long").alias("n_ratings"),
        F.array("movie_id").alias("movies"), F.coalesce("rating", F.lit(0.0)).alias("rating_sum"),
        F.when(F.isnull("rating"), 0).otherwise(1).cast("long").alias("n_rated"))


def merge_sittings(parts: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """The sittings that ``parts`` make up; a pause of exactly ``gap`` seconds still belongs."""
    earlier = Window.partitionBy("user_id").orderBy("started", "ended").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("user_id").orderBy("started", "ended").rowsBetween(Window.unboundedPreceding, 0)
    new = F.when(F.col("started") > F.max("ended").over(earlier) + gap, 1).otherwise(0)
    return (parts.withColumn("new", new).withColumn("sitting", F.sum("new").over(upto)).groupBy("user_id", "sitting").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n_ratings").alias("n_ratings"),
        F.array_distinct(F.flatten(F.collect_list("movies"))).alias("movies"), F.sum("rating_sum").alias("rating_sum"),
        F.sum("n_rated").alias("n_rated")).drop("sitting"))


def sitting_report(sittings: DataFrame) -> DataFrame:
    return sittings.select("user_id", "started", "ended", "n_ratings", F.size("movies").cast("long").alias("n_movies"),
                           F.try_divide("rating_sum", "n_rated").alias("avg_rating"))


RATING_SESSIONS_SQL = """
WITH r AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800 THEN 0 ELSE 1 END AS new FROM ratings WHERE ts IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
     s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS sitting FROM r)
SELECT user_id, min(ts) AS started, max(ts) AS ended, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating
FROM s GROUP BY user_id, sitting
"""
