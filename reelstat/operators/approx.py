"""Approximate distinct counts and rating quantiles.

Distinct raters use HyperLogLog sketches, merged map-side.  A sketch stays
small while its movie has few raters and has a fixed size from then on, and
tasks with many movies sort them instead of holding all their sketches.  Quantiles of ratings are read from
per-value histograms: the rating scale has few distinct values, so the
ratings collapse to one row per (movie, value) before any shuffle, and the
chosen quantile is always a rating value that occurs, with no rank error
at all (well inside the 1% the estimates promise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import genre_pieces


# Sketches of 2^14 registers have a relative standard error of 0.8 %.
SKETCH_BITS = 14


def approx_distinct_raters(ratings: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct users per movie, from a HyperLogLog sketch of ``2^sketch_bits`` registers."""
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).cast("double").alias("n_users_approx"))


def _histogram_quantiles(hist: DataFrame, key: str, probs: dict[str, float]) -> DataFrame:
    """Lower quantiles from a (key, value, n) histogram.

    For each probability p the answer is the smallest value whose cumulative
    count reaches p * total.  The window holds one row per distinct value of
    a key, not one per rating.
    """
    w_cum = Window.partitionBy(key).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(key)
    cum = hist.withColumn("cum", F.sum("n").over(w_cum)).withColumn("total", F.sum("n").over(w_all))
    aggs: list[Column] = [F.first("total").alias("n")]
    for name, p in probs.items():
        aggs.append(F.min(F.when(F.col("cum") >= F.lit(p) * F.col("total"), F.col("value"))).alias(name))
    return cum.groupBy(key).agg(*aggs)


def approx_median_rating(ratings: DataFrame) -> DataFrame:
    """Median rating of each movie with at least one non-null rating."""
    hist = (ratings.where(F.col("rating").isNotNull())
            .groupBy("movie_id", F.col("rating").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))
    q = _histogram_quantiles(hist, "movie_id", {"median_approx": 0.5})
    return q.select("movie_id", F.col("n").cast("bigint").alias("n_rated"), "median_approx")


def approx_rating_quantiles_per_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Quartiles of the ratings given to each genre's movies."""
    per_movie = (ratings.where(F.col("rating").isNotNull())
                 .groupBy("movie_id", F.col("rating").alias("value"))
                 .agg(F.count(F.lit(1)).alias("n")))
    membership = movies.select("movie_id", F.explode(genre_pieces(F.col("genres"))).alias("genre"))
    hist = per_movie.join(membership, "movie_id").groupBy("genre", "value").agg(
        F.sum("n").alias("n"))
    q = _histogram_quantiles(hist, "genre", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return q.select("genre", F.col("n").cast("bigint").alias("n"), "q25", "q50", "q75")
