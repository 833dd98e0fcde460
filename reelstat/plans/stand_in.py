"""Scoring, evaluation and ranking jobs driven by stand-in factors.

The stand-in factors are fixed functions of the ids whose dot products are
exact binary fractions, so these jobs check the scoring, rounding,
evaluation and ranking path exactly, without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import half_star, squared_error
from reelstat.operators import recommend, scoring, splits
from reelstat.sources.tables import read_movies, read_profiles, read_ratings


def score_pairs_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ratings row of a catalogue movie, with its stand-in prediction."""
    scored = scoring.score_with_stand_ins(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))
    return scored.select("user_id", "movie_id", "rating", "prediction")


def eval_pairs_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated rows with rounded stand-in prediction and squared error."""
    scored = scoring.score_with_stand_ins(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))
    return scoring.compare(scored).select("user_id", "movie_id", "rating", "predicted", "sq_err")


def eval_metrics_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, MSE and RMSE of rounded stand-in predictions over all rated rows."""
    scored = scoring.score_with_stand_ins(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))
    return scoring.metrics(scoring.compare(scored))


def profile_eval_metrics_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile user and overall (user_id null): n, MSE, RMSE on the held-out profile half."""
    profiles = read_profiles(spark, tables_dir)
    movies = read_movies(spark, tables_dir)
    flagged = splits.split_profile(profiles)
    factors = scoring.stand_in_movie_factors(movies).select(
        F.col("id").alias("movie_id"), F.col("features").alias("_mf"))
    scored = flagged.join(factors, "movie_id", "left").withColumn(
        "_scored", ~F.col("is_train") & F.col("_mf").isNotNull())
    pred = half_star(scoring.dot(scoring.stand_in_user_vector(F.col("user_id")), F.col("_mf")))
    scored = scored.withColumn("_sq", F.when(F.col("_scored"), squared_error(F.col("rating"), pred)))
    out = scored.rollup("user_id").agg(F.count_if(F.col("_scored")).alias("n"),
                                       F.avg("_sq").alias("mse"))
    return out.select("user_id", F.col("n").cast("bigint"), "mse", F.sqrt("mse").alias("rmse"))


def recommend_fixed_factors(spark: SparkSession, tables_dir: str, k: int = 25,
                            min_support: int = 25) -> DataFrame:
    """Top ``k`` unseen supported movies per profile user by stand-in scores."""
    ratings = read_ratings(spark, tables_dir)
    movies = read_movies(spark, tables_dir)
    profiles = read_profiles(spark, tables_dir)
    candidates = recommend.supported_candidates(ratings, movies, min_support)
    users = profiles.select("user_id").distinct()
    ranked = recommend.recommend_from_factors(
        scoring.stand_in_user_factors(users), scoring.stand_in_movie_factors(movies),
        candidates, profiles.select("user_id", "movie_id"), k)
    return ranked.select("user_id", "rank", "movie_id", "title", "prediction", "n_ratings")


PROFILE_EVAL_METRICS_FIXED_SQL = """
WITH f AS (
  SELECT user_id, movie_id, rating,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY md5('42:' || user_id || ':' || movie_id), movie_id, rating)
           <= ceil(0.5 * count(*) OVER (PARTITION BY user_id)) AS is_train
  FROM profiles),
s AS (
  SELECT f.user_id,
         CASE WHEN NOT f.is_train AND m.movie_id IS NOT NULL THEN
           (f.rating - round((1.0 * (3 + (m.movie_id % 5 - 2) / 2 + (m.movie_id % 64) / 256)
                   + (f.user_id % 3 - 1) * (m.movie_id % 3 - 1)) * 2) / 2) ^ 2 END AS sq
  FROM f LEFT JOIN movies m ON f.movie_id = m.movie_id)
SELECT user_id, count(sq) AS n, avg(sq) AS mse, sqrt(avg(sq)) AS rmse FROM s GROUP BY ROLLUP (user_id)
"""

RECOMMEND_FIXED_FACTORS_SQL = """
WITH s AS (SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id HAVING count(*) >= 25),
     c AS (SELECT s.movie_id, m.title, s.n_ratings FROM s JOIN movies m ON s.movie_id = m.movie_id),
     u AS (SELECT DISTINCT user_id FROM profiles)
SELECT u.user_id,
       CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY p DESC, c.movie_id) AS INTEGER) AS rank,
       c.movie_id, c.title, p AS prediction, c.n_ratings
FROM (SELECT u.user_id, c.movie_id,
             1.0 * (3 + (c.movie_id % 5 - 2) / 2 + (c.movie_id % 64) / 256)
               + (u.user_id % 3 - 1) * (c.movie_id % 3 - 1) AS p
      FROM u CROSS JOIN c
      WHERE NOT EXISTS (SELECT 1 FROM profiles q WHERE q.user_id = u.user_id AND q.movie_id = c.movie_id)) x
JOIN u ON u.user_id = x.user_id JOIN c ON c.movie_id = x.movie_id
QUALIFY rank <= 25
"""
