"""People who liked this movie also liked: movies by their shared fans, without a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.ranking import top_k
from reelstat.operators.recommend import supported_candidates

LIKED_RATING = 4.0


def also_liked(ratings: DataFrame, movies: DataFrame, k: int = 10, min_support: int = 25) -> DataFrame:
    """(movie_id, rank, liked_id, title, n_both, share): the ``k`` movies that share most of a movie's fans.

    A fan gave the movie ``LIKED_RATING`` or more in any row.  ``share`` is the
    number of common fans (``n_both``) among the fans of either movie.  Only
    catalogue movies with ``min_support`` ratings rows take part; movies
    without a common fan are not listed.  Null ratings and ids are no likes.

    The work grows with the square of what each user likes, and is added up
    per pair of movies before it moves.  Movies are joined with themselves
    through their fans, so no user's list has to fit in one row.
    """
    known = supported_candidates(ratings, movies, min_support).select("movie_id", "title")
    likes = ratings.where(F.col("rating") >= LIKED_RATING).join(known, "movie_id", "left_semi").select("user_id", "movie_id").distinct()
    other = likes.select("user_id", F.col("movie_id").alias("liked_id"))
    pairs = likes.join(other, "user_id").where("movie_id < liked_id").groupBy("movie_id", "liked_id").agg(F.count("*").alias("n_both"))
    both_ways = pairs.select("n_both", F.explode(F.array(
        F.struct("movie_id", "liked_id"), F.struct(F.col("liked_id").alias("movie_id"), F.col("movie_id").alias("liked_id")))).alias("pair"))
    fans = likes.groupBy("movie_id").agg(F.count("*").alias("n_fans"))
    shares = (both_ways.select("pair.*", "n_both").join(fans, "movie_id")
              .join(fans.select(F.col("movie_id").alias("liked_id"), F.col("n_fans").alias("n_liked")), "liked_id")
              .withColumn("share", F.col("n_both") / (F.col("n_fans") + F.col("n_liked") - F.col("n_both"))))
    best = top_k(shares, k, [F.col("share").desc(), F.col("liked_id").asc()], by=["movie_id"])
    titles = known.select(F.col("movie_id").alias("liked_id"), "title")
    return best.join(titles, "liked_id").select("movie_id", F.col("rank").cast("int"), "liked_id", "title", "n_both", "share")


ALSO_LIKED_SQL = """
WITH known AS (
  SELECT movie_id, title FROM movies
  WHERE movie_id IN (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(*) >= 25)),
fans AS (
  SELECT movie_id, list(DISTINCT user_id) AS users FROM ratings JOIN known USING (movie_id)
  WHERE rating >= 4 GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS liked_id, len(list_intersect(a.users, b.users)) AS n_both,
         len(a.users) + len(b.users) AS n_sum
  FROM fans a JOIN fans b ON a.movie_id <> b.movie_id)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY n_both / (n_sum - n_both) DESC, liked_id) AS INTEGER) AS rank,
       liked_id, (SELECT title FROM known WHERE known.movie_id = liked_id) AS title, n_both,
       n_both / (n_sum - n_both) AS share
FROM pairs WHERE n_both > 0
QUALIFY rank <= 10
"""
