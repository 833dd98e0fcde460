"""Ratings by release year, genre and month with all their subtotals, in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import epoch_day, genre_pieces, release_year


def ratings_rollup(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(level, year, genre, month, n_ratings, n_users, avg_rating).

    Level 3 groups by all three, level 2 by year and genre, level 1 by year,
    level 0 is the total; ``level`` tells their empty columns from groups of
    movies without year or genre and ratings without time.  A rating counts once
    for each genre of its movie at levels 2 and 3, and once at the others, so
    genres may add up to more than their year.

    Ratings move once, to the task of their user.  There each user is marked
    once in every group of every level, so that users can be added up like
    ratings, and only the sums per year, genre and month are left to roll up.
    """
    catalogue = movies.select("movie_id", release_year(F.col("title")).alias("year"), genre_pieces(F.col("genres")).alias("genres"))
    rated = ratings.where("rating is not null").select(
        "movie_id", "user_id", "rating", F.trunc(epoch_day(F.col("ts")), "month").alias("month"))
    by_user = rated.join(catalogue, "movie_id").select("user_id", "year", "genres", "month", "rating").repartition("user_id")
    rows = by_user.select("user_id", "year", "month", "rating", F.posexplode_outer("genres").alias("nth", "genre"))
    once = F.coalesce(F.col("nth"), F.lit(0)) == 0
    own = rows.groupBy("user_id", "year", "genre", "month").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"),
        F.count_if(once).alias("n_once"), F.sum(F.when(once, F.col("rating"))).alias("total_once"))
    before = F.lag(F.struct("year", "genre")).over(Window.partitionBy("user_id").orderBy("year", "genre", "month"))
    own = own.withColumn("before", before)
    new_user = F.col("before").isNull()
    new_in_year = new_user | ~F.col("before.year").eqNullSafe(F.col("year"))
    new_in_genre = new_in_year | ~F.col("before.genre").eqNullSafe(F.col("genre"))
    known = F.col("user_id").isNotNull()
    sums = own.groupBy("year", "genre", "month").agg(
        *(F.sum(c).alias(c) for c in ("n", "total", "n_once", "total_once")),
        F.count_if(known & new_user).alias("users_0"), F.count_if(known & new_in_year).alias("users_1"),
        F.count_if(known & new_in_genre).alias("users_2"), F.count_if(known).alias("users_3"))

    year, genre, month = F.col("year"), F.col("genre"), F.col("month")
    level = 3 - F.grouping(year) - F.grouping(genre) - F.grouping(month)
    count = F.when(level >= 2, F.sum("n")).otherwise(F.sum("n_once"))
    total = F.when(level >= 2, F.sum("total")).otherwise(F.sum("total_once"))
    users = F.when(level == 3, F.sum("users_3")).when(level == 2, F.sum("users_2")).when(
        level == 1, F.sum("users_1")).otherwise(F.sum("users_0"))
    return (sums.groupingSets([[year, genre, month], [year, genre], [year], []], year, genre, month)
            .agg(level.cast("int").alias("level"), count.alias("n_ratings"), users.alias("n_users"), (total / count).alias("avg_rating"))
            .where("n_ratings > 0").select("level", "year", "genre", "month", "n_ratings", "n_users", "avg_rating"))


_ROLLUP_ROWS_SQL = r"""
SELECT r.user_id, r.rating, r.movie_id, m.genres,
       TRY_CAST(nullif(regexp_extract(m.title, '\(([0-9]{4})\)\s*$', 1), '') AS INTEGER) AS year,
       CAST(date_trunc('month', make_timestamp(r.ts * 1000000)) AS DATE) AS month
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL
"""
_BY_GENRE_SQL = f"""
SELECT r.*, g.genre FROM ({_ROLLUP_ROWS_SQL}) r LEFT JOIN (
    SELECT DISTINCT movie_id, trim(unnest(string_split(genres, '|')), ' ') AS genre FROM movies) g
  ON r.movie_id = g.movie_id AND g.genre <> ''
"""
_FIGURES_SQL = "count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating"

RATINGS_ROLLUP_SQL = f"""
SELECT 3 AS level, year, genre, month, {_FIGURES_SQL} FROM ({_BY_GENRE_SQL}) GROUP BY year, genre, month
UNION ALL SELECT 2, year, genre, NULL, {_FIGURES_SQL} FROM ({_BY_GENRE_SQL}) GROUP BY year, genre
UNION ALL SELECT 1, year, NULL, NULL, {_FIGURES_SQL} FROM ({_ROLLUP_ROWS_SQL}) GROUP BY year
UNION ALL SELECT 0, NULL, NULL, NULL, {_FIGURES_SQL} FROM ({_ROLLUP_ROWS_SQL}) HAVING count(*) > 0
"""
