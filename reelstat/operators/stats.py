"""Counting and profiling operators over the ratings history.

All of them aggregate with partial (map-side) aggregation first, so a movie
that holds a large share of all ratings (the onboarding title) is reduced
inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import HALF_STARS, epoch_day
from reelstat.operators.ranking import top_k


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings rows per movie: duplicates, re-ratings and null ratings all count."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


RATING_COUNTS_SQL = """
SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id
"""


def supported_movies(ratings: DataFrame, min_support: int = 25) -> DataFrame:
    """Movies with at least ``min_support`` ratings rows (inclusive)."""
    return rating_counts(ratings).where(F.col("n_ratings") >= min_support)


SUPPORTED_MOVIES_SQL = """
SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id
HAVING count(*) >= 25
"""


def least_rated(ratings: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` rated movies with the fewest rows, ties by movie id."""
    ranked = top_k(rating_counts(ratings), k, [F.col("n_ratings").asc(), F.col("movie_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "movie_id", "n_ratings")


LEAST_RATED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_ratings, movie_id) AS INTEGER) AS rank, movie_id, n_ratings
FROM (SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id)
QUALIFY rank <= 25
"""


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value; null ratings form their own row."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings GROUP BY rating
"""


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rows, rated rows, distinct raters, mean, lowest and highest rating."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(rating) AS n_rated, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY movie_id
"""


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""


def version_order(*cols):
    """A struct whose maximum picks the current version of a pair.

    Fields compare left to right; each nullable value is preceded by its
    not-null flag so a null ranks below every value.
    """
    fields = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        fields.extend([col.isNotNull(), col])
    return F.struct(*fields)


_NO_TIME = -(2 ** 63)


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Current rating of each (user, movie): greatest ts, then non-null, then higher rating.

    Two hash aggregations instead of one sort-based maximum over a struct:
    the first keeps the highest non-null rating per (pair, ts) (``max``
    ignores nulls, so a rating beats a null at the same time); the second
    takes, per pair, the rating at the greatest ts, a null ts ranking lowest.
    Both reduce map-side before their shuffles.
    """
    t = F.coalesce(F.col("ts"), F.lit(_NO_TIME))
    per_time = ratings.groupBy("user_id", "movie_id", t.alias("_t")).agg(F.max("rating").alias("rating"))
    best = per_time.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "_t").alias("rating"), F.max("_t").alias("_t"))
    return best.select("user_id", "movie_id", "rating",
                       F.when(F.col("_t") != _NO_TIME, F.col("_t")).alias("ts"))


LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) = 1
"""


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows naming a movie missing from the catalogue."""
    return ratings.join(movies.select("movie_id"), "movie_id", "left_anti").select(
        "user_id", "movie_id", "rating", "ts")


ORPHAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""


def duplicate_rating_rows(ratings: DataFrame) -> DataFrame:
    """Exact repeated rows (nulls equal) and their number of copies."""
    return (ratings.groupBy("user_id", "movie_id", "rating", "ts")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) AS copies FROM ratings
GROUP BY ALL HAVING count(*) >= 2
"""


def rating_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One-row data-quality summary of the ratings history.

    Exact copies collapse in a first aggregation on all four columns; the
    catalogue flag is attached to those distinct rows; a second aggregation per
    (user, movie) counts versions; a final global aggregate adds everything up.
    """
    distinct_rows = ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(
        F.count(F.lit(1)).alias("copies"))
    known = movies.select("movie_id", F.lit(True).alias("known"))
    flagged = distinct_rows.join(known, "movie_id", "left")
    on_scale = F.col("rating").isin(HALF_STARS)
    per_pair = flagged.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("rows"),
        F.sum(F.when(F.col("rating").isNull(), F.col("copies")).otherwise(0)).alias("null_rating"),
        F.sum(F.when(F.col("ts").isNull(), F.col("copies")).otherwise(0)).alias("null_ts"),
        F.sum(F.when(F.col("rating").isNotNull() & ~on_scale, F.col("copies")).otherwise(0)).alias("off_scale"),
        F.sum(F.when(F.col("known").isNull(), F.col("copies")).otherwise(0)).alias("orphans"),
    )
    total = per_pair.agg(
        F.sum("rows").alias("n_rows"),
        F.sum("versions").alias("n_distinct"),
        F.count_if(F.col("versions") >= 2).alias("n_rerated_pairs"),
        F.sum("null_rating").alias("n_null_rating"),
        F.sum("null_ts").alias("n_null_ts"),
        F.sum("off_scale").alias("n_off_scale"),
        F.sum("orphans").alias("n_orphans"),
    )
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return total.select(
        z("n_rows").alias("n_rows"),
        (z("n_rows") - z("n_distinct")).alias("n_extra_copies"),
        z("n_rerated_pairs").alias("n_rerated_pairs"),
        z("n_null_rating").alias("n_null_rating"),
        z("n_null_ts").alias("n_null_ts"),
        z("n_off_scale").alias("n_off_scale"),
        z("n_orphans").alias("n_orphans"),
    )


RATING_QUALITY_REPORT_SQL = """
WITH d AS (SELECT user_id, movie_id, rating, ts, count(*) AS copies FROM ratings GROUP BY ALL),
     p AS (SELECT user_id, movie_id FROM d GROUP BY ALL HAVING count(*) >= 2)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM d) AS n_extra_copies,
       (SELECT count(*) FROM p) AS n_rerated_pairs,
       (SELECT count(*) FROM ratings WHERE rating IS NULL) AS n_null_rating,
       (SELECT count(*) FROM ratings WHERE ts IS NULL) AS n_null_ts,
       (SELECT count(*) FROM ratings WHERE rating IS NOT NULL
          AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS n_off_scale,
       (SELECT count(*) FROM ratings r WHERE NOT EXISTS
          (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)) AS n_orphans
"""


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """Rows, distinct raters and mean rating per UTC calendar month of ``ts``."""
    dated = ratings.where(F.col("ts").isNotNull()).withColumn(
        "month", F.trunc(epoch_day(F.col("ts")), "month"))
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )


MONTHLY_RATING_VOLUME_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1
"""


def rating_drift_by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC month of ``ts`` and rating value: rows, their share of the month, and the month's mean.

    Rows without a rating or time are left out.  The ratings are counted per
    month and value once; months are summed up from those few counts.
    """
    counts = (ratings.where("rating is not null and ts is not null")
              .groupBy(F.trunc(epoch_day(F.col("ts")), "month").alias("month"), "rating")
              .agg(F.count("*").alias("n_ratings")))
    month = Window.partitionBy("month")
    total = F.sum("n_ratings").over(month)
    return counts.select("month", "rating", "n_ratings", (F.col("n_ratings") / total).alias("share"),
                         (F.sum(F.col("rating") * F.col("n_ratings")).over(month) / total).alias("avg_rating"))


RATING_DRIFT_BY_MONTH_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, rating
           FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
     m AS (SELECT month, count(*) AS n, avg(rating) AS avg_rating FROM r GROUP BY month)
SELECT r.month, r.rating, count(*) AS n_ratings, count(*) / m.n AS share, m.avg_rating
FROM r JOIN m ON r.month = m.month GROUP BY r.month, r.rating, m.n, m.avg_rating
"""


def movies_without_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies with no ratings row at all (a null rating still counts).

    The ratings are first reduced to their distinct movie ids (map-side), so
    the anti-join's build side is bounded by the number of movies.
    """
    rated = ratings.select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title", "genres")


MOVIES_WITHOUT_RATINGS_SQL = """
SELECT movie_id, title, genres FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
"""
