"""Films listed under several ids, merged under the lowest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import release_year
from reelstat.operators.joins import join_checked
from reelstat.operators.title_lookup import plain_title


def film_name(title: Column) -> Column:
    """The plain title with an article at its end moved to the front."""
    return F.regexp_replace(plain_title(title), r"^(.*), (the|an|a)\z", "$2 $1")


def given_up_ids(movies: DataFrame) -> DataFrame:
    """(movie_id, kept_id) of every movie with the name and year of one with a lower id; without a year, none.

    Repeated ids count once; null ids and titles are never merged.
    """
    films = movies.select("movie_id", film_name(F.col("title")).alias("name"), release_year(F.col("title")).alias("year")).where(
        "movie_id is not null and name is not null and year is not null")
    kept = films.groupBy("name", "year").agg(F.min("movie_id").alias("kept_id"))
    return films.join(kept, ["name", "year"]).where("movie_id > kept_id").groupBy("movie_id").agg(F.min("kept_id").alias("kept_id"))


def under_kept_ids(rows: DataFrame, given_up: DataFrame) -> DataFrame:
    """All ``rows`` in their columns, with ids that were given up replaced by those kept."""
    found = join_checked(rows, given_up, "movie_id", "left")
    return found.withColumn("movie_id", F.coalesce("kept_id", "movie_id")).select(*rows.columns)


def merged_films(movies: DataFrame, given_up: DataFrame, ratings: DataFrame) -> DataFrame:
    """(movie_id, title, genres, merged_ids, n_ratings, n_users, avg_rating) of every kept movie.

    ``ratings`` are those under kept ids; rows without a value count, but not in the mean.
    """
    merged = given_up.groupBy(F.col("kept_id").alias("movie_id")).agg(F.array_sort(F.collect_list("movie_id")).alias("merged_ids"))
    # Counted per user first, so a movie that everyone rates is no burden on one task.
    users = ratings.groupBy("movie_id", "user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("rated"))
    counts = users.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"), F.count("user_id").alias("n_users"), (F.sum("total") / F.sum("rated")).alias("avg_rating"))
    zero = F.lit(0).cast("long")
    return (movies.select("movie_id", "title", "genres").join(given_up, "movie_id", "left_anti")
            .join(merged, "movie_id", "left").join(counts, "movie_id", "left")
            .select("movie_id", "title", "genres", F.coalesce("merged_ids", F.array().cast("array<long>")).alias("merged_ids"),
                    F.coalesce("n_ratings", zero).alias("n_ratings"), F.coalesce("n_users", zero).alias("n_users"), "avg_rating"))


MERGED_FILMS_SQL = r"""
WITH named AS (
  SELECT *, CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)\s*$', 1), '') AS INTEGER) AS year,
         trim(regexp_replace(regexp_replace(lower(nfc_normalize(title)), '\([0-9]{4}\)\s*$', ''), '\s+', ' ', 'g')) AS plain
  FROM movies),
films AS (
  SELECT *, min(movie_id) OVER (PARTITION BY year, CASE
           WHEN year IS NULL THEN CAST(movie_id AS VARCHAR)
           WHEN plain LIKE '%, the' THEN 'the ' || plain[:-6]
           WHEN plain LIKE '%, an' THEN 'an ' || plain[:-5]
           WHEN plain LIKE '%, a' THEN 'a ' || plain[:-4] ELSE plain END) AS kept_id
  FROM named),
counts AS (
  SELECT kept_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
  FROM ratings JOIN films USING (movie_id) GROUP BY kept_id)
SELECT k.movie_id, k.title, k.genres,
       COALESCE((SELECT list_sort(list(m.movie_id)) FROM films m WHERE m.kept_id = k.movie_id AND m.movie_id > k.movie_id), []) AS merged_ids,
       COALESCE(n_ratings, 0) AS n_ratings, COALESCE(n_users, 0) AS n_users, avg_rating
FROM films k LEFT JOIN counts ON counts.kept_id = k.movie_id
WHERE k.movie_id = k.kept_id
"""
