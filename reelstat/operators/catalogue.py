"""Operators over the movie catalogue: years, genres and namesakes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import genre_pieces, release_year


def namesake_titles(movies: DataFrame) -> DataFrame:
    """Exact title strings carried by two or more movie ids, ids ascending."""
    return (movies.groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("n_movies") >= 2))


NAMESAKE_TITLES_SQL = """
SELECT title, count(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids
FROM movies GROUP BY title HAVING count(*) >= 2
"""


def movie_release_year(movies: DataFrame) -> DataFrame:
    """Release year from the ``(YYYY)`` ending each title, null when absent."""
    return movies.select("movie_id", release_year(F.col("title")).alias("year"))


MOVIE_RELEASE_YEAR_SQL = r"""
SELECT movie_id,
       CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)\s*$', 1), '') AS INTEGER) AS year
FROM movies
"""


def genre_membership(movies: DataFrame) -> DataFrame:
    """One row per movie and each distinct genre piece it lists."""
    return movies.select("movie_id", F.explode(genre_pieces(F.col("genres"))).alias("genre"))


GENRE_MEMBERSHIP_SQL = """
SELECT DISTINCT movie_id, trim(g, ' ') AS genre
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies)
WHERE trim(g, ' ') <> ''
"""


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Movies carrying each unordered pair of different genres, genre_a < genre_b.

    Pairs are formed inside each movie's own genre array (a handful of
    pieces), never by joining movies with each other.
    """
    pieces = movies.select("movie_id", F.array_sort(genre_pieces(F.col("genres"))).alias("g"))
    pairs = pieces.select(
        "movie_id",
        F.explode(F.filter(
            F.flatten(F.transform(F.col("g"), lambda a: F.transform(
                F.col("g"), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))))),
            lambda p: p["genre_a"] < p["genre_b"])).alias("p"))
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("n_movies"))


GENRE_PAIR_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT movie_id, trim(x, ' ') AS genre
           FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS x FROM movies)
           WHERE trim(x, ' ') <> '')
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""
