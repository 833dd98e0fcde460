"""The catalogue searches as DataFrame operators.

Constants are parameters with the values of the everyday searches as defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import contains_all, contains_any


def _year_tag(year: int) -> str:
    return f"({year})"


def genre_titles(movies: DataFrame, genre: str = "Mystery") -> DataFrame:
    """Title of every movie whose genres contain ``genre`` (case-sensitive substring)."""
    return movies.where(F.col("genres").contains(genre)).select("title")


def year_titles(movies: DataFrame, year: int = 2018) -> DataFrame:
    """Title of every movie whose title contains ``(year)``."""
    return movies.where(F.col("title").contains(_year_tag(year))).select("title")


def years_titles(movies: DataFrame, years: Sequence[int] = (2016, 2018)) -> DataFrame:
    """Titles containing ``(Y)`` for any listed year; the list is taken literally."""
    return movies.where(contains_any(F.col("title"), [_year_tag(y) for y in years])).select("title")


def rated_titles(movies: DataFrame, ratings: DataFrame, value: float = 5.0) -> DataFrame:
    """Distinct titles of movies with at least one rating equal to ``value``.

    The matching movie ids are reduced to one row each (map-side) before the
    semi-join, so the join never sees more rows than there are movies.
    """
    hit = ratings.where(F.col("rating") == value).select("movie_id").distinct()
    return movies.join(hit, "movie_id", "left_semi").select("title").distinct()


def genre_rating_titles(movies: DataFrame, ratings: DataFrame,
                        genres: Sequence[str] = ("Fantasy", "Adventure"), value: float = 5.0,
                        distinct: bool = False) -> DataFrame:
    """Titles of movies carrying every listed genre, once per rating equal to ``value``.

    With ``distinct=True`` each title appears once.
    """
    in_genres = movies.where(contains_all(F.col("genres"), genres)).select("movie_id", "title")
    hits = ratings.where(F.col("rating") == value).select("movie_id")
    if distinct:
        return in_genres.join(hits.distinct(), "movie_id", "left_semi").select("title").distinct()
    return hits.join(in_genres, "movie_id").select("title")


def low_rated_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles per rating where ``rating = 1 OR (rating = 2 AND title has (1995))``.

    This is the precedence of the original statement: one-star ratings of
    every year qualify.  The derived ``rating IN (1, 2)`` filter is applied at
    the ratings scan.
    """
    low = ratings.where(F.col("rating").isin(1.0, 2.0)).select("movie_id", "rating")
    joined = low.join(movies.select("movie_id", "title"), "movie_id")
    cond = (F.col("rating") == 1.0) | ((F.col("rating") == 2.0) & F.col("title").contains("(1995)"))
    return joined.where(cond).select("title")


def low_rated_in_year(movies: DataFrame, ratings: DataFrame,
                      values: Sequence[float] = (1.0, 2.0), year: int = 1995) -> DataFrame:
    """Titles per rating in ``values`` given to movies whose title contains ``(year)``."""
    low = ratings.where(F.col("rating").isin(*values)).select("movie_id")
    in_year = movies.where(F.col("title").contains(_year_tag(year))).select("movie_id", "title")
    return low.join(in_year, "movie_id").select("title")


def title_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct (title, rating) pairs, rating descending with nulls last, then title."""
    pairs = ratings.select("movie_id", "rating").distinct()
    joined = pairs.join(movies.select("movie_id", "title"), "movie_id")
    return joined.select("title", "rating").distinct().orderBy(
        F.col("rating").desc_nulls_last(), F.col("title").asc())
