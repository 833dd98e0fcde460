"""Jobs over a folder of tables: read the inputs, run one operator, return its result.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import also_liked as shared_fans
from reelstat.operators import approx, catalogue, genres, recommend, rollup, search, splits, stats, title_lookup
from reelstat.sources.tables import read_movies, read_profiles, read_ratings, read_table


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_counts(read_ratings(spark, tables_dir))


def supported_movies(spark: SparkSession, tables_dir: str, min_support: int = 25) -> DataFrame:
    return stats.supported_movies(read_ratings(spark, tables_dir), min_support)


def least_rated(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    return stats.least_rated(read_ratings(spark, tables_dir), k)


def rating_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_value_histogram(read_ratings(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.movie_rating_stats(read_ratings(spark, tables_dir))


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.user_rating_stats(read_ratings(spark, tables_dir))


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.latest_rating_per_pair(read_ratings(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.orphan_ratings(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


def duplicate_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.duplicate_rating_rows(read_ratings(spark, tables_dir))


def rating_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_quality_report(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


def monthly_rating_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.monthly_rating_volume(read_ratings(spark, tables_dir))


def rating_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_drift_by_month(read_ratings(spark, tables_dir))


def movies_without_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.movies_without_ratings(read_movies(spark, tables_dir), read_ratings(spark, tables_dir))


def namesake_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.namesake_titles(read_movies(spark, tables_dir))


def movie_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.movie_release_year(read_movies(spark, tables_dir))


def genre_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.genre_membership(read_movies(spark, tables_dir))


def genre_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.genre_pair_counts(read_movies(spark, tables_dir))


def genre_top25(spark: SparkSession, tables_dir: str, genre: str = "Mystery", k: int = 25,
                min_support: int = 1) -> DataFrame:
    return genres.genre_top(read_ratings(spark, tables_dir), read_movies(spark, tables_dir),
                            genre, k, min_support)


def genre_title_means(spark: SparkSession, tables_dir: str, genre: str = "Mystery") -> DataFrame:
    return genres.genre_title_means(read_ratings(spark, tables_dir), read_movies(spark, tables_dir), genre)


def genre_top_k_per_genre(spark: SparkSession, tables_dir: str, k: int = 10,
                          min_support: int = 25) -> DataFrame:
    return genres.genre_top_k_per_genre(read_ratings(spark, tables_dir), read_movies(spark, tables_dir),
                                        k, min_support)


def top_rated_by_year(spark: SparkSession, tables_dir: str, k: int = 10, min_support: int = 25) -> DataFrame:
    return genres.top_rated_by_year(read_ratings(spark, tables_dir), read_movies(spark, tables_dir),
                                    k, min_support)


def year_genre_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.year_genre_means(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


def user_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.user_genre_affinity(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_raters(read_ratings(spark, tables_dir))


def approx_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_median_rating(read_ratings(spark, tables_dir))


def approx_rating_quantiles_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_rating_quantiles_per_genre(read_ratings(spark, tables_dir),
                                                    read_movies(spark, tables_dir))


def genre_titles(spark: SparkSession, tables_dir: str, genre: str = "Mystery") -> DataFrame:
    return search.genre_titles(read_movies(spark, tables_dir), genre)


def year_titles(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    return search.year_titles(read_movies(spark, tables_dir), year)


def years_titles(spark: SparkSession, tables_dir: str, years=(2016, 2018)) -> DataFrame:
    return search.years_titles(read_movies(spark, tables_dir), years)


def rated_titles(spark: SparkSession, tables_dir: str, value: float = 5.0) -> DataFrame:
    return search.rated_titles(read_movies(spark, tables_dir), read_ratings(spark, tables_dir), value)


def genre_rating_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.genre_rating_titles(read_movies(spark, tables_dir), read_ratings(spark, tables_dir))


def genre_rating_titles_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.genre_rating_titles(read_movies(spark, tables_dir), read_ratings(spark, tables_dir),
                                      distinct=True)


def low_rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.low_rated_titles(read_movies(spark, tables_dir), read_ratings(spark, tables_dir))


def low_rated_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.low_rated_in_year(read_movies(spark, tables_dir), read_ratings(spark, tables_dir))


def title_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.title_ratings(read_movies(spark, tables_dir), read_ratings(spark, tables_dir))


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.split_ratings(read_ratings(spark, tables_dir))


def split_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.split_profile(read_profiles(spark, tables_dir))


def train_test_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.train_test_union(splits.split_ratings(read_ratings(spark, tables_dir)),
                                   splits.split_profile(read_profiles(spark, tables_dir)))


def unseen_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.unseen_candidates(read_profiles(spark, tables_dir), read_movies(spark, tables_dir))


def cold_start_top25(spark: SparkSession, tables_dir: str, k: int = 25, min_support: int = 25) -> DataFrame:
    return recommend.cold_start(read_ratings(spark, tables_dir), read_movies(spark, tables_dir),
                                read_profiles(spark, tables_dir), k, min_support)


def profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.profile_coverage(read_profiles(spark, tables_dir), read_movies(spark, tables_dir),
                                      read_ratings(spark, tables_dir))


def run_genre_top(spark: SparkSession, ratings_path: str, movies_path: str, n_partitions: int | None = None,
                  genre: str = "Mystery", k: int = 25, min_support: int = 1,
                  out_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The genre baseline as a job: typed scans of the two inputs, the top ``k`` titles.

    ``n_partitions`` sets the shuffle partition count for the run; with
    ``out_path`` (a new folder) the ranking is also written there as Parquet.
    """
    from reelstat import schemas

    if n_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(n_partitions))

    def read(path, schema):
        if fmt == "csv":
            return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
        return spark.read.schema(schema).parquet(path)

    ranked = genres.genre_top(read(ratings_path, schemas.RATINGS), read(movies_path, schemas.MOVIES),
                              genre, k, min_support)
    if out_path:
        ranked.write.parquet(out_path)
        return spark.read.parquet(out_path)
    return ranked


def ratings_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.ratings_rollup(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


def misspelt_title_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_lookup.similar_names(read_table(spark, tables_dir, "title_searches"), read_movies(spark, tables_dir))


def also_liked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_fans.also_liked(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))
