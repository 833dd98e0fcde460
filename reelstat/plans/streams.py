"""Streaming jobs over a folder of tables: stream the table's files to the end and
return the sink.  ``files_per_trigger`` bounds a micro-batch; by default it takes all waiting files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.session import fresh_work_dir
from reelstat.sources.tables import read_movies, table_path
from reelstat.streaming import rating_streams as rs


def stream_rating_counts(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return rs.running_rating_counts(spark, table_path(tables_dir, "ratings"),
                                    fresh_work_dir(spark, "stream_rating_counts"), files_per_trigger=files_per_trigger)


def stream_latest_ratings(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return rs.running_latest_ratings(spark, table_path(tables_dir, "ratings"),
                                     fresh_work_dir(spark, "stream_latest_ratings"), files_per_trigger=files_per_trigger)


def stream_daily_movie_counts(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return rs.running_daily_movie_counts(spark, table_path(tables_dir, "ratings"),
                                         fresh_work_dir(spark, "stream_daily_movie_counts"), files_per_trigger=files_per_trigger)


def stream_genre_top25(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return rs.running_genre_top(spark, table_path(tables_dir, "ratings"), read_movies(spark, tables_dir),
                                fresh_work_dir(spark, "stream_genre_top25"), files_per_trigger=files_per_trigger)


def stream_watermarked_hourly(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return rs.watermarked_hourly_counts(spark, table_path(tables_dir, "ratings"),
                                        fresh_work_dir(spark, "stream_watermarked_hourly"), files_per_trigger=files_per_trigger)


def stream_ingest_rating_lines(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return rs.running_export_ingest(spark, table_path(tables_dir, "rating_lines"),
                                    fresh_work_dir(spark, "stream_ingest_rating_lines"), files_per_trigger=files_per_trigger)


def rating_sessions(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return rs.running_sittings(spark, table_path(tables_dir, "ratings"), fresh_work_dir(spark, "rating_sessions"),
                               files_per_trigger=files_per_trigger)
