"""Tables partitioned by day over folders that others fill and empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def declare_daily_table(spark: SparkSession, name: str, location: str, columns: str) -> None:
    """Declare a CSV table over ``location``/day=YYYY-MM-DD/, with the days that are there now.

    Every comma separates fields; the first line of each file is its header.
    """
    spark.sql(f"CREATE TABLE {name} ({columns}, day DATE) USING csv OPTIONS (header 'true', quote '') "
              f"PARTITIONED BY (day) LOCATION '{location}'")
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def _listed_days(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"SHOW PARTITIONS {name}").select(F.to_date(F.split_part("partition", F.lit("="), F.lit(2))).alias("day"))


def sync_days(spark: SparkSession, name: str) -> DataFrame:
    """Bring the table's list of days in line with its folder; returns (day, status).

    ``status`` is 'added', 'removed' or 'kept'.  Only folder names are read.
    """
    before = _listed_days(spark, name).withColumn("before", F.lit(True))
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    after = _listed_days(spark, name).withColumn("after", F.lit(True))
    return before.join(after, "day", "full").select(
        "day", F.when(F.isnull("after"), "removed").when(F.isnull("before"), "added").otherwise("kept").alias("status"))


def sync_and_count(spark: SparkSession, name: str) -> DataFrame:
    """(day, status, n_rows): ``sync_days`` with the rows that the table then has for each day."""
    days = sync_days(spark, name)
    rows = spark.table(name).groupBy("day").agg(F.count("*").alias("n_rows"))
    return days.join(rows, "day", "left").fillna(0, ["n_rows"])
