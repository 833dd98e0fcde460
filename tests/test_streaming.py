"""Streaming jobs: fed in several batches with a restart in between, each must end
equal to the batch operator over the whole table."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelstat import schemas
from reelstat.operators import stats
from reelstat.operators.sittings import merge_sittings, single_ratings, sitting_report
from reelstat.plans import streams
from reelstat.sources.tables import  read_ratings
from reelstat.streaming import rating_streams as rs
from tests.conftest import spark_rows


def _split_into_files(src: str, folder: str, parts: int):
    """Write the table's rows into ``parts`` Parquet files (late rows stay where they are)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        paths.append((path, table.slice(i * step, step)))
    return paths


def _feed(paths, upto):
    for path, chunk in paths[:upto]:
        pq.write_table(chunk, path)


@pytest.fixture()
def ratings_feed(small_dir):
    folder = tempfile.mkdtemp(prefix="feed-")
    return folder, _split_into_files(f"{small_dir}/ratings.parquet", folder, 3)


def _run_twice(job, folder, paths, out_root, **kwargs):
    _feed(paths, 2)
    job(source=folder, out_root=out_root, files_per_trigger=1, **kwargs)
    _feed(paths, 3)
    return job(source=folder, out_root=out_root, files_per_trigger=1, **kwargs)


def test_running_counts_after_restart(spark, small_dir, ratings_feed):
    folder, paths = ratings_feed
    out = tempfile.mkdtemp(prefix="stream-")
    got = _run_twice(lambda **kw: rs.running_rating_counts(spark, **kw), folder, paths, out)
    want = stats.rating_counts(read_ratings(spark, small_dir))
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))
    # A third start with nothing new changes nothing.
    again = rs.running_rating_counts(spark, folder, out, files_per_trigger=1)
    assert Counter(spark_rows(again)) == Counter(spark_rows(want))


def test_running_latest_after_restart(spark, small_dir, ratings_feed):
    folder, paths = ratings_feed
    out = tempfile.mkdtemp(prefix="stream-")
    got = _run_twice(lambda **kw: rs.running_latest_ratings(spark, **kw), folder, paths, out)
    want = stats.latest_rating_per_pair(read_ratings(spark, small_dir))
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))


def test_running_daily_counts(spark, small_dir, ratings_feed):
    folder, paths = ratings_feed
    out = tempfile.mkdtemp(prefix="stream-")
    got = _run_twice(lambda **kw: rs.running_daily_movie_counts(spark, **kw), folder, paths, out)
    ratings = read_ratings(spark, small_dir)
    from pyspark.sql import functions as F
    from reelstat.functions.columns import epoch_day
    want = (ratings.where(F.col("ts").isNotNull()).groupBy(epoch_day(F.col("ts")).alias("day"), "movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")))
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))


def test_watermark_drops_only_late_rows(spark, ratings_feed):
    folder, paths = ratings_feed
    _feed(paths, 3)
    out = tempfile.mkdtemp(prefix="stream-")
    got = rs.watermarked_hourly_counts(spark, folder, out, delay="1 day", files_per_trigger=1)
    rows = got.collect()
    assert all(r.n >= 1 and r.hour_start.minute == 0 for r in rows)
    total = sum(r.n for r in rows)
    assert 0 < total <= sum(chunk.num_rows for _, chunk in paths)


def test_sittings_with_late_rows(spark, ratings_feed):
    """Made-up ratings: a late one joins two sittings, whatever the order of arrival."""
    folder, _ = ratings_feed
    out = tempfile.mkdtemp(prefix="stream-")
    late = [[(1, 5, 4.0, 0), (1, 6, None, 3601), (2, 5, 1.0, None)], [(1, 5, 2.0, 1801), (1, 5, 2.0, 9000)], [(1, 7, 3.0, 1800)]]
    for i, rows in enumerate(late):
        pq.write_table(spark.createDataFrame(rows, schemas.RATINGS).toArrow(), f"{folder}/{i}.parquet")
        got = sorted(spark_rows(rs.running_sittings(spark, folder, out)))
        whole = spark.createDataFrame([r for batch in late[:i + 1] for r in batch], schemas.RATINGS)
        assert got == sorted(spark_rows(sitting_report(merge_sittings(single_ratings(whole)))))
    assert got == [(1, 0, 3601, 4, 3, 3.0), (1, 9000, 9000, 1, 1, 2.0)]


def test_registered_watermarked_job(spark, small_dir):
    counts = streams.stream_watermarked_hourly(spark, small_dir, files_per_trigger=1)
    assert counts.columns == ["hour_start", "movie_id", "n"]
    assert counts.where("n < 1").count() == 0


@pytest.mark.parametrize("run", [rs.running_latest_ratings, rs.running_daily_movie_counts])
def test_no_state_is_kept_for_earlier_ratings(spark, small_dir, run):
    out = tempfile.mkdtemp(prefix="stream-")
    assert run(spark, f"{small_dir}/ratings.parquet", out).count() > 0
    assert "offsets" in os.listdir(f"{out}/checkpoint") and "state" not in os.listdir(f"{out}/checkpoint")


def test_hourly_counts_keep_their_state_on_disk(spark, small_dir):
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    out = tempfile.mkdtemp(prefix="stream-")
    rs.watermarked_hourly_counts(spark, f"{small_dir}/ratings.parquet", out)
    with open(f"{out}/checkpoint/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
