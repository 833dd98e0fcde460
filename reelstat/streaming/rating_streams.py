"""Structured Streaming jobs over arriving ratings and export lines.

State lives in each query's checkpoint folder (below the shared folder), so
a stopped query restarts where it left off.  Aggregates run in ``update``
mode: each micro-batch appends the new values of the keys it changed, and a
read takes the latest batch of each key, so a batch written twice after a stop
changes nothing.  Every job here runs to the end of the available input
(``availableNow``) and returns its table as a batch DataFrame; the same
functions serve a continuously running query with another trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import schemas
from reelstat.functions.columns import epoch_day
from reelstat.operators.ranking import top_k
from reelstat.operators.sittings import GAP_SECONDS, merge_sittings, single_ratings, sitting_report
from reelstat.operators.stats import latest_rating_per_pair
from reelstat.sources import rating_exports
from reelstat.sources.staging import append_batch, newest_rows, read_if_written


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file source watches a folder; given as a glob, the same path may name a
    single Parquet file or a folder of files that keeps growing.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def ratings_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RATINGS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(exact_glob(path))


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Without these, every write first looks its key up to count the keys, and every batch uploads whole files of state.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large keyed state (one entry per hour and movie) in RocksDB on local disk.

    The default state store holds every key in executor memory.  A provider
    the session already names is left alone; the choice is recorded in each
    query's checkpoint, so a restarted query keeps the provider it began with.
    """
    if spark.conf.get(_STATE_PROVIDER, None) in (None, "",
                                                 "org.apache.spark.sql.execution.streaming.state."
                                                 "HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    for name, value in _ROCKSDB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _run_updates(changes: DataFrame, out_root: str, keys: list[str]) -> DataFrame:
    """Run an aggregate in update mode; returns the current row of every key."""
    table = f"{out_root}/table"
    _run(changes.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: append_batch(rows, table, batch_id)),
         f"{out_root}/checkpoint")
    schema = T.StructType([*changes.schema, T.StructField("batch", T.LongType())])
    return newest_rows(read_if_written(changes.sparkSession, table, schema), keys)


def _run_parts(rows: DataFrame, summary: Callable[[DataFrame], DataFrame], out_root: str) -> DataFrame:
    """Append the summary of every batch to a table; returns its rows, each with its ``batch``.

    The rows of a batch that was written twice after a stop stand there twice.
    """
    table = f"{out_root}/table"
    _run(rows.writeStream.foreachBatch(lambda batch, batch_id: append_batch(summary(batch), table, batch_id)), f"{out_root}/checkpoint")
    schema = summary(rows.sparkSession.createDataFrame([], rows.schema)).schema
    return read_if_written(rows.sparkSession, table, T.StructType([*schema, T.StructField("batch", T.LongType())]))


def running_rating_counts(spark: SparkSession, source: str, out_root: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Per-movie ratings rows, kept current as rows arrive."""
    counts = ratings_stream(spark, source, files_per_trigger).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"))
    return _run_updates(counts, out_root, ["movie_id"])


def running_latest_ratings(spark: SparkSession, source: str, out_root: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Current rating per (user, movie) whatever the arrival order: greatest ts, then
    non-null rating, then higher rating.

    Each batch appends its own latest ratings; reading takes the latest of
    all batches, so no pair is looked up when a new rating arrives.
    """
    parts = _run_parts(ratings_stream(spark, source, files_per_trigger), latest_rating_per_pair, out_root)
    return latest_rating_per_pair(parts)


def running_daily_movie_counts(spark: SparkSession, source: str, out_root: str,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC day of ``ts`` and movie: rows and mean rating; late rows update their day.

    Each batch appends the sums of its days; reading adds up those of all
    batches, so nothing is dropped and nothing waits in memory for late rows.
    """
    def daily(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("ts").isNotNull()).groupBy(epoch_day(F.col("ts")).alias("day"), "movie_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_rated"))

    parts = _run_parts(ratings_stream(spark, source, files_per_trigger), daily, out_root)
    return (parts.dropDuplicates(["day", "movie_id", "batch"]).groupBy("day", "movie_id")
            .agg(F.sum("n").alias("n"), (F.sum("rating_sum") / F.sum("n_rated")).alias("avg_rating")))


def running_sittings(spark: SparkSession, source: str, out_root: str, gap: int = GAP_SECONDS,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Sittings of every user, right after each batch however late its rows are.

    Each batch appends the sittings within itself; reading merges those of all
    batches, so nothing waits in memory for late rows.
    """
    table = f"{out_root}/table"
    _run(ratings_stream(spark, source, files_per_trigger).writeStream.foreachBatch(
        lambda rows, batch_id: append_batch(merge_sittings(single_ratings(rows), gap), table, batch_id)),
        f"{out_root}/checkpoint")
    parts = read_if_written(spark, table, "user_id long, started long, ended long, n_ratings long, movies array<long>, "
                                          "rating_sum double, n_rated long, batch long")
    return sitting_report(merge_sittings(parts.dropDuplicates(["batch", "user_id", "started"]), gap))


def running_genre_top(spark: SparkSession, source: str, movies: DataFrame, out_root: str,
                      genre: str = "Mystery", k: int = 25, min_support: int = 1,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Genre top ``k`` titles by mean rating, recomputed from running per-title sums."""
    in_genre = movies.where(F.col("genres").contains(genre)).select("movie_id", "title")
    rated = ratings_stream(spark, source, files_per_trigger).where(F.col("rating").isNotNull())
    per_title = rated.join(in_genre, "movie_id").groupBy("title").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        means = batch.where(F.col("n_ratings") >= min_support).select(
            "title", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"), "n_ratings")
        ranked = top_k(means, k, [F.col("avg_rating").desc(), F.col("title").asc()])
        append_batch(ranked.select(F.col("rank").cast("int"), "title", "avg_rating", "n_ratings"), f"{out_root}/table", batch_id)

    _run(per_title.writeStream.outputMode("complete").foreachBatch(sink), f"{out_root}/checkpoint")
    rankings = read_if_written(spark, f"{out_root}/table", "rank int, title string, avg_rating double, n_ratings long, batch long")
    last = rankings.agg(F.max("batch")).first()[0]
    return rankings.where(F.col("batch") == last).drop("batch").distinct()


def watermarked_hourly_counts(spark: SparkSession, source: str, out_root: str, delay: str = "1 day",
                              files_per_trigger: int | None = None) -> DataFrame:
    """Hourly ratings per movie by event time; rows later than the watermark are dropped.

    Windows are emitted once the watermark passes their end (append mode) to
    a file sink, whose own log makes the output exactly-once.  Until then each
    hour and movie is an entry of the state, so it is kept in RocksDB.
    """
    use_disk_backed_state(spark)
    timed = ratings_stream(spark, source, files_per_trigger).where(F.col("ts").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds("ts"))
    hourly = (timed.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", "1 hour"), "movie_id")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("hour_start"), "movie_id", "n"))
    _run(hourly.writeStream.outputMode("append").format("parquet").option("path", f"{out_root}/table"),
         f"{out_root}/checkpoint")
    return spark.read.schema("hour_start timestamp, movie_id bigint, n bigint").parquet(f"{out_root}/table")


def running_export_ingest(spark: SparkSession, source: str, out_root: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Parse export lines as they land; valid rows and quarantined lines go to two tables.

    An export may arrive over several micro-batches: header lines are kept in a
    table of their own, and lines whose header has not come yet are carried
    from batch to batch until it does.  A line's place (path, line_no) is the
    key of all tables, so a batch written twice after a stop changes nothing.
    """
    reader = spark.readStream.schema(schemas.EXPORT_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(exact_glob(source))
    columns = ["path", "line_no", "line"]

    def earlier(name: str, condition) -> DataFrame:
        rows = read_if_written(spark, f"{out_root}/{name}", "path string, line_no long, line string, batch long")
        return rows.where(condition).select(columns).distinct()

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Batches after this one may exist when it is replayed; only those before it count.
        is_header = F.col("line_no") == 1
        lines = batch.select(columns)
        known = earlier("headers", F.col("batch") < batch_id).unionByName(lines.where(is_header))
        append_batch(lines.where(is_header), f"{out_root}/headers", batch_id)
        body = lines.where(~is_header).unionByName(earlier("waiting", F.col("batch") == batch_id - 1))
        append_batch(body.join(known.select("path"), "path", "left_anti").select(columns), f"{out_root}/waiting", batch_id)
        parsed = rating_exports.parse_rating_lines(body.unionByName(known))
        append_batch(rating_exports.valid_ratings(parsed), f"{out_root}/ratings", batch_id)
        append_batch(rating_exports.quarantined_ratings(parsed), f"{out_root}/quarantine", batch_id)

    _run(lines.writeStream.foreachBatch(sink), f"{out_root}/checkpoint")
    return read_stream_ingest(spark, out_root)


def read_stream_ingest(spark: SparkSession, out_root: str) -> DataFrame:
    return read_if_written(spark, f"{out_root}/ratings", schemas.INGESTED_RATINGS).drop("batch").dropDuplicates(["path", "line_no"])


def read_stream_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return read_if_written(spark, f"{out_root}/quarantine", schemas.QUARANTINE).drop("batch").dropDuplicates(["path", "line_no"])


DAILY_MOVIE_COUNTS_SQL = """
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, movie_id, count(*) AS n, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2
"""
