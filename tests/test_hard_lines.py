"""Export lines that once stopped a whole load, and exports that arrive in parts."""

from __future__ import annotations

from pyspark.sql import functions as F
from reelstat.streaming.rating_streams import read_stream_quarantine, running_export_ingest

SCHEMA = "path string, line_no bigint, line string"
DAY = "incoming/day=2020-01-02/a.csv"

# Made up for the test: odd line ends behind an id, a time and a rating.
RATING_LINES = ["userId,movieId,rating,timestamp\r", "1,2,3.5,100\r", "1 ,2,3.5,100", "1,2,3.5,100\u0085",
                "1,2,3.5 ,100", "1,2,3.5,100\r\r", "4,5,0.5,7"]


def _lines(spark, texts, path=DAY):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], SCHEMA)


def test_stream_keeps_lines_whose_header_comes_in_another_file(spark, tmp_path):
    lines = _lines(spark, ["userId,movieId,rating,timestamp", *[f"{i},2,3.5,100" for i in range(1, 10)], "x,2,3.5,100"])
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    parts = [F.col("line_no") > 7, F.col("line_no").between(1, 3), F.col("line_no").between(4, 7)]
    for part in parts:  # the header arrives in the second run
        lines.where(part).coalesce(1).write.mode("append").parquet(source)
        got = running_export_ingest(spark, source, out, files_per_trigger=1)
    assert sorted(r.user_id for r in got.collect()) == list(range(1, 10))
    assert [(r.line_no, r.reason) for r in read_stream_quarantine(spark, out).collect()] == [(11, "user_id")]
