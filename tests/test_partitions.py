"""A daily table kept in line with a folder that changes.  The files are made up for the test."""

from __future__ import annotations

import datetime
import shutil

from reelstat.sources.partitions import declare_daily_table, sync_and_count


def test_days_come_and_go(spark, tmp_path):
    def write(day, *files):
        folder = tmp_path / f"day=2020-01-{day:02}"
        folder.mkdir()
        for i, text in enumerate(files):
            (folder / f"{i}.csv").write_text(text)

    write(1, "userId,movieId\n1,2\n")
    write(2, "userId,movieId\n1,2\n \nuserId,movieId\nbroken\n", "userId,movieId\n\r\n5,6\r\n")
    declare_daily_table(spark, "daily_test", str(tmp_path), "c0 STRING, c1 STRING")
    shutil.rmtree(tmp_path / "day=2020-01-01")
    write(3, "userId,movieId\n")
    write(4, "userId,movieId\n7,8\n9,9,9\n")
    found = lambda: {r.day.day: (r.status, r.n_rows) for r in sync_and_count(spark, "daily_test").collect()}
    assert found() == {1: ("removed", 0), 2: ("kept", 4), 3: ("added", 0), 4: ("added", 2)}
    assert found() == {2: ("kept", 4), 3: ("kept", 0), 4: ("kept", 2)}
    assert spark.table("daily_test").where("c0 = '5'").first().day == datetime.date(2020, 1, 2)
