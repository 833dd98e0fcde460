"""Ingest jobs: external table, layout merge, upserts, restartable ingest, named-query batch."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelstat.plans import named_queries
from reelstat.sources.tables import read_movies, read_ratings
from tests.test_search import all_searches


def _rows(tables_dir, name):
    return [(r["path"], r["line_no"], r["line"]) for r in pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()]


def _norm(rows):
    return Counter(tuple(round(x, 4) if isinstance(x, float) and not math.isnan(x) else
                         (x.isoformat() if hasattr(x, "isoformat") else x) for x in r) for r in rows)


def _latest(versions):
    """Winner per pair: ts (null lowest), incoming, path, line, rating."""
    best = {}
    for v in versions:
        u, m, r, ts, inc, path, line = v
        key = (ts is not None, ts or 0, inc, path or "", line or 0, r)
        if (u, m) not in best or key > best[(u, m)][0]:
            best[(u, m)] = (key, (u, m, r, ts))
    return [b[1] for b in best.values()]


def test_named_batch_matches_sql_and_guards_outputs(spark, small_dir):
    root = tempfile.mkdtemp(prefix="named-")
    movies, ratings = read_movies(spark, small_dir), read_ratings(spark, small_dir)
    union, failures = named_queries.run_named_queries(spark, movies, ratings, f"{root}/stage", f"{root}/out")
    assert failures == {}
    assert Counter(map(tuple, union.collect())) == all_searches(small_dir)
    with pytest.raises(ValueError):
        named_queries.write_result(movies.select("title"), f"{root}/stage/movies/q1", [f"{root}/stage/movies"])
    # Output folders inside the staged inputs are refused per query; the others still run.
    union, failures = named_queries.run_named_queries(
        spark, movies, ratings, f"{root}/stage2", f"{root}/stage2/movies/results", names=["q1", "q7"])
    assert set(failures) == {"q1", "q7"}


def test_named_batch_over_existing_files(spark, small_dir):
    out = tempfile.mkdtemp(prefix="named-")
    union, failures = named_queries.run_on_locations(
        spark, f"{small_dir}/movies.parquet", f"{small_dir}/ratings.parquet", out)
    assert failures == {}
    assert Counter(map(tuple, union.collect())) == all_searches(small_dir)
    _, failures = named_queries.run_on_locations(
        spark, f"{small_dir}/movies.parquet", f"{small_dir}/ratings.parquet",
        f"{small_dir}/ratings.parquet/results", names=["q4"])
    assert set(failures) == {"q4"} and "inside input" in failures["q4"]
