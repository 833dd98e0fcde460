"""Laws of splits, approximate aggregates and the genre job."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelstat.operators import approx, splits
from reelstat.plans import analytics
from reelstat.sources.tables import read_movies, read_profiles, read_ratings
from tests.conftest import spark_rows


def test_ratings_split_keeps_pairs_together(spark, odd_dir):
    flagged = splits.split_ratings(read_ratings(spark, odd_dir))
    mixed = flagged.groupBy("user_id", "movie_id").agg(F.countDistinct("is_train").alias("sides")).where(
        "sides > 1").count()
    assert mixed == 0
    share = flagged.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert 0.75 < share < 0.85


def test_profile_split_is_exact_half(spark, odd_dir):
    rows = splits.split_profile(read_profiles(spark, odd_dir)).collect()
    per_user = defaultdict(lambda: [0, 0])
    for r in rows:
        per_user[r.user_id][0] += 1
        per_user[r.user_id][1] += int(r.is_train)
    assert all(train == math.ceil(n / 2) for n, train in per_user.values())


def _ratings_by_movie(tables_dir):
    by_movie = defaultdict(list)
    for r in pq.read_table(f"{tables_dir}/ratings.parquet").to_pylist():
        by_movie[r["movie_id"]].append(r)
    return by_movie


def test_approx_distinct_raters_within_bound(spark, odd_dir):
    exact = {m: len({r["user_id"] for r in rows}) for m, rows in _ratings_by_movie(odd_dir).items()}
    got = {r.movie_id: r.n_users_approx for r in approx.approx_distinct_raters(read_ratings(spark, odd_dir)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_distinct_raters_do_not_hold_the_sketches_of_all_movies(spark, odd_dir):
    found = approx.approx_distinct_raters(read_ratings(spark, odd_dir))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Unlike HashAggregate, this one sorts as soon as a task has many keys.
    assert " ObjectHashAggregate(" in plan and " HashAggregate(" not in plan


def test_approx_median_rank_bound(spark, odd_dir):
    got = {r.movie_id: r for r in approx.approx_median_rating(read_ratings(spark, odd_dir)).collect()}
    for m, rows in _ratings_by_movie(odd_dir).items():
        vals = [r["rating"] for r in rows if r["rating"] is not None]
        if not vals:
            assert m not in got
            continue
        v = got[m].median_approx
        assert got[m].n_rated == len(vals) and v in vals
        assert sum(x < v for x in vals) <= 0.51 * len(vals)
        assert sum(x <= v for x in vals) >= 0.49 * len(vals)


def test_genre_quartiles_rank_bound(spark, small_dir):
    movies = {r["movie_id"]: r["genres"] for r in pq.read_table(f"{small_dir}/movies.parquet").to_pylist()}
    per_genre = defaultdict(list)
    for r in pq.read_table(f"{small_dir}/ratings.parquet").to_pylist():
        g = movies.get(r["movie_id"])
        if r["rating"] is None or g is None:
            continue
        for piece in {p.strip(" ") for p in g.split("|")} - {""}:
            per_genre[piece].append(r["rating"])
    got = approx.approx_rating_quantiles_per_genre(read_ratings(spark, small_dir), read_movies(spark, small_dir))
    rows = {r.genre: r for r in got.collect()}
    assert set(rows) == set(per_genre)
    for genre, vals in per_genre.items():
        for p, v in ((0.25, rows[genre].q25), (0.5, rows[genre].q50), (0.75, rows[genre].q75)):
            assert sum(x < v for x in vals) <= (p + 0.01) * len(vals)
            assert sum(x <= v for x in vals) >= (p - 0.01) * len(vals)


def test_genre_job_with_paths(spark, small_dir):
    out = tempfile.mkdtemp(prefix="genre-") + "/top"
    got = analytics.run_genre_top(spark, f"{small_dir}/ratings.parquet", f"{small_dir}/movies.parquet",
                                  n_partitions=4, out_path=out)
    want = analytics.genre_top25(spark, small_dir)
    assert sorted(spark_rows(got)) == sorted(spark_rows(want))
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_profile_split_with_hot_user_matches_brute_force(spark):
    import hashlib
    import random
    rnd = random.Random(3)
    # A made-up profile table: one user with thousands of stated ratings, a few small users.
    rows = [(1, m, float(rnd.randint(1, 10)) / 2) for m in range(1, 3001)]
    rows += rows[:40]  # exact copies
    rows += [(2, 7, 4.0), (2, 7, 3.0), (2, 9, 1.0), (3, 5, 2.5)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    got = Counter((r.user_id, r.movie_id, r.rating, r.is_train) for r in splits.split_profile(df).collect())
    want = Counter()
    by_user = defaultdict(list)
    for u, m, r in rows:
        by_user[u].append((hashlib.md5(f"42:{u}:{m}".encode()).hexdigest(), m, r))
    for u, items in by_user.items():
        items.sort()
        k = math.ceil(0.5 * len(items))
        for i, (_, m, r) in enumerate(items):
            want[(u, m, r, i < k)] += 1
    assert got == want


def test_unseen_candidates_are_found_without_moving_pairs(spark, odd_dir):
    pairs = splits.unseen_candidates(read_profiles(spark, odd_dir), read_movies(spark, odd_dir))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    # An anti-join on both ids would send every pair through a shuffle once profiles are too large to broadcast.
    assert "LeftAnti" not in plan
