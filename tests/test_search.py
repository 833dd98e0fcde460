"""The catalogue searches against loops over all movies and ratings."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelstat.plans import analytics


def _tables(tables_dir):
    read = lambda name: pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    movies = read("movies")
    by_id = {m["movie_id"]: m for m in movies}
    return movies, [(by_id[r["movie_id"]], r["rating"]) for r in read("ratings") if r["movie_id"] in by_id]


def _found(tables_dir) -> dict[str, Counter]:
    movies, rated = _tables(tables_dir)
    has = lambda movie, *genres: movie["genres"] is not None and all(g in movie["genres"] for g in genres)
    fantastic = [m["title"] for m, r in rated if r == 5.0 and has(m, "Fantasy", "Adventure")]
    return {
        "genre_titles": Counter(m["title"] for m in movies if has(m, "Mystery")),
        "year_titles": Counter(m["title"] for m in movies if "(2018)" in m["title"]),
        "years_titles": Counter(m["title"] for m in movies if "(2016)" in m["title"] or "(2018)" in m["title"]),
        "rated_titles": Counter({m["title"] for m, r in rated if r == 5.0}),
        "genre_rating_titles": Counter(fantastic),
        "genre_rating_titles_distinct": Counter(set(fantastic)),
        "low_rated_titles": Counter(m["title"] for m, r in rated if r == 1.0 or (r == 2.0 and "(1995)" in m["title"])),
        "low_rated_in_year": Counter(m["title"] for m, r in rated if r in (1.0, 2.0) and "(1995)" in m["title"]),
    }


def _title_ratings(tables_dir) -> list[tuple[str, float | None]]:
    pairs = {(m["title"], r) for m, r in _tables(tables_dir)[1]}
    return sorted(pairs, key=lambda p: (p[1] is None, -(p[1] or 0), p[0].encode()))


def all_searches(tables_dir) -> Counter:
    """What the batch of the seven searches returns."""
    found = _found(tables_dir)
    names = ["genre_titles", "year_titles", "years_titles", "rated_titles", "genre_rating_titles", "low_rated_titles"]
    out = Counter({(f"q{i}", title, None): n for i, name in enumerate(names, 1) for title, n in found[name].items()})
    return out + Counter(("q7", *pair) for pair in _title_ratings(tables_dir))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_searches(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "small" else odd_dir
    for name, want in _found(tables_dir).items():
        assert Counter(r.title for r in getattr(analytics, name)(spark, tables_dir).collect()) == want, name
    assert [tuple(r) for r in analytics.title_ratings(spark, tables_dir).collect()] == _title_ratings(tables_dir)
