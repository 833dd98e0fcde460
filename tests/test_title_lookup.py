"""Misspelt titles against a comparison of every search with every name."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pytest

from reelstat.operators.title_lookup import similar_names
from reelstat.plans import analytics
from reelstat.sources.tables import read_movies, read_table


def _name(text: str) -> str:
    text = re.sub(r"\([0-9]{4}\)\s*\Z", "", unicodedata.normalize("NFC", text).lower())
    text = " ".join(text.split())
    return re.sub("^(the|an|a) ", "", text) if re.match("(the|an|a) ", text) else re.sub(r", (the|an|a)\Z", "", text)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _similar(searches, titles):
    names = Counter(map(_name, titles))
    letters = {name: Counter(name) for name in names}
    out = set()
    for search_id, typed in searches:
        typed = _name(typed)
        mine = Counter(typed)
        for name, n in names.items():
            # Two edits change at most two letters on either side.
            if abs(len(name) - len(typed)) <= 2 and (mine - letters[name]).total() <= 2 and _edits(typed, name) <= 2:
                out.add((search_id, name, _edits(typed, name), n))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_finds_every_name_within_two_edits(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "small" else odd_dir
    searches = [tuple(r) for r in read_table(spark, tables_dir, "title_searches").select("search_id", "typed").collect()]
    titles = [r.title for r in read_movies(spark, tables_dir).collect()]
    got = [tuple(r) for r in analytics.misspelt_title_lookup(spark, tables_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == _similar(searches, titles)


def test_short_and_long_names(spark):
    titles = ["", "A", "Up (2009)", "It", "The  Harbor ", "Harbor, The (1999)", "x" * 400 + " (1990)", "Amélie", "The The", "M"]
    typed = ["", " ", "u", "harbr", "HARBOUR", "the harobr", "x" * 398, "x" * 401 + "y", "Amélie", "ab", "abc", "the", "hrrbro"]
    searches = spark.createDataFrame(list(enumerate(typed)), "search_id long, typed string")
    movies = spark.createDataFrame([(t,) for t in titles], "title string")
    assert {tuple(r) for r in similar_names(searches, movies).collect()} == _similar(enumerate(typed), titles)


def test_pieces_are_not_broadcast(spark):
    searches = spark.createDataFrame([(1, "Heat")], "search_id long, typed string")
    movies = spark.createDataFrame([("Heat (1995)",)], "title string")
    plan = similar_names(searches, movies)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
