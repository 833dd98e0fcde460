"""Near duplicates, repeated passages, benchmark overlap and quality rules against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import benchmark_overlap, near_duplicates, repeated_passages
from reelstat.llm.benchmark_overlap import find_overlaps
from reelstat.llm.components import components
from reelstat.llm.line_frequency import judge_documents, remove_frequent_lines
from reelstat.llm.near_duplicates import link_documents
from reelstat.llm.repeated_passages import deal_windows, remove_repeats
from reelstat.llm.words import find_words, run_hashes

DOCS = "doc_id long, text string, lang string, n_words string, component_id string"


def _texts() -> list[str | None]:
    """Copies, near copies, shared passages, repeated lines, and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("a", "é", "i", "OR", "un")]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base = words(60), words(300)
    out: list[str | None] = [None, "", "   \n\t", "one", "One two  three", "one two three", "x" * 5000]
    for i in range(60):
        text = words(rng.randrange(5, 250))
        if i % 3 == 0:
            at = rng.randrange(len(text))
            text[at:at] = passage
        out.append((" " if i % 2 else "\n").join(text))
    for i in range(40):
        text = list(base)
        for _ in range(i):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        out.append(" ".join(text))
    return [*out, out[20], out[20], " ".join(words(13) * 4), " ".join(base).upper()]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts(), start=5))


@pytest.fixture(scope="module")
def docs(spark, rows):
    odd = [(None, "a row without id " * 9), (None, None)]
    return spark.createDataFrame([(i, t, "en", "7", "x") for i, t in [*rows, *odd]], DOCS).repartition(5)


def _words(text):
    return (text or "").encode().split()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("block", [1000, 7])
def test_near_duplicates(docs, rows, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)

    def shingles(text):
        w = _words(_lower(text))
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = {(a, b) for a in sets for b in sets if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    before = None
    while before != parent:
        before = dict(parent)
        for a in sets:
            for b in sets:
                if (a, b) in links:
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = link_documents(docs).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), parent[i], parent[i] == i) for i in sets}
    assert all(r.component_id is None and r.kept for r in got if r.doc_id is None)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 2), (3, 3)], "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {2: 2, 3: 2}


@pytest.mark.parametrize("bucket_bytes, minimiser_text", [(6_000_000, 1_000_000_000), (3_000, 1_000_000_000), (3_000, 1)])
def test_repeated_passages(docs, rows, monkeypatch, bucket_bytes, minimiser_text):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(repeated_passages, "MINIMISER_TEXT_BYTES", minimiser_text)
    first = {}
    for i, t in rows:
        w = _words(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, t in rows:
        w = _words(t)
        cut = [any(first[tuple(w[s:s + 13])] < i for s in range(max(0, k - 12), min(k, len(w) - 13) + 1)) for k in range(len(w))]
        want[i] = (len(w), sum(cut), b" ".join(x for x, c in zip(w, cut) if not c).decode())
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs).collect() if r.doc_id is not None}
    assert got == want and sum(w[1] > 0 for w in want.values()) > 10


def test_windows_known_from_earlier_texts(monkeypatch):
    """A task drops what it sent for a smaller document, and forgets the oldest windows when its room is full."""
    monkeypatch.setattr(repeated_passages, "REMEMBERED_WINDOWS", 2)
    seen = repeated_passages._Remembered()

    def known(windows, owners):
        window = np.array(windows, np.uint64)
        order, is_known = seen.known(window, window + np.uint64(9), np.array(owners))
        assert sorted(order.tolist()) == list(range(len(windows)))
        return sorted(order[is_known].tolist())

    assert known([5, 5, 6], [2, 1, 1]) == [0]
    assert known([5, 6, 7], [3, 3, 3]) == [0]
    assert known([5, 5], [0, 1]) == [1]
    assert known([5], [1]) == [0]
    assert known([7, 7, 8, 8], [1, 2, 1, 2]) == [1, 3]
    assert known([5], [1]) == []
    assert known([], []) == []


def test_frequent_minimisers_are_told_by_a_bitmap():
    bitmap = np.zeros(4096, np.uint8)
    values = np.arange(1000, dtype=np.uint64)
    cell = int(repeated_passages._cell(values, 1 << 15)[7])
    bitmap[cell // 8] |= 1 << cell % 8
    assert 7 in np.flatnonzero(repeated_passages._is_frequent(values, bitmap)) and repeated_passages._is_frequent(values, bitmap).sum() < 5
    assert [repeated_passages.minimiser_words(n) for n in (0, 10**9, 10**11, 10**14, 10**30)] == [3, 3, 4, 6, 8]


def test_a_common_run_of_words_spreads_over_buckets(spark, monkeypatch):
    """A byline with other words around it in every document does not fill one bucket."""
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)
    names = [f"by{i} our{i} staff{i}" for i in range(3000)]
    words = find_words(np.frombuffer(" ".join(names).encode(), np.uint8), np.array([0, len(" ".join(names))]))
    at = np.arange(0, 9000, 3)
    byline = names[int(np.argmin(run_hashes(words.hashes, at, at + 3)))]  # the smallest hash, so windows go by it
    texts = [" ".join([*(f"a{i}x{k}" for k in range(10)), byline, *(f"b{i}x{k}" for k in range(10))]) for i in range(2000)]
    sent = deal_windows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sizes = [r.n for r in sent.groupBy("bucket").agg(F.sum(F.octet_length("packed")).alias("n")).collect()]
    assert len(sizes) > 20 and max(sizes) < 0.2 * sum(sizes)


@pytest.mark.parametrize("windows_limit, words_limit", [(100_000, 500_000), (3, 500_000), (3, 3)])
def test_benchmark_overlap(spark, docs, rows, monkeypatch, windows_limit, words_limit):
    monkeypatch.setattr(benchmark_overlap, "BROADCAST_WINDOWS", windows_limit)
    monkeypatch.setattr(benchmark_overlap, "BROADCAST_WORDS", words_limit)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    items = [(1, rows[10][1]), (12, " ".join(split(rows[30][1])[3:25]).title()), (3, "ONE, two"), (4, None), (5, "!?"), (1, rows[10][1])]
    windows = {}
    for i, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    want = {}
    for i, t in rows:
        w, hit, found = split(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        want[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    got = find_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got if r.doc_id is not None} == want and len(got) == len(rows) + 2


def test_quality_rules(spark):
    line, rare = "Subscribe to our letter 2024 now", "\n".join(f"word{i} stands here alone and only once" for i in range(8))
    texts = [f"{line}\n{rare} {i}" for i in range(12)] + [(line + "\n") * 6, None, "few words", "a b c d e f g h " * 9]
    docs = spark.createDataFrame([(i, "host" if i != 3 else None, t) for i, t in enumerate(texts)],
                                 "doc_id long, host string, text string")
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert [got[i].n_frequent for i in (0, 3, 12)] == [55, 0, 36]  # all lines but the last, which has the number
    assert not got[0].kept and got[3].kept and not got[12].kept
    assert [got[i].base_failed for i in (3, 12, 13, 14, 15)] == [False, True, True, True, True]
    assert (got[15].n_words, got[15].n_repeat_words, got[12].n_dup_lines, got[13].word_chars) == (72, 72, 5, 0)


def test_copies_and_large_hosts_keep_their_lines(spark):
    """Copies do not make a text's lines frequent, nor do a few chance repeats in a large host."""
    clean = "\n".join(f"{w} lines of {w} text held by {w}" for w in ("short", "clean", "plain", "common"))
    own = lambda i: f"{i:b}".translate({48: "a", 49: "b"})
    shared = ["if so return"] * 15 + ["home about contact"] * 30
    large = [f"{shared[i] if i < 45 else 'q' + own(i)}\n{own(i)}" for i in range(2000)]
    docs = spark.createDataFrame([(i, "copies", clean) for i in range(30)] + [(100 + i, "large", t) for i, t in enumerate(large)],
                                 "doc_id long, host string, text string")
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert all(got[i].kept and got[i].n_frequent == 0 for i in range(30))
    assert [got[i].n_frequent for i in (100, 114, 115, 144)] == [0, 0, 3, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert link_documents(none).count() == remove_repeats(none).count() == find_overlaps(none, items).count() == 0
    assert judge_documents(none.selectExpr("*", "'h' host")).count() == 0


def test_lines_that_a_host_repeats_are_removed(spark):
    rng = random.Random(9)
    own = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(8))
    rows = [(i, "a" if i < 30 else "b", "\n".join([f"Home | Page {i:02}", own(), "", own(), "  all  RIGHTS reserved"]))
            for i in range(35)]
    rows += [(None, None, None), (40, "a", rows[0][2])]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string").repartition(4)
    got = {r.doc_id: r.text for r in remove_frequent_lines(docs).collect()}
    # Host b has only five texts, too few to tell.
    assert got == {i: "\n".join((text or "").split("\n")[1:4]) if host == "a" else text or "" for i, host, text in rows}


def test_hub_is_the_member_that_meets_most_documents(spark):
    """Its count of documents is not joined back to every band."""
    rows = [(d, b, 9) for b in (1, 2) for d in range(9)] + [(4, 5, 100)]
    pairs = near_duplicates._hub_pairs(spark.createDataFrame(rows, "doc_id long, band long, n long"))
    assert {(min(d, 4), max(d, 4)) for d in range(9) if d != 4} <= {tuple(r) for r in pairs.collect()}
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
