"""Source distances and telling terms against plain counting.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelstat.llm import source_divergence
from reelstat.llm.source_divergence import compare_sources, prices

DOCS = "doc_id long, text string, lang string, source string, term string, n string"


def _compare(rows):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 10]
        mine = {source: c for (l, source), c in uses.items() if l == lang}
        whole = sum(mine.values(), Counter())

        def spread(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1000000000 * (c[t] + 2) // total for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        q = spread(whole)
        for source, c in mine.items():
            p = spread(c)
            others = [(sum(f(p[t], o[t]) for t in kept), s) for s, o in ((s, spread(x)) for s, x in mine.items()) if s != source]
            telling = [(f(p[t], q[t]), t) for t in kept if c[t] and p[t] > q[t]]
            for part, found in (("pair", others), ("term", telling)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)
                        if part == "pair" or rank <= 10]
    return sorted(out)


@pytest.mark.parametrize("slice_terms,held", [(8192, 200_000), (7, 20)])
def test_against_plain_counts(spark, monkeypatch, slice_terms, held):
    monkeypatch.setattr(source_divergence, "SLICE_TERMS", slice_terms)
    monkeypatch.setattr(source_divergence, "HELD_COUNTS", held)
    rng = random.Random(2)
    vocabulary = [a + b + c for a in ("b", "D", "f", "日") for b in "aeéi" for c in ("", "n", "ß", "UR")]
    rows = [(None, "en", "a"), ("", None, None), ("one two", "en", "only once"), ("x", "rare", "a"), ("y", "rare", "b"),
            ("1 2 ; 3", "en", "no terms")]
    for i in range(150):
        lang, source = rng.choice(["en", "de"]), rng.choice(["a", "b", "c", None])
        words = rng.choices(vocabulary[:40 if source == "a" else 64], k=rng.randrange(40))
        rows.append((rng.choice([" ", "-", "'", "7 "]).join(words), lang, source))
    rows += rows[50:60]
    docs = spark.createDataFrame([(i, *row, "t", "n") for i, row in enumerate(rows)], DOCS).repartition(4)
    assert sorted(tuple(r) for r in compare_sources(docs).collect()) == _compare(rows)


def test_no_documents(spark):
    assert compare_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_prices_of_counts_beyond_64_bits():
    count, total = [0, 7, 10**13, 4 * 10**15], 5 * 10**15
    assert prices(np.array(count), total).tolist() == [1 + 10**9 * (c + 2) // total for c in count]
