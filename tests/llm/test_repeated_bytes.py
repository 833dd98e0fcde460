"""Repeated byte strings against a dictionary of all of them.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelstat.llm import repeated_bytes
from reelstat.llm.repeated_bytes import merge_runs, pack_run, remove_repeated_bytes, unpack_run

DOCS = "doc_id long, text string, lang string, start string, n_bytes string"


def _cut(texts: list[bytes]):
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\x01" * 200
        spans = sum(g and not before for g, before in zip(gone, b"\x00" + gone))
        yield len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)


def _texts() -> list[str | None]:
    rng = random.Random(4)
    random_text = lambda n: "".join(rng.choices("abcdefghijklmnop éß日 ", k=n))
    passage, line = random_text(700), random_text(60)
    out: list[str | None] = [None, "", "short", "x" * 900, "ab" * 300, "x" * 199 + "y", passage[:200], passage[1:200]]
    for i in range(60):
        text = random_text(rng.randrange(10, 900))
        at = rng.randrange(len(text))
        part = passage[rng.randrange(300):][:rng.randrange(150, 600)] if i % 3 == 0 else line * (i % 4)
        out.append(text[:at] + part + text[at:])
    edited = list(out[20])
    edited[len(edited) // 2] = "!"
    return [*out, out[12], out[12], "".join(edited), out[15] + out[15], random_text(5000)]


@pytest.mark.parametrize("settings", [
    {}, {"PIECE_BYTES": 700, "RUN_BYTES": 3000, "BUCKET_BYTES": 20_000, "FREQUENT_PLACES": 15}])
def test_against_all_strings(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(repeated_bytes, name, value)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "en", "s", "n") for i, t in enumerate(texts)], DOCS).repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    assert got == dict(enumerate(_cut([(t or "").encode() for t in texts])))


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(100)) + "0123456789" * 15
    docs = spark.createDataFrame([(None, text, "", "", ""), (1, text, "", "", "")], DOCS)
    assert [r.n_removed for r in remove_repeated_bytes(docs).collect()] == [0, 0]
    repeated = docs.where("doc_id = 1").union(docs.where("doc_id = 1"))
    assert [(r.n_removed, r.n_spans) for r in remove_repeated_bytes(repeated).collect()] == [(250, 1)] * 2
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_merged_runs_are_sorted():
    rng = random.Random(5)
    runs = [sorted((bytes(rng.choices(b"ab", k=rng.randrange(12))), b"", i, i) for _ in range(rng.randrange(1, 30)))
            for i in range(11)]
    merged = list(merge_runs([unpack_run(pack_run(run)) for run in runs]))
    texts = [suffix[0] for _, suffix in merged]
    assert texts == sorted(s[0] for run in runs for s in run)
    for (shared, suffix), before in zip(merged[1:], texts):
        common = next((i for i, (x, y) in enumerate(zip(before, suffix[0])) if x != y), min(len(before), len(suffix[0])))
        assert shared == common
