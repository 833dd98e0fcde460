"""The filter audit against applying the filters one after another.  All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

from reelstat.llm.filter_interactions import audit_filters

DOCS = "doc_id long, text string, source string, part string, failed string, n string"
LABELS = "doc_id long, quality int, toxic int, source string"


def _fails(rows):
    smallest = {}
    for i, text, _ in rows:
        key = text or ""
        smallest[key] = min(smallest.get(key, float("inf")), float("inf") if i is None else i)
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {f for f, fail in zip("ABCDE", (
            len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), smallest[text] < (float("inf") if i is None else i)))  if fail}


def _audit(rows, good, toxic):
    documents = [(source or "", fails, i in good, i in toxic) for (i, _, source), fails in zip(rows, _fails(rows))]
    out = {}
    for part in {d[0] for d in documents}:
        mine = [d for d in documents if d[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in mine) - len(gone), sum(d[1] == {f} for d in mine),
                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_against_filters_in_turn(spark):
    rng = random.Random(1)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeéiou" for c in ("", "n", "ß", "日")]
    rows = [(1, None, "a"), (2, "", None), (3, " \n\t ", ""), (4, "x" * 3000, "a"), (5, "one\x0btwo\x1cthree", "a")]
    for i in range(6, 90):
        text = " ".join(rng.choices(vocabulary[:rng.choice([40, 120])], k=rng.choice([50, 199, 200, 201, 260])))
        if i % 3 == 0:
            text = text[:-6] + rng.choice(["A", "QWERTZ", "ABCDEFGHIJKLMNOPQRST", "# *", "5% Ä"])
        rows.append((i, text, rng.choice(["a", "b", "", None])))
    rows += [(i + 100, text, rng.choice("ab")) for i, text, _ in rows[::2]] + [(None, rows[30][1], "a")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1]), "z") for i in range(0, 200, 2)]
    docs = spark.createDataFrame([(*row, "p", "f", "n") for row in rows], DOCS).repartition(5)
    got = audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    want = _audit(rows, {i for i, q, *_ in labels if q == 1}, {i for i, _, t, _ in labels if t == 1})
    assert len(got) == len(want)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want


def test_repeated_rows_and_no_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0, ""), (1, 0, 0, "")], LABELS)
    docs = spark.createDataFrame([(1, "same", "a", "", "", "")] * 3, DOCS)
    row = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost) == (1, 2, 2)
    assert audit_filters(docs.limit(0), labels.limit(0)).count() == 0
