"""The corpus pipeline on odd rows.  All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def tables(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    item, copied = text(20), text(80)
    rows = [(1, None), (2, ""), (3, copied), (4, copied + " end"), (5, item), (6, "write to ann@mail.example.org"), (7, text(200)),
            (7, text(100)), (None, text(30))]
    spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_in_turn(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, tables)
        assert docs.columns == columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept.keys() == {1, 2, 3, 6, 7, None} and docs.count() == 7
    assert kept[1].text is None and "ann@" not in kept[6].text and kept[6].n_chars == len(kept[6].text)
    assert corpus_pipeline.run(spark, tables).count() == 7


def test_no_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
    without_length = corpus_pipeline.replace_personal_data(spark, docs.drop("n_chars"), tables)
    assert without_length.columns == ["doc_id", "text", "lang", "source"]
