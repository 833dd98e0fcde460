"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before kept and returns those it
keeps; the last returns their token ids.  ``run`` writes every stage's result
as Parquet below the shared work folder and reads it back, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.benchmark_overlap import find_overlaps
from reelstat.llm.bpe import tokenizer_file
from reelstat.llm.near_duplicates import link_documents
from reelstat.llm.surrogates import pseudonymise, surrogate_key
from reelstat.llm.token_ids import encode_texts
from reelstat.llm.toxicity import score_toxicity
from reelstat.session import fresh_work_dir
from reelstat.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected; documents without id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return _without(docs, score_toxicity(docs, read_table(spark, tables_dir, "labels")).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays, the one with the smallest id."""
    return _without(docs, link_documents(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return _without(docs, find_overlaps(docs, read_table(spark, tables_dir, "benchmark")).where("contaminated"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts with surrogates under the caller's key, or a random one; ``n_chars``, if there, follows the new text."""
    docs = pseudonymise(docs, surrogate_key())
    return docs.withColumns({c.name: F.length("text").cast(c.dataType) for c in docs.schema if c.name == "n_chars"})


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids): token ids as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
