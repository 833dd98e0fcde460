"""Toxic text found by a factorization machine over hashed terms.

A term is a word or the beginning of a word, so inflected and compounded
insults share terms.  A linear model adds up term weights; the factorization
machine also learns a weight for every pair of terms as the product of two
small vectors, so an insult next to the mention of a group can weigh more than
both alone.

Fitting uses a bounded sample of the labelled documents and all their terms;
scoring reads every document whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.words import PUNCTUATION, byte_values, find_words, run_hashes, text_slices
from reelstat.session import ensure_checkpoint_dir
from reelstat.sources.tables import read_table

# At most this many labelled documents are read for fitting, chosen by hash.
MAX_FIT_DOCUMENTS = 20_000

# Terms are numbered by this many bits of their hash; every number has its weights, 36 MB in all.
TERM_BITS = 20

PREFIX_BYTES = (4, 5, 6)
FACTORS = 8
EPOCHS = 5
BATCH = 128
LEARNING_RATE = 0.3
# A term counts in full only if its share of toxic documents is off by much more than this many standard errors.
DOUBT = 4.0

TOXIC_SCORE = 0.3
HELD_OUT_OF_FOUR = 2


class Machine(NamedTuple):
    bias: float
    table: np.ndarray  # per term number its weight, then its factors; zeros for terms never seen


def document_terms(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, term number) of every word and word beginning, each once and sorted."""
    words = find_words(text, offsets, PUNCTUATION, lower=True)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    size = words.ends - words.starts
    letters = byte_values(text, lower=True)
    found = [(document, words.hashes)]
    for n in PREFIX_BYTES:
        long = size > n
        start = words.starts[long]
        found.append((document[long], run_hashes(letters, start, start + n) + np.uint64(n)))
    pairs = np.unique(np.concatenate([d << TERM_BITS | (t >> np.uint64(64 - TERM_BITS)).astype(np.int64) for d, t in found]))
    return pairs >> TERM_BITS, (pairs & ((1 << TERM_BITS) - 1)).astype(np.int32)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, text, offsets in text_slices(batch["text"]):
            document, term = document_terms(text, offsets)
            cuts = np.searchsorted(document, np.arange(end - first + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].slice(first, end - first), pa.ListArray.from_arrays(cuts, term)], ["toxic", "terms"])


def _group_sums(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Sums of the rows of ``values`` for each number in the sorted ``group``."""
    out = np.zeros((groups, values.shape[1]), np.float32)
    if len(group):
        first = np.flatnonzero(np.append(True, np.diff(group) > 0))
        out[group[first]] = np.add.reduceat(values, first)
    return out


def _probability(bias: float, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """From each document's summed weights and factors, and its sum of squared factors."""
    # All pairs of terms at once: half of the squared sum less the sum of squares.
    pairs = 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
    return 1 / (1 + np.exp(-np.clip(bias + sums[:, 0] + pairs, -30, 30)))


def scores(machine: Machine, document: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
    """Probability of toxicity of ``rows`` documents, given by their sorted (document, term) pairs."""
    own = machine.table[term]
    squares = _group_sums((own[:, 1:] ** 2).sum(axis=1, keepdims=True), document, rows)
    return _probability(machine.bias, _group_sums(own, document, rows), squares[:, 0])


def evidence(terms: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much each term number says about the label, from 0 for nothing to 1."""
    with_term, toxic_with = np.zeros((2, 1 << TERM_BITS), np.float32)
    for present, label in zip(terms, toxic):  # each holds a term once
        with_term[present] += 1
        toxic_with[present] += label
    share = toxic.mean()
    distance = (toxic_with - with_term * share) ** 2 / (with_term * share * (1 - share) + 1)
    return distance / (distance + DOUBT ** 2)


def fit_machine(terms: list[np.ndarray], toxic: np.ndarray) -> Machine:
    """Fit on the log loss; the same sample gives the same machine.

    ``terms`` holds each document's distinct term numbers.  All of them get
    weights.  A term's presence counts by its evidence, so that the many that
    say little do not drown the few that say much.  Each step touches only the
    terms of its documents and shrinks with their past slopes (AdaGrad).
    """
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-4, 1 - 1e-4))
    bias, table = float(np.log(share / (1 - share))), np.zeros((1 << TERM_BITS, 1 + FACTORS), np.float32)
    if not len(toxic) or toxic.min() == toxic.max():
        return Machine(bias, table)
    random = np.random.Generator(np.random.PCG64(11))
    seen = np.unique(np.concatenate(terms))
    value = evidence(terms, toxic)[seen, None]
    learned = np.hstack([np.zeros_like(value), random.normal(0, 0.05, (len(seen), FACTORS)).astype(np.float32)])
    past = np.ones_like(learned)
    batches = []
    for rows in np.array_split(random.permutation(len(terms)), -(-len(terms) // BATCH)):
        at, column = np.unique(np.concatenate([terms[r] for r in rows]), return_inverse=True)
        batches.append((np.searchsorted(seen, at), column.astype(np.int32), np.repeat(np.arange(len(rows)), [len(terms[r]) for r in rows]), toxic[rows]))
    for _ in range(EPOCHS):
        for b in random.permutation(len(batches)):
            at, column, row, label = batches[b]
            present = np.zeros((len(label), len(at)), np.float32)
            present[row, column] = 1
            own = learned[at] * value[at]
            sums = present @ own
            error = (_probability(bias, sums, present @ (own[:, 1:] ** 2).sum(axis=1)) - label).astype(np.float32)[:, None]
            sums[:, 0] = 1
            slope = present.T @ (error * sums)
            slope[:, 1:] -= slope[:, :1] * own[:, 1:]
            slope *= value[at]
            past[at] += slope ** 2
            learned[at] -= LEARNING_RATE * slope / np.sqrt(past[at])
    table[seen] = learned * value
    return Machine(bias, table)


def pack(machine: Machine) -> bytes:
    """A machine as it travels to the tasks: half precision, compressed."""
    return zstandard.compress(np.float32(machine.bias).tobytes() + machine.table.astype(np.float16).tobytes())


def unpack(packed: bytes) -> Machine:
    data = zstandard.decompress(packed)
    return Machine(float(np.frombuffer(data, np.float32, 1)[0]),
                   np.frombuffer(data, np.float16, offset=4).reshape(-1, 1 + FACTORS).astype(np.float32))


def _fit(sample: pd.DataFrame) -> pd.DataFrame:
    sample = sample.sort_values("order")
    machine = fit_machine(list(sample["terms"]), sample["toxic"].to_numpy(np.float32))
    return pd.DataFrame({"machine": [pack(machine)]})


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT_OF_FOUR, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> bytes:
    """A packed machine, fitted on labelled documents that are not held out, at most ``MAX_FIT_DOCUMENTS`` of them.

    The sample is the labels with the smallest id hashes, so it is the same
    however the tables are stored.  Rows without id or label are not used.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_FIT_DOCUMENTS))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    terms = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(_terms, "toxic int, terms array<int>")
    fitted = (terms.withColumn("order", F.xxhash64("terms")).groupBy()
              .applyInPandas(_fit, "machine binary").first())
    return bytes(fitted["machine"]) if fitted else pack(fit_machine([], np.zeros(0, np.float32)))


def _scorer(packed: bytes):
    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = unpack(packed)
        for batch in batches:
            for first, end, text, offsets in text_slices(batch["text"]):
                document, term = document_terms(text, offsets)
                score = scores(machine, document, term, end - first)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first).cast(pa.int64()),
                                                  pa.array(score, pa.float64())], ["doc_id", "score"])
    return score_texts


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic 0 or 1) may cover any part of ``docs``; without
    usable labels every score is near 0.  Null and empty texts get the score
    of a text without known terms.  Null ids are never held out; repeated ids
    are scored row by row; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return (docs.select("doc_id", "text").mapInArrow(_scorer(learn(docs, labels)), "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of the ``documents`` table, learned from ``labels``."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
