"""How quality filters overlap: what each removes, in any order of use.

Five filters judge whole texts:

* A: fewer than 200 words
* B: fewer than half of the words are distinct
* C: more than 2 % of the characters are capitals A to Z
* D: holds one of ``#$%&*|``
* E: repeats the text of a document with a smaller id

What is left after some filters does not depend on their order, so 32 numbers
per source, the documents that each set of filters removes, answer for all 120
orders: a step removes the difference between two of them.

A filter's fair share of all removals (its Shapley value) is the solution of a
least squares problem: shares should add up to what each set of filters
removes, weighted by the size of the set, and exactly to what all five remove.
The normal equations are solved once, in rational numbers; the solution is
linear in the removals, so its integer weights then serve every source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.sources.tables import read_table

FILTERS = "ABCDE"
COALITIONS = range(1 << len(FILTERS))
ORDERS = ["".join(order) for order in permutations(FILTERS)]

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def failed_alone(text: bytes) -> int:
    """Which of the filters A to D a UTF-8 text fails, as bits."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION_BYTES))
    fails = (len(words) < MIN_WORDS,
             100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
             100 * capitals > MAX_CAPITAL_PERCENT * characters,
             len(text.translate(None, SYMBOLS)) < len(text))
    return sum(fail << bit for bit, fail in enumerate(fails))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [text or b"" for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], part["part"], pa.array(map(failed_alone, texts), pa.int32()),
                pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary()),
            ], ["doc_id", "part", "failed", "text_id"])


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents per source and set of failed filters, as bits."""
    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                         F.col("text").cast("binary").alias("text")).mapInArrow(
        _judge, "doc_id long, part string, failed int, text_id binary")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    # Copies shrink to one row per text, source and label before they meet. Ids come before null.
    copies = (judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
              .groupBy("text_id", "part", "failed", "good", "toxic")
              .agg(F.count("*").alias("n"), F.min(F.struct(F.isnull("doc_id"), "doc_id")).alias("first")))
    original = F.col("first") == F.min("first").over(Window.partitionBy("text_id"))
    repeat = 1 << FILTERS.index("E")
    kinds = copies.withColumn("original", original.cast("long")).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct("failed", F.col("original").alias("n")),
            F.struct((F.col("failed") + repeat).alias("failed"), (F.col("n") - F.col("original")).alias("n")))).alias("kind"))
    return kinds.groupBy("part", "kind.failed").agg(
        F.sum("kind.n").alias("n"), F.sum(F.col("kind.n") * F.col("good")).alias("good"),
        F.sum(F.col("kind.n") * F.col("toxic")).alias("toxic"))


def share_weights() -> list[list[int]]:
    """For each filter, 120 times its share of each coalition's removals.

    Shares x minimise sum(w(S) * (removed(S) - sum of x over S) ** 2) over all
    coalitions S but the empty and the full one, where w is the Shapley kernel,
    and add up to what all filters remove.
    """
    n, every = len(FILTERS), COALITIONS[-1]
    member = [[coalition >> bit & 1 for coalition in COALITIONS] for bit in range(n)]
    kernel = [Fraction(0) if size in (0, n) else Fraction(n - 1, comb(n, size) * size * (n - size))
              for size in map(int.bit_count, COALITIONS)]
    # Normal equations with a multiplier for the constraint, next to one right side per coalition.
    rows = [[sum(w * a * b for w, a, b in zip(kernel, mine, other)) for other in member] + [Fraction(1)]
            + [w * a for w, a in zip(kernel, mine)] for mine in member]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(coalition == every) for coalition in COALITIONS])
    for at in range(n + 1):
        pivot = next(row for row in range(at, n + 1) if rows[row][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for row in range(n + 1):
            if row != at and rows[row][at]:
                rows[row] = [x - rows[row][at] * y for x, y in zip(rows[row], rows[at])]
    return [[int(len(ORDERS) * x) for x in row[n + 1:]] for row in rows[:n]]


def _coalition(letters: Column) -> Column:
    """The filters named in a string, as bits."""
    return sum((F.when(letters.contains(f), 1 << bit).otherwise(0) for bit, f in enumerate(FILTERS)), F.lit(0))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, per source.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic;
    other columns are ignored.  Returns one row per ``part`` (a source; null is
    the empty string), ``filter_order`` and ``step``:

    * kept, removed: documents left after the step, and taken by it
    * redundant: documents that fail the filter but were gone before
    * unique_fails: documents that fail this filter only
    * good_lost, toxic_lost: removed documents labelled so
    * shapley: documents that the filter removes, summed over all orders

    Null texts are empty, and equal to each other.  Documents without id come
    after all others.  Rows that repeat an id and a text are copies.  A document
    has a label if any of its rows in ``labels`` says so.  No documents give no rows.
    """
    def removals(column: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(c) > 0, F.col(column)).otherwise(0)) for c in COALITIONS])

    parts = failures(docs, labels).groupBy("part").agg(
        F.sum("n").alias("documents"), *[removals(c).alias(c) for c in ("n", "good", "toxic")])
    steps = (parts.withColumn("filter_order", F.explode(F.lit(ORDERS)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("own", _coalition(F.substring("filter_order", F.col("step"), F.lit(1))))
             .withColumn("before", _coalition(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
             .withColumn("after", F.col("own") + F.col("before")))
    lost = lambda column: F.get(column, F.col("after")) - F.get(column, F.col("before"))
    weights = F.get(F.array(*[F.lit(row) for row in share_weights()]), F.log2("own").cast("int"))
    share = F.aggregate(F.zip_with("n", weights, lambda n, w: n * w), F.lit(0).cast("long"), lambda total, x: total + x)
    every = COALITIONS[-1]
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - F.get("n", F.col("after"))).alias("kept"),
        lost("n").alias("removed"), (F.get("n", F.col("own")) - lost("n")).alias("redundant"),
        (F.get("n", F.lit(every)) - F.get("n", every - F.col("own"))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), share.alias("shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the ``documents`` table, with the losses by ``labels``."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
