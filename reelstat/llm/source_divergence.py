"""How the sources of a language differ in the words they use.

Every source and every language as a whole spreads a unit of probability over
the terms of the language, with two added to each count.  The distance of two
such spreads is the sum over all terms of (p - q)² / (p + q), in whole
billionths.

Counts travel as sorted arrays of (term id, count), cut into slices of the
vocabulary, so no task holds all terms of a source.  Each unordered pair of
sources meets once per slice: the shorter array is looked up in the longer
one, which prices common terms, terms of one side and, as a number times one
price, the terms that neither uses.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.joins import join_checked
from reelstat.operators.ranking import top_k
from reelstat.session import fresh_work_dir
from reelstat.sources.tables import read_table

MIN_DOCUMENTS = 10
ADDED = 2
UNIT = 1_000_000_000
TOP_TERMS = 10

# Terms in one slice of a vocabulary.
SLICE_TERMS = 8192

# A task passes its counts on once it holds so many.
HELD_COUNTS = 200_000

# Bytes to lower-case letters; other ASCII characters separate terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counts() -> Iterator[pa.RecordBatch]:
        for (lang, source), (documents, uses) in held.items():
            n = len(uses)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                pa.array(uses.keys(), pa.binary()).cast(pa.string()),
                pa.array([documents[term] for term in uses], pa.int64()), pa.array(uses.values(), pa.int64()),
            ], ["lang", "source", "term", "documents", "n"])
        held.clear()

    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500).to_pydict()
            for lang, source, text in zip(part["lang"], part["source"], part["text"]):
                terms = text.translate(_LETTERS).split()
                documents, uses = held[lang, source]
                uses.update(terms)
                documents.update(set(terms))
            if sum(len(uses) for _, uses in held.values()) > HELD_COUNTS:
                yield from counts()
    yield from counts()


def kept_terms(docs: DataFrame) -> DataFrame:
    """(lang, term, term_id, n, sources): terms in enough documents of their language.

    ``n`` counts all uses, ``sources`` those in each source.  The table is
    written, so that ids stay the same wherever it is read.
    """
    counts = (docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
              .mapInArrow(_count_terms, "lang string, source string, term string, documents long, n long")
              .groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")))
    kept = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"),
                                               F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("documents") >= MIN_DOCUMENTS).drop("documents")
            .withColumn("term_id", F.monotonically_increasing_id()))
    path = fresh_work_dir(docs.sparkSession, "kept-terms")
    kept.write.parquet(path)
    return docs.sparkSession.read.schema(kept.schema).parquet(path)


def prices(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(UNIT * (count + ADDED) / total) by long division, as the product may pass 64 bits."""
    quotient, rest = np.divmod(np.asarray(count, np.int64) + ADDED, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _distance(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) ** 2 // (p + q)).sum())


def slice_distance(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int) -> int:
    """Distance over a slice of ``terms`` terms of two sides (sorted term ids, counts, total)."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (short, short_n, short_total), (long, long_n, long_total) = a, b
    p, q = prices(short_n, short_total), prices(long_n, long_total)
    no_p, no_q = prices(np.zeros(1), short_total), prices(np.zeros(1), long_total)
    at = np.searchsorted(long, short)
    common = np.flatnonzero(np.append(long, -1)[at] == short)
    one_sided = np.ones(len(long), bool)
    one_sided[at[common]] = False
    absent = terms - len(short) - len(long) + len(common)
    return (_distance(p[common], q[at[common]]) + _distance(np.delete(p, common), no_q)
            + _distance(no_p, q[one_sided]) + absent * _distance(no_p, no_q))


def _price_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        side = lambda row, s: (batch[f"ids_{s}"][row].values.to_numpy(), batch[f"counts_{s}"][row].values.to_numpy(),
                               batch[f"total_{s}"][row].as_py())
        values = [slice_distance(side(row, "a"), side(row, "b"), batch["terms"][row].as_py())
                  for row in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch["lang"], batch["a"], batch["b"], pa.array(values, pa.int64())],
                                         ["lang", "a", "b", "value"])


def _share(count: str, total: str) -> Column:
    """``prices`` as a column."""
    return F.expr(f"1 + (cast({count} + {ADDED} as decimal(20, 0)) * {UNIT}) div cast({total} as decimal(20, 0))")


def compare_sources(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` has the distance to each other source of the language, part
    ``term`` the ten terms that set the source apart most from the language:
    terms that it uses, and more than the language does.  Ranks count from 1
    by falling value, then by item.

    A term is a run of letters A to Z, in lower case, and characters beyond
    ASCII.  A language keeps the terms that at least 10 of its documents use.
    Null texts, languages and sources are empty strings; other columns are
    ignored.  Sources without terms count as using none; in a language without
    kept terms all distances are 0.  Repeated rows count each time.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = kept_terms(docs)
    languages = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("lang_n"))
    slices = F.greatest(F.lit(1), F.ceil(F.coalesce("v", F.lit(0)) / SLICE_TERMS))
    uses = join_checked(kept, languages, ["lang"]).select(
        "lang", "term", "term_id", "n", "v", "lang_n", F.pmod(F.xxhash64("term"), slices).alias("slice"),
        F.explode("sources").alias("use")).select("*", "use.source", F.col("use.n").alias("source_n")).drop("use")

    totals = uses.groupBy("lang", "source").agg(F.sum("source_n").alias("n"))
    groups = (docs.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
              .select("lang", "source", (F.coalesce("n", F.lit(0)) + 2 * F.coalesce("v", F.lit(0))).alias("total"),
                      F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice")))
    terms = uses.groupBy("lang", "slice").agg(F.count_distinct("term_id").alias("terms"))
    arrays = (uses.groupBy("lang", "slice", "source")
              .agg(F.sort_array(F.collect_list(F.struct("term_id", "source_n"))).alias("uses")))
    sides = (groups.join(terms, ["lang", "slice"], "left").join(arrays, ["lang", "slice", "source"], "left")
             .select("lang", "slice", "source", "total", F.coalesce("terms", F.lit(0)).alias("terms"),
                     *[F.coalesce(F.col(f"uses.{c}"), F.array().cast("array<long>")).alias(name)
                       for c, name in (("term_id", "ids"), ("source_n", "counts"))]))
    side = lambda s: sides.select("lang", "slice", "terms", F.col("source").alias(s),
                                  *[F.col(c).alias(f"{c}_{s}") for c in ("total", "ids", "counts")])
    distances = (side("a").join(side("b").drop("terms"), ["lang", "slice"]).where("a < b")
                 .mapInArrow(_price_pairs, "lang string, a string, b string, value long")
                 .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    by_value = [F.col("value").desc(), F.col("item")]
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                  F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = (distances.select("lang", both_ways.alias("way"), "value").select("lang", "way.*", "value")
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value))))

    priced = (uses.join(totals.withColumnRenamed("n", "total_n"), ["lang", "source"])
              .select("lang", "source", F.col("term").alias("item"), _share("source_n", "total_n + 2 * v").alias("p"),
                      _share("n", "lang_n + 2 * v").alias("q"))
              .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    telling = top_k(priced, TOP_TERMS, by_value, by=["lang", "source"])
    return pairs.withColumn("part", F.lit("pair")).unionByName(telling.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", F.col("rank").cast("int"))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of the ``documents`` table, and their telling terms."""
    return compare_sources(read_table(spark, tables_dir, "documents"))
