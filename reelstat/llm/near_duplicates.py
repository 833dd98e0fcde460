"""Near-duplicate documents by HyperMinHash sketches.

A document is its set of five-word shingles.  Its sketch splits the shingle
hashes over 128 buckets and keeps, per bucket, the smallest hash as a 16-bit
register: the number of its leading zeros and the ten bits after the leading
one.  Runs of three registers are banding keys, so documents with three
quarters of their shingles in common share a band with a chance of 0.999998.
Pairs from a band first pass the sketch's own similarity estimate, with the
matches expected by accident taken off, and are then confirmed on their full
shingle sets.

Documents with equal sets are one row from the start.  Pairs within a large
band are never listed: its members are first linked with two hubs, members
that meet the most documents.  Then members outside the band's main component
are compared, block by block, with all members of other components, first by
sketches and then, where any are similar, by full sets.  One link per member
and component is enough to join them, so none that matters is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.components import components
from reelstat.llm.words import find_words, mix, run_hashes, shingle_sets, text_slices
from reelstat.session import ensure_checkpoint_dir, fresh_work_dir
from reelstat.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_ROWS = 3
BANDS = 24

# Bands of up to this many documents are compared pair by pair.
SMALL_BAND = 6

# Members of a larger band that all others are compared with first.
HUBS = 2

# Members of a large band are compared in blocks of about so many documents and shingles.
BLOCK_DOCUMENTS = 500
BLOCK_SHINGLES = 250_000

# Six standard deviations of the estimate below the similarity asked for.
ESTIMATE_FLOOR = SIMILAR_PERCENT / 100 - 6 * (0.75 * 0.25 / BUCKETS) ** 0.5

# The estimate says too little about sets of up to so many shingles; these are always compared in full.
SMALL_SET = 64

# Limit of the share of accidental matches for equally large sets, from
# Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).
ACCIDENTAL_MATCH = 0.169919487159739093975315012348

# For each bucket, the order in which it looks for a filled one to copy.
_BORROW = np.argsort(np.random.Generator(np.random.PCG64(7)).random((BUCKETS, BUCKETS)), axis=1)
_BORROW = np.concatenate([np.arange(BUCKETS)[:, None], _BORROW], axis=1)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_id binary, registers binary, bands array<long>"


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted, non-empty array of distinct shingle hashes."""
    first = np.searchsorted(shingles, np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS))
    edge = np.append(first, len(shingles))
    filled = edge[1:] > edge[:-1]
    rest = shingles[np.minimum(first, len(shingles) - 1)] << np.uint64(BUCKET_BITS)
    bit_length = np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]
    zeros = np.minimum(53 - bit_length, 52).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    values = ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)
    return values[_BORROW[np.arange(BUCKETS), filled[_BORROW].argmax(axis=1)]]


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (one row per pair), less the accidental matches."""
    ratio = n_a / n_b
    accidental = ACCIDENTAL_MATCH * 2.0 ** -MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    matches = (a == b).mean(axis=1)
    return (matches - accidental) / (1 - accidental)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lanes = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for first, end, text, offsets in text_slices(batch["text"]):
            sets = shingle_sets(find_words(text, offsets, lower=True), SHINGLE_WORDS)
            kept = [registers_of(s) if len(s) else None for s in sets]
            bands = []
            for r in kept:
                if r is None:
                    bands.append([])
                    continue
                rows = r[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
                key = lanes
                for column in rows.T:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1))
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(first, end - first).cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([None if r is None else r.tobytes() for r in kept], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_id", "registers", "bands"])


def sketches(docs: DataFrame) -> DataFrame:
    """One sketch per document row (doc_id, text); no words: no registers and no bands."""
    return docs.select("doc_id", "text").mapInArrow(_sketch, SKETCH_SCHEMA)


@F.pandas_udf(T.DoubleType())
def _estimate(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    rows = lambda s: np.frombuffer(b"".join(s), np.uint16).reshape(len(s), BUCKETS)
    return pd.Series(estimated_similarity(rows(a), rows(b), n_a.to_numpy(float), n_b.to_numpy(float)))


def _sets_of(column: pa.Array) -> list[np.ndarray]:
    return [s for *_, text, offsets in text_slices(column)
            for s in shingle_sets(find_words(text, offsets, lower=True), SHINGLE_WORDS)]


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, text_a, text_b) whose full sets are similar enough."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            keep = []
            for x, y in zip(_sets_of(part["text_a"]), _sets_of(part["text_b"])):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= SIMILAR_PERCENT * (len(x) + len(y) - common))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The candidate pairs (a, b) that are links, by estimate and then by full sets."""
    def side(name, *columns):
        return members.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    likely = (pairs.join(side("a", "registers", "n_shingles"), "a").join(side("b", "registers", "n_shingles"), "b")
              .where(F.least("n_shingles_a", "n_shingles_b") * 100
                     >= F.greatest("n_shingles_a", "n_shingles_b") * SIMILAR_PERCENT)
              .where((F.least("n_shingles_a", "n_shingles_b") <= SMALL_SET)
                     | (_estimate("registers_a", "registers_b", "n_shingles_a", "n_shingles_b") >= ESTIMATE_FLOOR))
              .select("a", "b").checkpoint())
    return (likely.join(side("a", "text"), "a").join(side("b", "text"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm, "a long, b long").checkpoint())


def _pair(x, y):
    return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each member (doc_id, band, n) of a band of ``n`` documents with the band's hubs.

    Members are dealt over the hubs by hash; the one in each share that meets the most documents is its hub.
    """
    share = F.pmod(F.xxhash64("doc_id", "band"), F.lit(HUBS))
    meets = F.sum("n").over(Window.partitionBy("doc_id"))
    hubs = members.select("doc_id", "band", meets.alias("meets")).groupBy("band").agg(*[
        F.max(F.when(share == i, F.struct("meets", "doc_id")))["doc_id"].alias(f"h{i}") for i in range(HUBS)])
    hubs = hubs.select((F.col("band") + 0).alias("band"), F.array(*[f"h{i}" for i in range(HUBS)]).alias("hubs"))
    return (members.join(hubs, "band").select("doc_id", F.explode("hubs").alias("hub"))
            .where("doc_id != hub").select(*_pair(F.col("doc_id"), F.col("hub"))).distinct())


def _open_pairs(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For each outsider row of a block, the inner rows of other components and of a size that allows a link."""
    outside, component, size = (table[c].to_numpy() for c in ("outside", "component", "n_shingles"))
    inner = np.flatnonzero(~outside)
    for row in np.flatnonzero(outside):
        sizes = size[inner]
        fits = 100 * np.minimum(sizes, size[row]) >= SIMILAR_PERCENT * np.maximum(sizes, size[row])
        yield row, inner[fits & (component[inner] != component[row])]


def _likely_members(table: pa.Table) -> pa.Table:
    """The rows of a block that have a similar sketch across from them.

    A pair counts only in the first band that it shares.
    """
    size, lane = table["n_shingles"].to_numpy(), table["lane"][0].as_py()
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
    keep = np.zeros(len(size), bool)
    for row, near in _open_pairs(table):
        near = near[(size[near] <= SMALL_SET)
                    | (estimated_similarity(registers[near], registers[row], size[near], size[row]) >= ESTIMATE_FLOOR)]
        earlier = (registers[near, :lane * BAND_ROWS] == registers[row, :lane * BAND_ROWS]).reshape(len(near), lane, BAND_ROWS)
        near = near[~earlier.all(axis=2).any(axis=1)]
        keep[near] = True
        keep[row] |= len(near) > 0
    return table.drop_columns(["registers", "lane"]).filter(pa.array(keep))


def _linked_members(table: pa.Table) -> pa.Table:
    """Links (a, b) across a block by full sets, one for each outsider and component."""
    ids, component = table["doc_id"].to_numpy(), table["component"].to_numpy()
    sets = _sets_of(table["text"])
    size = np.array([len(s) for s in sets])
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    edge = np.concatenate([[0], np.cumsum(size)])
    inner = np.flatnonzero(~table["outside"].to_numpy())
    # Shingle numbers of the inner rows, one after another.
    inner_numbers = np.concatenate([number[:0], *[number[edge[i]:edge[i + 1]] for i in inner]])
    inner_edge = np.concatenate([[0], np.cumsum(size[inner])])
    present = np.zeros(len(number), bool)
    a, b = [], []
    for row, near in _open_pairs(table):
        own = number[edge[row]:edge[row + 1]]
        present[own] = True
        common = np.diff(np.concatenate([[0], np.cumsum(present[inner_numbers])])[inner_edge])
        present[own] = False
        common = common[np.searchsorted(inner, near)]
        near = near[(common > 0) & (100 * common >= SIMILAR_PERCENT * (size[near] + size[row] - common))]
        near = near[np.unique(component[near], return_index=True)[1]]
        a += [ids[row]] * len(near)
        b += ids[near].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_between_components(bands: DataFrame, found: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) that join all components with linked documents in one of ``bands``.

    Members outside a band's largest component meet all its members.  Both
    sides are dealt into blocks, so no task holds a whole band.
    """
    known = bands.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK_DOCUMENTS, size / BLOCK_SHINGLES))
    mixed = (known.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
             .groupBy("band").agg(F.sum("n").alias("n"), F.sum("size").alias("size"),
                                  F.max(F.struct("n", "size", "component")).alias("main")).where("n > main.n")
             .select((F.col("band") + 0).alias("band"), F.col("main.component").alias("main"),
                     blocks(F.col("n"), F.col("size")).alias("blocks"),
                     blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("outside_blocks")))
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count))
    place = lambda x, y, outside: F.struct(x.alias("x"), y.alias("y"), F.lit(outside).alias("outside"))
    inner = F.transform(F.sequence(F.lit(1), "outside_blocks"), lambda y: place(own("blocks"), y - 1, False))
    outer = F.transform(F.sequence(F.lit(1), "blocks"), lambda x: place(x - 1, own("outside_blocks"), True))
    likely = (known.join(mixed, "band").join(members.select("doc_id", "registers"), "doc_id")
              .select("band", "lane", "doc_id", "component", "n_shingles", "registers", F.explode(
                  F.when(F.col("component") == F.col("main"), inner).otherwise(F.concat(inner, outer))).alias("at"))
              .select("*", "at.*").drop("at").groupBy("band", "x", "y")
              .applyInArrow(_likely_members, "band long, doc_id long, component long, n_shingles long, "
                                             "x long, y long, outside boolean"))
    return (likely.join(members.select("doc_id", "text"), "doc_id").groupBy("band", "x", "y")
            .applyInArrow(_linked_members, "a long, b long").distinct().checkpoint())


def link_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when at least 75 % of their united shingles are
    common to both; ``component_id`` is the smallest doc_id reachable over
    links and ``kept`` marks the document that carries it.  Texts without
    words, null texts included, are linked with nothing.  A row without id is
    its own component (null) and kept.  Repeated ids count as one document
    and give equal rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    path = fresh_work_dir(spark, "sketches")
    sketches(docs).write.parquet(path)
    every = spark.read.parquet(path)

    # The smallest id stands for all documents with the same set.
    classes = (every.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
               .agg(F.min("doc_id").alias("doc_id")))
    sets = every.join(classes.select("doc_id"), "doc_id", "left_semi")

    bands = sets.select("doc_id", "n_shingles", F.posexplode("bands").alias("lane", "band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select((F.col("band") + 0).alias("band"), "n")
    bands = bands.join(shared, "band").checkpoint()

    # Registers and texts of documents that share a band: all that later passes read.
    members = (docs.join(sets.select("doc_id", "registers", "n_shingles").join(
        bands.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id").dropDuplicates(["doc_id"]).checkpoint())

    small = (bands.where(F.col("n") <= SMALL_BAND).groupBy("band").agg(F.collect_set("doc_id").alias("ids"))
             .select(F.explode("ids").alias("x"), "ids").select("x", F.explode("ids").alias("y"))
             .where("x < y").select(*_pair(F.col("x"), F.col("y"))).distinct())
    large = bands.where(F.col("n") > SMALL_BAND)
    links = _similar(small.union(_hub_pairs(large)).distinct(), members)
    links = links.union(_links_between_components(large, components(links), members))
    found = components(links)

    named = (classes.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .select(F.concat("set_id", F.lit(b"")).alias("set_id"),
                     F.coalesce("component", "doc_id").alias("component_id")))
    return (every.select("doc_id", "n_shingles", "set_id")
            .join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return link_documents(read_table(spark, tables_dir, "documents"))
