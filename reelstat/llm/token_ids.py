"""Byte-level BPE encoding of whole texts to token ids, and decoding.

Long texts are cut into overlapping chunks that are pre-tokenised in separate
tasks.  Where a pre-token starts depends only on the text from the start
before it, so once two neighbouring chunks have a boundary in common in their
overlap they agree from there on; the text is cut at that seam and the pieces
are encoded in separate tasks too.  A text in which two chunks share no
boundary (one pre-token longer than the overlap) is encoded in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.bpe import PRE_TOKENS, merge_pre_tokens, read_rank_vocabulary, tokenizer_file
from reelstat.sources.tables import read_table

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024

# A chunk's last characters may read differently once more text follows
# ("'r" before "e"), so boundaries there are not compared.
UNSURE_CHARS = 4

SLICE_ROWS = 256
REMEMBERED = 150_000


def _encoder(path: str):
    """Batches whose first column is text: it becomes ``ids``, little-endian 32-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_rank_vocabulary(path)
        known: dict[str, bytes] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                pre_tokens = [PRE_TOKENS.findall(text or "") for text in part[0].to_pylist()]
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set().union(*pre_tokens).difference(known))
                if new:
                    ids, counts = merge_pre_tokens([p.encode() for p in new], vocabulary)
                    flat, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
                    known.update((p, flat[e - 4 * n:e]) for p, e, n in zip(new, ends.tolist(), counts.tolist()))
                encoded = [b"".join(map(known.__getitem__, p)) for p in pre_tokens]
                yield pa.RecordBatch.from_arrays([pa.array(encoded, pa.binary()), *part.columns[1:]],
                                                 ["ids", *part.schema.names[1:]])
    return encode


def _chunker(size: int, overlap: int):
    """Rows (text, doc_id, copies, whole) as overlapping chunks of their text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, doc_id, copies, whole = (column[row].as_py() for column in batch.columns)
                starts = range(0, max(len(text) - overlap, 1), size)
                for chunk, start in enumerate(starts):
                    last = chunk == len(starts) - 1
                    yield pa.RecordBatch.from_pylist([{
                        "doc_id": doc_id, "copies": copies, "whole": whole, "chunk": chunk, "last": last,
                        "start": start, "text": text[start:] if last else text[start:start + size + overlap]}], _CHUNKS)
    return cut


_CHUNKS = pa.schema([("doc_id", pa.int64()), ("copies", pa.int64()), ("whole", pa.string()), ("chunk", pa.int32()),
                     ("last", pa.bool_()), ("start", pa.int64()), ("text", pa.string())])
_CHUNKS_DDL = "doc_id long, copies long, whole string, chunk int, last boolean, start long, text string"


def _boundaries(size: int, overlap: int):
    """Where pre-tokens start in a chunk's overlaps with its neighbours, as positions in the whole text.

    Starts after white space are no seams: white space cut off from the word
    after it would be split differently.
    """

    @F.pandas_udf("head array<long>, tail array<long>")
    def boundaries(text: pd.Series, start: pd.Series) -> pd.DataFrame:
        rows = []
        for chunk, at in zip(text, start):
            begins = [m.start() for m in PRE_TOKENS.finditer(chunk)]
            rows.append(([at + b for b in begins if b < overlap - UNSURE_CHARS],
                         [at + b for b in begins if size <= b < size + overlap - UNSURE_CHARS
                          and not chunk[b - 1].isspace()]))
        return pd.DataFrame(rows, columns=["head", "tail"])
    return boundaries


def _encode_long(texts: DataFrame, path: str, size: int, overlap: int) -> DataFrame:
    """(ids, doc_id) of long texts, with their chunks and then their pieces dealt over tasks."""
    key = ["doc_id", "whole"]
    texts = texts.groupBy("text", "doc_id").agg(F.count("*").alias("copies")).withColumn("whole", F.sha2("text", 256))
    chunks = (texts.mapInArrow(_chunker(size, overlap), _CHUNKS_DDL).repartition(*key, "chunk")
              .withColumn("at", _boundaries(size, overlap)("text", "start")))
    order = Window.partitionBy(*key).orderBy("chunk")
    seam = F.try_element_at(F.array_intersect("at.tail", F.lead("at.head").over(order)), F.lit(1))
    seams = (chunks
             .withColumn("to", F.when(F.col("last"), F.col("start") + F.length("text")).otherwise(seam))
             .withColumn("from", F.when(F.col("chunk") == 0, 0).otherwise(F.lag("to").over(order)))
             .withColumn("agree", F.min(F.col("to").isNotNull()).over(Window.partitionBy(*key))))
    pieces = (seams.select(
        *key, "copies", "chunk", F.when(F.col("agree"), F.col("chunk")).otherwise(0).alias("piece"),
        F.when(F.col("agree"), F.expr("substring(text, int(`from` - start + 1), int(`to` - `from`))"))
        .when(F.col("last"), F.col("text")).otherwise(F.substring("text", 1, size)).alias("part"))
        .groupBy(*key, "copies", "piece").agg(F.sort_array(F.collect_list(F.struct("chunk", "part"))).alias("parts"))
        .select(F.array_join("parts.part", "").alias("text"), *key, "copies", "piece"))
    encoded = pieces.mapInArrow(_encoder(path), "ids binary, doc_id long, whole string, copies long, piece int")
    return (encoded.groupBy(*key, "copies")
            .agg(F.sort_array(F.collect_list(F.struct("piece", F.hex("ids").alias("ids")))).alias("parts"))
            .select(F.unhex(F.array_join("parts.ids", "")).alias("ids"), "doc_id",
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .drop("copy"))


def encode_texts(docs: DataFrame, ranks_path: str, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    No special tokens are made.  Null and empty texts have no ids; null and
    repeated doc_ids are kept row by row; other columns are ignored.
    ``ranks_path`` must be readable on every worker.
    """
    docs = docs.select("text", F.col("doc_id").cast("long").alias("doc_id"))
    is_long = F.coalesce(F.length("text") > chunk_chars + overlap_chars, F.lit(False))
    short = docs.where(~is_long).mapInArrow(_encoder(ranks_path), "ids binary, doc_id long")
    return short.union(_encode_long(docs.where(is_long), ranks_path, chunk_chars, overlap_chars)).select("doc_id", "ids")


def decoder(ranks_path: str):
    """A column function from ids to the bytes of their tokens, end to end."""

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        tokens = read_rank_vocabulary(ranks_path).tokens
        return ids.map(lambda b: b"".join(map(tokens.__getitem__, np.frombuffer(b, "<u4").tolist())))
    return decode


def encoded_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per row of ``docs``: its token count and digests of its ids and of the text decoded from them."""
    return encode_texts(docs, ranks_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoder(ranks_path)("ids"), 256).alias("decoded_sha256"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the ``documents`` table, encoded, decoded and digested."""
    return encoded_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
