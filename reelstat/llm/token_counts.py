"""Token counts of whole texts under a ``tokenizer.json`` vocabulary."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.bpe import PRE_TOKENS, merge_pre_tokens, read_json_vocabulary, tokenizer_file
from reelstat.sources.tables import read_table

TOKEN_LIMIT = 512

# Texts handled together, and distinct pre-tokens whose counts a task remembers.
SLICE_ROWS = 256
REMEMBERED = 200_000


def _splitter(path: str):
    """Pre-tokens of a text without special strings.

    Libraries disagree on letters and digits added to Unicode lately, which
    Python's tables call unassigned.  The tokenizer itself splits the rare
    texts that hold any.
    """
    own = []

    def split(text: str) -> list[str]:
        if text.isascii() or all(unicodedata.category(c) != "Cn" for c in set(text)):
            return PRE_TOKENS.findall(text)
        if not own:
            own.append(Tokenizer.from_file(path).pre_tokenizer)
        return [text[start:end] for _, (start, end) in own[0].pre_tokenize_str(text)]
    return split


def _counter(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_json_vocabulary(path)
        split = _splitter(path)
        special = regex.compile("|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) or r"(?!)")
        known: dict[str, int] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = [t or "" for t in part["text"].to_pylist()]
                specials = [0] * len(texts)
                pre_tokens = []
                for i, text in enumerate(texts):
                    pieces = special.split(text)
                    specials[i] = len(pieces) - 1
                    pre_tokens.append([p for piece in pieces for p in split(piece)])
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set().union(*pre_tokens).difference(known))
                if new:
                    known.update(zip(new, merge_pre_tokens([p.encode() for p in new], vocabulary)[1].tolist()))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()),
                    pa.array([n + sum(map(known.__getitem__, p)) for n, p in zip(specials, pre_tokens)], pa.int64()),
                    part["n_bytes"].cast(pa.int64()),
                ], ["doc_id", "n_tokens", "n_bytes"])
    return count


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    No begin or end tokens are added; a special token's string inside a text
    is that one token.  Null texts count as empty: no bytes, no tokens.  Null
    and repeated ids are kept as they are, row by row; other columns are
    ignored.  ``vocabulary_path`` must be readable on every worker.
    """
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return (sized.mapInArrow(_counter(vocabulary_path), "doc_id long, n_tokens long, n_bytes long")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
