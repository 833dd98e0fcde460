"""Byte strings that stand more than once in a corpus, found by merging sorted suffixes.

A suffix array of all positions would move every byte 200 times, so suffixes
start at anchors only: the anchor of a 200-byte string is the place in it
whose 24 bytes have the smallest hash.  Equal strings have their anchor at the
same place, so they are equal left and right of it.  Neighbouring strings
mostly share an anchor and travel as one suffix with the bytes before it.

A task sorts the suffixes of a stretch of text and sends them as runs, one per
bucket of anchors, in front coding: the length shared with the suffix before,
then the rest.  A bucket merges its runs with a loser tree that knows how much
each candidate shares with the last winner and compares only what lies beyond.
The merged order comes with the shared lengths, from which all suffixes that
agree on any number of bytes are read off as neighbours.

Places that very many texts share, such as a notice with other text around it,
are anchors only for strings that hold nothing else.  Their surroundings are
then equal too, and equal suffixes leave a task once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.words import mix, run_hashes, byte_values, text_slices
from reelstat.sources.tables import read_table

STRING_BYTES = 200
ANCHOR_BYTES = 24

# Text that is searched for anchors at once, and that gives one set of runs.
PIECE_BYTES = 2 << 20
RUN_BYTES = 16 << 20

# Suffixes that one bucket should hold, and how much longer than the text all suffixes are.
BUCKET_BYTES = 8_000_000
SUFFIX_GROWTH = 3.3

# An anchor is frequent from this many places on, or from a millionth of the text.
FREQUENT_PLACES = 20_000
MAX_FREQUENT = 1_000_000
SAMPLED_PLACES = 32

_STRETCH = "doc_id long, start int, stop int"
_SENT_DDL = f"bucket int, run binary, {_STRETCH}"
_SENT = pa.schema([("bucket", pa.int32()), ("run", pa.binary()), ("doc_id", pa.int64()),
                   ("start", pa.int32()), ("stop", pa.int32())])


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` bytes from each position."""
    if len(text) < ANCHOR_BYTES:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(text) - 7, "<u8", np.ascontiguousarray(text).data, strides=(1,))
    return mix(eight[:-16] * np.uint64(0x9E3779B97F4A7C15) + mix(eight[8:-8] * np.uint64(0xC2B2AE3D27D4EB4F) + eight[16:]))


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """(doc ids, text, offsets, position of the text in its document); long documents come in several pieces."""
    ids = batch["doc_id"].to_numpy(zero_copy_only=False)
    for first, end, text, offsets in text_slices(batch["text"], PIECE_BYTES):
        if len(text) <= 2 * PIECE_BYTES:
            yield ids[first:end], text, offsets, 0
            continue
        for row in range(end - first):
            for at in range(offsets[row], offsets[row + 1], PIECE_BYTES):
                part = text[at:min(at + PIECE_BYTES + STRING_BYTES - 1, offsets[row + 1])]
                yield ids[first + row:first + row + 1], part, np.array([0, len(part)]), at - offsets[row]


def _is_frequent(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 16, bool)
    table[frequent >> np.uint64(48)] = True
    found = table[hashes >> np.uint64(48)]
    likely = np.flatnonzero(found)
    found[likely] = np.isin(hashes[likely], frequent)
    return found


def anchored_strings(text: np.ndarray, offsets: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first start, last start, anchor, anchor hash) of neighbouring strings with the same anchor."""
    if len(text) < STRING_BYTES:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = _anchor_hashes(text)
    order = hashes >> np.uint64(33)
    if len(frequent):
        order |= _is_frequent(hashes, frequent).astype(np.uint64) << np.uint64(31)
    # The leftmost of equal hashes is the smallest value.
    smallest = (order << np.uint64(32)) | np.arange(len(order), dtype=np.uint64)
    width, places = 1, STRING_BYTES - ANCHOR_BYTES + 1
    while width < places:
        step = min(width, places - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    last_start = np.repeat(offsets[1:] - STRING_BYTES, np.diff(offsets))[:len(smallest)]
    start = np.flatnonzero(np.arange(len(smallest)) <= last_start)
    anchor = (smallest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edge = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1))
    first, last = edge[:-1], edge[1:] - 1
    return start[first], start[last], anchor[first], hashes[anchor[first]]


def _count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, text, offsets, _ in _pieces(batch):
            place, n = np.unique(_anchor_hashes(text), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(place.view(np.int64)), pa.array(n)], ["place", "n"])


def frequent_places(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of frequent 24-byte strings, a million at most, from a sample of about 32 MB at most.

    They decide only by which anchor equal strings meet.
    """
    limit = max(FREQUENT_PLACES, size // MAX_FREQUENT)
    share = min(1.0, SAMPLED_PLACES / limit)
    found = (docs.sample(share, seed=24).mapInArrow(_count_places, "place long, n long").groupBy("place")
             .agg(F.sum("n").alias("n")).where(F.col("n") >= limit * share).select("place").toArrow())
    return np.sort(found["place"].to_numpy().astype(np.int64).view(np.uint64))


def merge_stretches(doc_id: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """The union of stretches, per document and in order."""
    order = np.lexsort((start, doc_id))
    doc_id, start, stop = doc_id[order], start[order].astype(np.int64), stop[order].astype(np.int64)
    # One line for all documents, each far beyond the end of the one before.
    shift = np.cumsum(np.diff(doc_id, prepend=doc_id[:1]) != 0) << 32
    reach = np.maximum.accumulate(stop + shift)
    new = np.append(True, (start + shift)[1:] > reach[:-1])[:len(start)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    return doc_id[first], start[first].astype(np.int32), (reach[last] - shift[last]).astype(np.int32)


def _shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree on the first ``known`` bytes."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differ.bit_length() + 7) // 8


# (suffix, bytes before the anchor, doc id, position of the anchor)
Suffix = tuple[bytes, bytes, int, int]


def pack_run(suffixes: list[Suffix]) -> bytes:
    """Sorted suffixes in front coding."""
    shared = [0, *[_shared(a[0], b[0], 0) for a, b in zip(suffixes, suffixes[1:])]]
    text, before, doc_id, anchor = zip(*suffixes)
    return b"".join([
        len(suffixes).to_bytes(8, "little"), np.array(doc_id, np.int64).tobytes(), np.array(anchor, np.int32).tobytes(),
        bytes(shared), bytes(len(t) - s for t, s in zip(text, shared)), bytes(map(len, before)),
        *[t[s:] for t, s in zip(text, shared)], *before])


def unpack_run(data: bytes) -> Iterator[tuple[int, Suffix]]:
    """Suffixes of a run, each with the length it shares with the one before."""
    n = int.from_bytes(data[:8], "little")
    doc_id = np.frombuffer(data, np.int64, n, 8).tolist()
    anchor = np.frombuffer(data, np.int32, n, 8 + 8 * n).tolist()
    shared, rest, left = (data[8 + (12 + i) * n:8 + (13 + i) * n] for i in range(3))
    at = 8 + 15 * n
    at_left = at + sum(rest)
    text = b""
    for i in range(n):
        text = text[:shared[i]] + data[at:at + rest[i]]
        yield shared[i], (text, data[at_left:at_left + left[i]], doc_id[i], anchor[i])
        at += rest[i]
        at_left += left[i]


def merge_runs(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """All suffixes in order, each with the length it shares with the one before.

    Every inner node of the tree keeps the loser of its last match, with the
    length it shares with the winner.  Who shares more with the last winner is
    smaller; only a tie needs a look at the bytes, beyond those shared.
    """
    used_up = (-1, None)
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    losers: list = [None] * leaves

    def match(a, b):
        """(winner, loser); each is (shared length, suffix, run)."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        x, y = a[1][0], b[1][0]
        shared = _shared(x, y, a[0])
        if x[shared:shared + 1] <= y[shared:shared + 1]:
            return a, (shared, *b[1:])
        return b, (shared, *a[1:])

    level = [(*next(runs[i], used_up), i) if i < len(runs) else (*used_up, i) for i in range(leaves)]
    while len(level) > 1:
        half = len(level) // 2
        results = [match(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in results]
        level = [winner for winner, _ in results]
    winner = level[0]
    while winner[0] >= 0:
        yield winner[:2]
        run = winner[2]
        winner = (*next(runs[run], used_up), run)
        node = (run + leaves) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def _run_sender(buckets: int, frequent: np.ndarray):
    def stretches(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        doc_id, start, stop = merge_stretches(*np.array(found, np.int64).T)
        return pa.RecordBatch.from_arrays([
            pa.array((doc_id % buckets).astype(np.int32)), pa.nulls(len(doc_id), pa.binary()), pa.array(doc_id),
            pa.array(start), pa.array(stop)], schema=_SENT)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        held: dict[bytes, tuple[int, int, int, int]] = {}
        repeats: list[tuple[int, int, int]] = []
        size = 0

        def finished() -> Iterator[pa.RecordBatch]:
            if repeats:
                yield stretches(repeats)
            runs: dict[int, list[Suffix]] = {}
            for text, (bucket, before, doc_id, start) in held.items():
                runs.setdefault(bucket, []).append((text[before:], text[:before], doc_id, start + before))
            held.clear()
            repeats.clear()
            for bucket, suffixes in runs.items():
                suffixes.sort()
                yield pa.RecordBatch.from_arrays([
                    pa.array([bucket], pa.int32()), pa.array([compress(pack_run(suffixes))], pa.binary()),
                    *(pa.nulls(1, field.type) for field in list(_SENT)[2:])], schema=_SENT)

        for batch in batches:
            for ids, text, offsets, base in _pieces(batch):
                first, last, anchor, place = anchored_strings(text, offsets, frequent)
                row = np.searchsorted(offsets, first, "right") - 1
                data = text.tobytes()
                columns = (first, last + STRING_BYTES, anchor - first, mix(place) % np.uint64(buckets), ids[row],
                           first - offsets[row] + base)
                for begin, end, before, bucket, doc_id, start in zip(*[c.tolist() for c in columns]):
                    string = data[begin:end]
                    known = held.setdefault(string, (bucket, before, doc_id, start))
                    if known[2:] != (doc_id, start):
                        # All strings in it are repeats, here and where it stood first.
                        repeats.append((doc_id, start, start + len(string)))
                        repeats.append((known[2], known[3], known[3] + len(string)))
                size += len(text)
                if size > RUN_BYTES:
                    yield from finished()
                    size = 0
        yield from finished()
    return send


def _repeats_in_order(shared: np.ndarray, suffixes: list[Suffix]) -> tuple[np.ndarray, ...]:
    """(doc id, start, stop) covered by strings that stand twice among sorted suffixes."""
    text_size = np.array([len(s[0]) for s in suffixes])
    before = np.frombuffer(b"".join(s[1] for s in suffixes), np.uint8)
    left_size = np.array([len(s[1]) for s in suffixes])
    left_end = np.cumsum(left_size)
    values = byte_values(before)
    at = np.arange(len(suffixes))
    least, most = np.full(len(at), STRING_BYTES), np.full(len(at), -1)
    for left in range(STRING_BYTES - ANCHOR_BYTES + 1):
        right = STRING_BYTES - left
        group = np.maximum.accumulate(np.where(shared < right, at, 0))
        rows = np.flatnonzero((left_size >= left) & (text_size >= right))
        rows = rows[np.bincount(group[rows], minlength=len(at))[group[rows]] > 1]
        if not len(rows):
            continue
        # Strings are equal if they agree on the right (one group) and on the bytes to the left.
        left_hash = run_hashes(values, left_end[rows] - left, left_end[rows])
        order = np.lexsort((left_hash, group[rows]))
        rows, left_hash = rows[order], left_hash[order]
        same = (np.diff(group[rows]) == 0) & (np.diff(left_hash) == 0)
        repeated = rows[np.append(same, False) | np.append(False, same)]
        least[repeated] = np.minimum(least[repeated], left)
        most[repeated] = left
    found = np.flatnonzero(most >= 0)
    doc_id, anchor = np.array([s[2:] for s in suffixes], np.int64).T
    return doc_id[found], anchor[found] - most[found], anchor[found] - least[found] + STRING_BYTES


def _merge_bucket(table: pa.Table) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    found = [table.select(["doc_id", "start", "stop"]).filter(table["doc_id"].is_valid())]
    runs = [unpack_run(decompress(run.as_buffer())) for run in table["run"].drop_null()]
    shared, suffixes = [], []
    for same, suffix in merge_runs(runs):
        # A suffix counts only next to one with the same anchor.
        if shared and same < ANCHOR_BYTES and shared[-1] < ANCHOR_BYTES:
            shared.pop()
            suffixes.pop()
        shared.append(same)
        suffixes.append(suffix)
    if len(suffixes) > 1:
        stretches = merge_stretches(*_repeats_in_order(np.array(shared), suffixes))
        found.append(pa.table(list(stretches), schema=found[0].schema))
    return pa.concat_tables(found)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): bytes covered by 200-byte strings that also start elsewhere; stretches may overlap."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    send = _run_sender(1 + int(size * SUFFIX_GROWTH / BUCKET_BYTES), frequent_places(docs, size))
    return docs.mapInArrow(send, _SENT_DDL).groupBy("bucket").applyInArrow(_merge_bucket, _STRETCH)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            rows = []
            for text, stretches in zip(part["text"].to_pylist(), part["stretches"].to_pylist()):
                text = text or b""
                kept, end, spans = [], 0, 0
                for s in sorted(stretches or [], key=lambda s: s["start"]):
                    start, stop = min(s["start"], len(text)), min(s["stop"], len(text))
                    if stop > end:
                        spans += start > end or not spans
                        kept.append(text[end:start])
                        end = stop
                kept = b"".join([*kept, text[end:]])
                rows.append((len(text), len(text) - len(kept), spans, kept))
            n_bytes, n_removed, n_spans, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    Each byte of the UTF-8 text is removed that lies in a 200-byte string
    which also starts anywhere else, be it in the same document; the first of
    several goes as well.  Strings are judged on the input and never cross
    documents.  ``n_spans`` counts the unbroken stretches removed, ``kept``
    holds the bytes left, which may begin or end within a character.  Null
    texts are empty.  Rows without id stay whole and take nothing from others.
    Repeated rows are repeats of each other.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    stretches = repeated_stretches(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("stretches"))
    return (docs.join(stretches, "doc_id", "left").withColumn("text", F.col("text").cast("binary"))
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each of the ``documents`` are repeats, and a digest of what is left."""
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
