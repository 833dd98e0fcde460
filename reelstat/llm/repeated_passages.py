"""Passages that stand in more than one document, found by super-k-mers.

A window is 13 consecutive words of one document.  Consecutive windows with
the same minimiser (the smallest hash among their runs of three words, or of
more in a large corpus) travel as one packed string to the bucket of that
minimiser, so equal windows always meet and overlapping ones are sent once.
The bucket unpacks its strings, sorts the windows and finds the smallest
document in which each starts.

Before anything is sent, a task drops packed strings that it has seen in a
smaller document: all their windows are known to be repeats.  A passage shared
by very many documents so leaves each task once.  Strings for one bucket are
compressed together.

A minimiser that would overfill a bucket, such as a byline with other words
around it each time, is found beforehand from a sample.  Its windows travel
singly, as two hashes each, to buckets by their own hash: equal windows still
meet, and the others spread over all tasks.  A bitmap of bounded size tells
frequent minimisers; others that share a cell with one go the same way.  A task
remembers the windows that it last met more than once, so a window that stands
in a third of all documents leaves each task a few times, not once per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.words import Words, find_words, mix, run_hashes, text_slices, word_windows
from reelstat.sources.tables import read_table

WINDOW_WORDS = 13

# Runs of so many words are rare enough to deal text by, up to this much text; each further word serves 32 times as much.
MINIMISER_WORDS = 3
MINIMISER_TEXT_BYTES = 1_000_000_000

# Text that one bucket should hold once unpacked, with its overlaps.
BUCKET_BYTES = 6_000_000
PACKED_GROWTH = 3

# Text from which frequent minimisers are found: this share, but not less than this much.  It decides only where windows meet.
SAMPLE_SHARE = 1 / 16
SAMPLE_BYTES = 64_000_000

# Cells of the bitmap of frequent minimisers: 64 for each bucket, but 8 MB in all at most.
MAP_CELLS = 1 << 15
MAX_MAP_CELLS = 1 << 26

# Repeated windows that a task remembers, of 24 bytes each.
REMEMBERED_WINDOWS = 200_000

_SECOND_SALT = np.uint64(0xD6E8FEB86659FD93)
_SENT_DDL = "bucket int, packed binary, doc_id long, first int, words int"
_SENT = pa.schema([("bucket", pa.int32()), ("packed", pa.binary()), ("doc_id", pa.int64()),
                    ("first", pa.int32()), ("words", pa.int32())])


def _gather(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all ``text[s:s + n]`` end to end."""
    ends = np.cumsum(sizes)
    return text[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _runs(doc_id: np.ndarray, start: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted (doc_id, first word, word count) of the stretches that windows starting at ``start`` cover."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    new = np.append(True, (doc_id[1:] != doc_id[:-1]) | (start[1:] > start[:-1] + words))[:len(start)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return doc_id[first], start[first], start[last[:len(first)]] + words - start[first]


def minimiser_words(size: int) -> int:
    """Words in a minimiser for ``size`` bytes of text."""
    return MINIMISER_WORDS + min(5, int(np.log(max(1, size / MINIMISER_TEXT_BYTES)) / np.log(32)))


def _super_k_mers(words: Words, k: int) -> tuple[np.ndarray, ...]:
    """Start and hash of each window, and minimiser, first and last window of each run of windows that share one."""
    starts, windows = word_windows(words, WINDOW_WORDS)
    if not len(starts):
        return starts, windows, windows, starts, starts
    at_word = np.arange(len(words.hashes) - k + 1)
    smallest = run_hashes(words.hashes, at_word, at_word + k)
    covered, runs = 1, WINDOW_WORDS - k + 1
    while covered < runs:  # minima over 2, 4, 8 and then all runs of a window
        step = min(covered, runs - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    minimiser = smallest[starts]
    new = np.append(True, (minimiser[1:] != minimiser[:-1]) | (np.diff(starts) > 1))
    first = np.flatnonzero(new)
    return starts, windows, minimiser[first], first, np.append(first[1:], len(starts)) - 1


def _cell(minimiser: np.ndarray, cells: int) -> np.ndarray:
    return (mix(minimiser) >> np.uint64(32)) & np.uint64(cells - 1)


def _cell_bytes(k: int, cells: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, text, offsets in text_slices(batch["text"], 3 << 20):
                words = find_words(text, offsets)
                starts, _, minimiser, first, last = _super_k_mers(words, k)
                if len(starts):
                    size = words.ends[starts[last] + WINDOW_WORDS - 1] - words.starts[starts[first]]
                    distinct, at = np.unique(_cell(minimiser, cells), return_inverse=True)
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.astype(np.int64)), pa.array(
                        np.bincount(at, size).astype(np.int64))], ["cell", "bytes"])
    return weigh


def _frequent_cells(docs: DataFrame, size: int, buckets: int) -> np.ndarray:
    """A bitmap of minimisers by ``_cell``: set where their strings would fill a bucket by themselves."""
    cells = min(MAX_MAP_CELLS, max(MAP_CELLS, 1 << (64 * buckets - 1).bit_length()))
    share = min(1.0, max(SAMPLE_SHARE, SAMPLE_BYTES / max(size, 1)))
    sample = docs if share == 1 else docs.sample(share, seed=13)
    # Spark counts the positions of a bitmap from one, in parts of 32,768 bits.
    position = F.col("cell") + 1
    parts = (sample.select("text").mapInArrow(_cell_bytes(minimiser_words(size), cells), "cell long, bytes long")
             .groupBy("cell").agg(F.sum("bytes").alias("bytes"))
             .where(F.col("bytes") * PACKED_GROWTH > share * BUCKET_BYTES)
             .groupBy(F.bitmap_bucket_number(position).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")).collect())
    bitmap = np.zeros((cells // MAP_CELLS, MAP_CELLS // 8), np.uint8)
    for row in parts:
        bitmap[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def _is_frequent(minimiser: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    cell = _cell(minimiser, 8 * len(bitmap)).astype(np.int64)
    return (bitmap[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1


def _known(window: np.ndarray, second: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by window, and which windows in it also start in a smaller document."""
    order = np.lexsort((owner, second, window))
    new = np.append(True, (np.diff(window[order]) != 0) | (np.diff(second[order]) != 0))[:len(order)]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order, owner[order] > owner[order[lead]]


def _found_batch(owner: np.ndarray, place: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Windows known to be repeats, as stretches."""
    found = _runs(owner, place, WINDOW_WORDS)
    return pa.RecordBatch.from_arrays([
        pa.array((found[0] % buckets).astype(np.int32)), pa.nulls(len(found[0]), pa.binary()),
        *(pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int32(), pa.int32())))], schema=_SENT)


def _packed_batch(bucket: np.ndarray, packed: list[bytes]) -> pa.RecordBatch:
    n = len(packed)
    return pa.RecordBatch.from_arrays([
        pa.array(bucket.astype(np.int32)), pa.array(packed, pa.binary()), pa.nulls(n, pa.int64()),
        pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32())], schema=_SENT)


class _Remembered:
    """The smallest document of each window that a task met more than once, as far as there is room."""

    def __init__(self):
        self.window = self.second = np.zeros(0, np.uint64)
        self.owner = np.zeros(0, np.int64)

    def known(self, window: np.ndarray, second: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``_known`` for these windows and all remembered ones; remembers those that repeat."""
        old = len(self.window)
        window, second, owner = (np.append(*pair) for pair in (
            (self.window, window), (self.second, second), (self.owner, owner)))
        order, known = _known(window, second, owner)
        new = np.append(True, (np.diff(window[order]) != 0) | (np.diff(second[order]) != 0))[:len(order)]
        lead = np.flatnonzero(new)
        smallest, repeated = order[lead], np.diff(np.append(lead, len(order))) > 1
        # Windows that repeat in these texts come first; older ones take the room that is left.
        kept = np.append(smallest[repeated], smallest[~repeated & (smallest < old)])[:REMEMBERED_WINDOWS]
        self.window, self.second, self.owner = window[kept], second[kept], owner[kept]
        own = order >= old
        return order[own] - old, known[own]


def _packer(buckets: int, k: int, frequent: np.ndarray):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        remembered = _Remembered()
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for at, end, text, offsets in text_slices(batch["text"], 3 << 20):
                words = find_words(text, offsets)
                starts, windows, minimiser, first, last = _super_k_mers(words, k)
                if not len(starts):
                    continue
                word, count = starts[first], starts[last] + WINDOW_WORDS - starts[first]
                row = np.searchsorted(words.bounds, word, "right") - 1
                owner, place = ids[at:end][row], word - words.bounds[row]

                # Of equal strings only those of the smallest document go on.
                whole = run_hashes(words.hashes, word, word + count)
                other = run_hashes(words.hashes ^ _SECOND_SALT, word, word + count)
                order = np.lexsort((place, owner, other, whole))
                same = np.append(False, (np.diff(whole[order]) == 0) & (np.diff(other[order]) == 0))
                lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
                known = owner[order] > owner[order[lead]]
                repeat = order[known]
                if len(repeat):
                    spans = count[repeat] - WINDOW_WORDS + 1
                    window = np.repeat(place[repeat] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
                    yield _found_batch(np.repeat(owner[repeat], spans), window, buckets)

                sent = order[~known]
                single = _is_frequent(minimiser[sent], frequent)
                if single.any():
                    alone, sent = sent[single], sent[~single]
                    spans = last[alone] - first[alone] + 1
                    at_window = np.arange(spans.sum()) + np.repeat(first[alone] - np.cumsum(spans) + spans, spans)
                    begin, window, own = starts[at_window], windows[at_window], np.repeat(owner[alone], spans)
                    where = (begin - np.repeat(words.bounds[row[alone]], spans)).astype(np.int32)
                    second = run_hashes(words.hashes ^ _SECOND_SALT, begin, begin + WINDOW_WORDS)
                    order, known = remembered.known(window, second, own)
                    if known.any():
                        yield _found_batch(own[order[known]], where[order[known]], buckets)
                    order = order[~known]
                    bucket = mix(window[order]) % np.uint64(buckets)
                    by_bucket = np.argsort(bucket, kind="stable")
                    order, bucket = order[by_bucket], bucket[by_bucket]
                    cuts = np.flatnonzero(np.append(True, np.diff(bucket) > 0))
                    # A count below zero tells hashes from text.
                    yield _packed_batch(bucket[cuts], [compress(b"".join([
                        np.int64(-len(w)).tobytes(), window[w].tobytes(), second[w].tobytes(), own[w].astype(np.int64).tobytes(),
                        where[w].tobytes()])) for w in np.split(order, cuts[1:])])
                if not len(sent):
                    continue
                bucket = (mix(minimiser[sent]) % np.uint64(buckets)).astype(np.int32)
                by_bucket = np.argsort(bucket, kind="stable")
                sent, bucket = sent[by_bucket], bucket[by_bucket]
                cuts = np.flatnonzero(np.append(True, np.diff(bucket) > 0))
                packed = []
                for s in np.split(sent, cuts[1:]):
                    begin = words.starts[word[s]]
                    size = words.ends[word[s] + count[s] - 1] - begin
                    packed.append(compress(b"".join([
                        np.int64(len(s)).tobytes(), owner[s].astype(np.int64).tobytes(),
                        place[s].astype(np.int32).tobytes(), size.astype(np.int32).tobytes(),
                        _gather(text, begin, size).tobytes()])))
                yield _packed_batch(bucket[cuts], packed)
    return pack


def _sort_bucket(table: pa.Table) -> pa.Table:
    """Stretches (doc_id, first, words) whose windows start in a smaller document, with those found before."""
    known = table.select(["doc_id", "first", "words"]).filter(table["doc_id"].is_valid())
    hashes, seconds, owners, places = [], [], [], []
    for packed in table["packed"].drop_null():
        data = zstandard.ZstdDecompressor().decompress(packed.as_py())
        n = int(np.frombuffer(data, np.int64, 1)[0])
        if n < 0:
            window, second = np.frombuffer(data, np.uint64, -2 * n, 8).reshape(2, -n)
            hashes.append(window)
            seconds.append(second)
            owners.append(np.frombuffer(data, np.int64, -n, 8 - 16 * n))
            places.append(np.frombuffer(data, np.int32, -n, 8 - 24 * n))
            continue
        owner = np.frombuffer(data, np.int64, n, 8)
        place, size = np.frombuffer(data, np.int32, 2 * n, 8 + 8 * n).reshape(2, n)
        words = find_words(np.frombuffer(data, np.uint8, offset=8 + 16 * n), np.append(0, np.cumsum(size, dtype=np.int64)))
        starts, window = word_windows(words, WINDOW_WORDS)
        row = np.searchsorted(words.bounds, starts, "right") - 1
        hashes.append(window)
        seconds.append(run_hashes(words.hashes ^ _SECOND_SALT, starts, starts + WINDOW_WORDS))
        owners.append(owner[row])
        places.append((place[row] + starts - words.bounds[row]).astype(np.int32))
    if not hashes:
        return known
    window, second, owner, place = map(np.concatenate, (hashes, seconds, owners, places))
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    by_window, repeated = _known(window[order], second[order], owner[order])
    repeat = order[by_window[repeated]]
    found = _runs(owner[repeat], place[repeat], WINDOW_WORDS)
    return pa.concat_tables([known, pa.table([found[0], found[1].astype(np.int32), found[2].astype(np.int32)],
                                             schema=known.schema)])


def deal_windows(docs: DataFrame) -> DataFrame:
    """Packed windows of ``docs`` (doc_id, text) by ``bucket``; equal windows share one."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size * PACKED_GROWTH // BUCKET_BYTES
    return docs.mapInArrow(_packer(buckets, minimiser_words(size), _frequent_cells(docs, size, buckets)), _SENT_DDL)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, first, words): stretches of words covered by windows that also start in a smaller doc_id.

    ``first`` counts words from 0.  Stretches of one document may overlap.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return deal_windows(docs).groupBy("bucket").applyInArrow(_sort_bucket, "doc_id long, first int, words int")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            totals, removed, kept = [], [], []
            for text, stretches in zip(part["text"].to_pylist(), part["stretches"].to_pylist()):
                words = (text or "").encode().split()
                cut = np.zeros(len(words), bool)
                for s in stretches or []:
                    cut[s["first"]:s["first"] + s["words"]] = True
                totals.append(len(words))
                removed.append(int(cut.sum()))
                kept.append(b" ".join(w for w, c in zip(words, cut.tolist()) if not c) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space.  Each word covered by a
    13-word window that also starts in a document with a smaller id is
    removed; windows are judged on the input.  Kept words are joined by one
    space.  Null texts have no words.  Rows without id keep all their words
    and take none from others; repeated ids keep theirs from each other.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    stretches = repeated_stretches(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "words")).alias("stretches"))
    return docs.join(stretches, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` are repeats, and a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
