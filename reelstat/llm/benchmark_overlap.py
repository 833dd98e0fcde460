"""Passages of benchmark items found in training documents by a prefix-filtered set join.

Every item is cut into windows of 13 words.  A document that contains a
window contains all its words, so it is enough to join on one of them: the
word that the fewest documents use.  Where that word stands fixes where the
window must begin, which bounds the position and the length left, and the
window's words are then compared one by one.

Documents are read twice, to count words and to find windows, however many
items there are.  Their words stream past a table of windows whose size is
checked.  Where there are more windows than fit, the words stream past the
places at which windows can begin, and only the word runs found there are
shuffled to the windows.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.session import ensure_checkpoint_dir
from reelstat.sources.tables import read_table

WINDOW_WORDS = 13

# A document is contaminated from this share of hit words on.
CONTAMINATED_PERCENT = 5

# Rows that are broadcast at most: windows take about 400 bytes each, words and beginnings 80.
BROADCAST_WINDOWS = 100_000
BROADCAST_WORDS = 500_000

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def benchmark_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, in their own case."""
    pieces = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.array_remove(pieces, "")


def _lower(word: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(word, _LETTERS, _LETTERS.lower())


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, window): the distinct 13-word windows of each item; a shorter item is one window."""
    words = items.select("item_id", F.transform(benchmark_words(F.col("text")), _lower).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    return words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW_WORDS))).alias("window")).distinct()


def _rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(window, word, before, size): each window with its word in the fewest documents; windows with an unused word go."""
    places = windows.select("window", F.posexplode("window").alias("before", "as_is")).withColumn("word", F.lower("as_is"))
    vocabulary = places.select("word").distinct().checkpoint()
    used = docs.select(F.explode(F.array_distinct(benchmark_words(F.col("text")))).alias("as_is")).select(F.lower("as_is").alias("word"))
    if vocabulary.count() <= BROADCAST_WORDS:
        frequency = F.broadcast(used.join(F.broadcast(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n")))
    else:
        frequency = used.groupBy("word").agg(F.count("*").alias("n"))
    ranked = (places.join(frequency, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "before")).alias("rarest")))
    return ranked.where("rarest.n > 0").select("window", "rarest.word", "rarest.before", F.size("window").alias("size"))


def _occurrences(texts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(text_key, window, start, size): where the windows stand in ``texts`` (text_key, words)."""
    placed = texts.select("text_key", "words", F.posexplode("words").alias("place", "as_is"))
    start, n_words, skipped = F.col("place") - F.col("before"), F.size("words"), F.lit(0)
    few = prefixes.count() <= BROADCAST_WINDOWS
    begins = F.broadcast(prefixes) if few else prefixes.select("word", "before", "size").distinct().checkpoint()
    if not few and begins.count() <= BROADCAST_WORDS:
        begins = F.broadcast(begins)
    elif not few:
        # Both sides are shuffled: a word takes only its neighbours along, not the whole text.
        skipped = F.greatest(F.col("place") - WINDOW_WORDS + 1, F.lit(0))
        placed = placed.select("text_key", F.slice("words", skipped + 1, 2 * WINDOW_WORDS - 1).alias("words"), "place", "as_is",
                               n_words.alias("n_words"))
        n_words = F.col("n_words")
    # Compared as one string: a higher-order function here would end code
    # generation, and every word's row would then carry a copy of all words.
    # Spark may look at it before it drops beginnings outside the text.
    occurrence = _lower(F.array_join(F.slice("words", F.greatest(start - skipped, F.lit(0)) + 1, F.col("size")), " "))
    found = (placed.join(begins, F.lower("as_is") == F.col("word"))
             .where((start >= 0) & (start + F.col("size") <= n_words)))
    if few:
        return found.where(occurrence == F.array_join("window", " ")).select("text_key", "window", start.alias("start"), "size")
    return (found.select("text_key", start.alias("start"), "size", occurrence.alias("occurrence"))
            .join(prefixes.select("window", F.array_join("window", " ").alias("occurrence")), "occurrence")
            .select("text_key", "window", "start", "size"))


def find_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) for every row of ``docs`` (doc_id, text).

    Words are runs of ASCII letters and digits and of any non-ASCII
    characters, with A-Z in lower case.  A word is hit when it lies inside an
    occurrence of a window of ``items`` (item_id, text); ``item_ids`` are the
    items with such windows, as sorted strings.  Null texts have no words, on
    either side.  Results depend on the text alone, so null and repeated ids
    are kept row by row.  Items without id hit words but are not listed.
    Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    owned = item_windows(items.select("item_id", "text")).checkpoint()
    prefixes = _rarest_words(docs, owned.select("window").distinct()).checkpoint()

    text_key = F.md5(F.coalesce("text", F.lit("")))
    texts = docs.select(text_key.alias("text_key"), benchmark_words(F.col("text")).alias("words"))
    found = _occurrences(texts, prefixes).distinct().checkpoint()

    # Windows in order of their start; each adds the words after the furthest end so far.
    spans = F.array_sort(F.collect_set(F.struct("start", "size")))
    empty = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(spans, empty, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["start"] + s["size"]).alias("end"),
        (acc["n"] + F.greatest(s["start"] + s["size"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n")))
    hits = found.groupBy("text_key").agg(covered["n"].alias("n_hit"))
    sources = (found.select("text_key", "window").distinct().join(owned, "window")
               .groupBy("text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    hits = hits.join(sources, "text_key", "left").select(F.lower("text_key").alias("text_key"), "n_hit", "item_ids")
    return (docs.select("doc_id", text_key.alias("text_key"), F.size(benchmark_words(F.col("text"))).cast("long").alias("n_words"))
            .join(hits, "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= CONTAMINATED_PERCENT * F.col("n_words"))))


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the ``documents`` table with the ``benchmark`` items."""
    found = find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
