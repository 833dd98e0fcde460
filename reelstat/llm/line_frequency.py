"""Quality rules from how often a site repeats its lines.

Lines that many texts of one host share are navigation, notices and other
furniture.  They are counted by the hash of their normalised text, taken out,
and documents of which little is left are rejected, next to base rules on
length and repetition inside a document.  Everything runs on built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.joins import join_checked
from reelstat.session import ensure_checkpoint_dir
from reelstat.sources.tables import read_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30

# A line is furniture if more than this share of a host's distinct texts hold it, and more than this many.
MAX_LINE_PERCENT = 1
MAX_LINE_TEXTS = 10

# Documents keep at least this share of their words, and MIN_WORDS words.
MIN_LEFT_PERCENT = 50

_SPACE = r"\x20\x09-\x0D"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SPACE}]+"), "")


def _word_lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))


def _window_hashes(words: Column) -> Column:
    """Hash of every 8-word window; null for texts with fewer than two."""
    last = F.size(words) - REPEAT_WINDOW + 1
    return F.when(last > 1, F.transform(
        F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW))))


def _covered(starts: Column) -> Column:
    """Words covered by windows at these sorted starts."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(starts, state, lambda acc, s: F.struct(
        (s + REPEAT_WINDOW).alias("end"), (acc["n"] + s + REPEAT_WINDOW - F.greatest(acc["end"], s)).alias("n")))["n"]


def text_measures(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words for the column ``text`` (not null)."""
    text = F.col("text")
    measured = docs.select(
        "*", _words(text).alias("words"), _word_lines(text).alias("lines"),
        F.length(F.regexp_replace(text, f"[{_SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    measured = measured.withColumn("windows", _window_hashes(F.col("words")))
    # Only texts with a repeated window are sorted to find where.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    measured = measured.withColumn("placed", placed)
    same = lambda x, at: F.coalesce(F.get("placed", at)["h"] == x["h"], F.lit(False))
    starts = F.array_sort(F.transform(F.filter("placed", lambda x, at: same(x, at - 1) | same(x, at + 1)), lambda x: x["i"]))
    return measured.select(
        *docs.columns, F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(starts), F.lit(0)).cast("long").alias("n_repeat_words"))


def _line_hash(line: Column) -> Column:
    """Hash of a line in lower case, white space collapsed, digits alike."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]", "0"), f"[{_SPACE}]+", " ")))


def _line_hashes(text: Column) -> Column:
    """(hash, words) of each line with a word."""
    return F.transform(_word_lines(text), lambda line: F.struct(
        _line_hash(line).alias("line"), F.size(_words(line)).alias("words")))


def frequent_line_words(docs: DataFrame) -> DataFrame:
    """(key, words, lines): words in lines that are furniture by ``MAX_LINE_PERCENT`` and ``MAX_LINE_TEXTS``, and their hashes.

    ``docs`` has key, host and text; rows with equal keys are copies and count once.
    """
    lines = docs.select("key", "host", _line_hashes(F.col("text")).alias("lines"))
    # Each text also has one null line, whose count is the number of the host's texts.
    texts = lines.select("key", "host", F.array_distinct("lines.line").alias("lines")).distinct()
    counted = (texts.select("host", F.explode(F.array_append("lines", F.lit(None))).alias("line"))
               .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > MAX_LINE_TEXTS)
               .select(F.concat("host", F.lit("")).alias("host"), "line", "n").checkpoint())
    totals = counted.where("line is null").select("host", F.col("n").alias("texts"))
    counted = (join_checked(counted.where("line is not null"), totals, "host")
               .where(100 * F.col("n") > MAX_LINE_PERCENT * F.col("texts")).select("host", "line"))
    # Copies of a document give equal rows, of which one counts.
    placed = (lines.select("key", "host", F.posexplode("lines").alias("place", "at"))
              .select("key", "host", "place", "at.line", "at.words").distinct())
    return join_checked(placed, counted, ["host", "line"]).groupBy("key").agg(
        F.sum("words").alias("words"), F.collect_set("line").alias("lines"))


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, host and text without nulls, and a key of host and text, as ids may be missing or repeated."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    return docs.withColumn("key", F.md5(F.concat_ws("\n", "host", "text")))


def remove_frequent_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text) for every row of ``docs`` (doc_id, host, text), without the lines that the host repeats.

    All other lines stay as they are, blank ones too.  Null texts become empty.
    """
    docs = _keyed(docs)
    frequent = frequent_line_words(docs).select(F.lower("key").alias("key"), "lines")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains("lines", _line_hash(line)), F.lit(False)))
    return docs.join(frequent, "key", "left").select("doc_id", F.array_join(kept, "\n").alias("text"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, host, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_frequent (words in the host's frequent lines),
    base_failed (too short or too repetitive) and kept (base passed, and
    enough words left without frequent lines).  Null texts have no words and
    fail.  Documents without host count as one host.  Copies of a text count
    once for its lines and get the same verdict; null ids are kept as they
    are.  Other columns are ignored.
    """
    docs = _keyed(docs)
    frequent = frequent_line_words(docs)
    measured = text_measures(docs).drop("text", "host")
    left = F.col("n_words") - F.col("n_frequent")
    return (measured.join(frequent.select(F.lower("key").alias("key"), "words"), "key", "left")
            .withColumn("n_frequent", F.coalesce("words", F.lit(0)).cast("long"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_frequent", "base_failed",
                    (~F.col("base_failed") & (left >= MIN_WORDS) & (100 * left >= MIN_LEFT_PERCENT * F.col("n_words"))).alias("kept")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-frequency verdicts for the ``documents`` table, with ``source`` as the host."""
    return judge_documents(read_table(spark, tables_dir, "documents").select("doc_id", F.col("source").alias("host"), "text"))
