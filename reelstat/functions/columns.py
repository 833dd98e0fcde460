"""Column expressions shared by the operators.

Patterns that must match to the end close with ``\\z``: ``$`` also matches
before a final line terminator, U+2028 and U+0085 included.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing runs in a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The half-star rating scale: 0.5, 1.0, ..., 5.0.
HALF_STARS = [x / 2 for x in range(1, 11)]

MAX_ID = 2147483647


def half_star(prediction: Column) -> Column:
    """Round to the nearest multiple of 0.5, exact ties away from zero, no clamping.

    ``round`` on a double rounds half up (away from zero) through BigDecimal,
    so 3.25 becomes 3.5 and -0.25 becomes -0.5.
    """
    return F.round(prediction.cast("double") * 2) / 2


def squared_error(actual: Column, predicted: Column) -> Column:
    diff = actual - predicted
    return diff * diff


def dot(u: Column, v: Column) -> Column:
    """Dot product of two numeric arrays of equal length, as a double."""
    return F.aggregate(
        F.zip_with(u, v, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def release_year(title: Column) -> Column:
    """Year in the ``(YYYY)`` that ends a title after trailing white space.

    ``X (1990) Revisited (2008)`` gives 2008; ``X (2004-2006)`` and titles
    without a final year give null.
    """
    year = F.regexp_extract(title, r"(?U)\(([0-9]{4})\)\s*$", 1)
    return F.when(year != "", year.cast("int"))


def genre_pieces(genres: Column) -> Column:
    """Distinct genres of a pipe-separated string: trimmed, non-empty, case kept."""
    pieces = F.transform(F.split(genres, r"\|"), lambda g: F.trim(g))
    return F.array_distinct(F.filter(pieces, lambda g: g != ""))


def contains_all(text: Column, needles) -> Column:
    """True when every needle is a case-sensitive substring of ``text``."""
    cond = F.lit(True)
    for needle in needles:
        cond = cond & text.contains(needle)
    return cond


def contains_any(text: Column, needles) -> Column:
    cond = F.lit(False)
    for needle in needles:
        cond = cond | text.contains(needle)
    return cond


def split_hash(seed: int, *ids: Column) -> Column:
    """Lower-case hex MD5 of ``seed:id1:id2`` with ids in plain decimal."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in ids]))


def hash_bucket(hex_md5: Column, buckets: int = 100) -> Column:
    """First 8 hex digits of an MD5 read as an unsigned integer, modulo ``buckets``."""
    return F.conv(F.substring(hex_md5, 1, 8), 16, 10).cast("bigint") % buckets


def epoch_day(ts: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ts / 86400).cast("int"))


def id_in_range(text: Column, low: int, high: int) -> Column:
    """Value of an all-ASCII-digit string when it lies in [low, high], else null.

    At most ten significant digits pass the pattern, so the cast never
    overflows; the range check reads the cast value once.
    """
    value = F.when(text.rlike(r"^0*[0-9]{1,10}\z"), text.try_cast("bigint"))
    return F.when(value.between(low, high), value)


def int32_or_null(text: Column) -> Column:
    """An optional minus and digits that fit a 32-bit int, else null."""
    ok = text.rlike(r"^-?[0-9]+\z") & (F.length(F.regexp_replace(text, r"^-?0+(?=[0-9])", "")) <= 11)
    value = F.when(ok, text.try_cast("bigint"))
    return F.when((value >= -2147483648) & (value <= 2147483647), value.cast("int"))


def export_day(path: Column) -> Column:
    """The date after ``day=`` in an export file path."""
    text = F.regexp_extract(path, r"day=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return line.rlike(r"^\s*\z")
