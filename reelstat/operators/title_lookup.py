"""Did you mean: movie names within two edits of what was typed.

A name is cut into three pieces.  Two edits leave at least one piece as it is
and move it by two places at most, so a typed text needs to be looked up only
by its own pieces at those places: searches and names meet on equal pieces,
and nothing is compared with everything.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_EDITS = 2
PIECES = MAX_EDITS + 1


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC)."""
    return text.str.normalize("NFC")


def plain_title(title: Column) -> Column:
    """Lower case in composed form, without the final year and extra white space."""
    name = F.regexp_replace(F.lower(composed(title)), r"(?U)\([0-9]{4}\)\s*$", "")
    return F.regexp_replace(F.regexp_replace(name, r"(?U)\s+", " "), "^ | $", "")


def movie_name(title: Column) -> Column:
    """A title as people look for it: lower case, without the final year, extra white space and one article."""
    name = plain_title(title)
    return F.when(name.rlike("^(the|an|a) "), F.regexp_replace(name, "^(the|an|a) ", "")).otherwise(
        F.regexp_replace(name, r", (the|an|a)\z", ""))


def _piece(text: Column, length: Column, nth: Column, shift: Column) -> Column:
    """(length, nth, text) of the ``nth`` piece that a name of this length has, read ``shift`` places further right."""
    start = F.floor(length * nth / PIECES).cast("int")
    end = F.floor(length * (nth + 1) / PIECES).cast("int")
    return F.struct(length.alias("length"), nth.alias("nth"),
                    F.when(start + shift >= 0, F.substring(text, start + shift + 1, end - start)).alias("text"))


def similar_names(searches: DataFrame, movies: DataFrame) -> DataFrame:
    """(search_id, name, edits, n_movies): all names at most two edits from what was typed.

    searches: ``search_id, typed``; movies: ``title``.  An edit adds, removes
    or replaces one character.  ``n_movies`` counts the movies of that name.
    """
    names = movies.select(movie_name(F.col("title")).alias("name")).groupBy("name").agg(F.count("*").alias("n_movies"))
    wanted = searches.select("search_id", movie_name(F.col("typed")).alias("typed"))
    pieces = F.sequence(F.lit(0), F.lit(PIECES - 1))
    shifts = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    index = names.select("name", F.explode(F.transform(
        pieces, lambda nth: _piece(F.col("name"), F.length("name"), nth, F.lit(0)))).alias("piece"))
    # Lengths of names that two edits can reach, the places of their pieces, and where these may have moved.
    lengths = F.filter(F.transform(shifts, lambda d: F.length("typed") + d), lambda n: n >= 0)
    lookups = F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(
        pieces, lambda nth: F.transform(shifts, lambda shift: _piece(F.col("typed"), n, nth, shift))))))
    typed = wanted.select("typed").distinct().select("typed", F.explode(F.array_distinct(lookups)).alias("piece"))
    # Pieces are many times larger than the tables they come from, which Spark would take for small enough to broadcast.
    found = (typed.join(index.hint("merge"), "piece").select("typed", "name").distinct()
             .withColumn("edits", F.levenshtein("typed", "name", MAX_EDITS)).where("edits >= 0"))
    return wanted.join(found.hint("merge"), "typed").join(names.hint("merge"), "name").select("search_id", "name", "edits", "n_movies")
