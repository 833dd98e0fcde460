"""Schemas of the ratings tables.  Ids are 64-bit; values stay below 2^31."""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Typed rows produced by the ratings export parser.
INGESTED_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

INGESTED_MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("n_ratings", T.LongType()),
])


def extended(schema: T.StructType, **extra: T.DataType) -> T.StructType:
    """A copy of ``schema`` with extra fields appended (the original is left as is)."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in extra.items()])
