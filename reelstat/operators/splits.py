"""Reproducible train/test splits and candidate pairs.

Random splits that depend on partitioning (``randomSplit``) change with the
cluster layout.  These splits hash the (user, movie) key instead, so every
row of a pair lands on the same side whatever the partitioning, and a rerun
on a different cluster gives the same sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import hash_bucket, split_hash


def split_ratings(ratings: DataFrame, seed: int = 42, train_share: int = 80) -> DataFrame:
    """Flag each row ``is_train`` when md5(seed:user:movie) % 100 < ``train_share``.

    A pure per-row expression: no shuffle.
    """
    bucket = hash_bucket(split_hash(seed, F.col("user_id"), F.col("movie_id")))
    return ratings.withColumn("is_train", bucket < train_share)


def split_three_ways(ratings: DataFrame, seed: int = 42, fit_share: int = 64, train_share: int = 80) -> DataFrame:
    """Name each row's ``part``: 'test' as in ``split_ratings``, the training rows 'fit' or 'validation'."""
    bucket = hash_bucket(split_hash(seed, F.col("user_id"), F.col("movie_id")))
    return ratings.withColumn("part", F.when(bucket < fit_share, "fit").when(bucket < train_share, "validation").otherwise("test"))


SPLIT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts,
       CAST(('0x' || substr(md5('42:' || user_id || ':' || movie_id), 1, 8)) AS BIGINT) % 100 < 80 AS is_train
FROM ratings
"""


def split_profile(profiles: DataFrame, seed: int = 42, share: float = 0.5) -> DataFrame:
    """Split each user's profile rows exactly: the first ceil(share * n) in hash order train.

    Rows are ordered by (h, movie_id, rating) with h the MD5 of
    ``seed:user:movie``.  No user's rows are sorted in one task: rows are
    counted per (user, first byte of h) with map-side partial counts; from at
    most 256 cumulative counts per user the byte holding the user's cut is
    found; rows in lower bytes train, rows in higher bytes test, and only the
    rows of that one boundary byte (about 1/256 of a user's rows) are
    numbered to place the cut exactly.
    """
    h = split_hash(seed, F.col("user_id"), F.col("movie_id"))
    keyed = profiles.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, 2))
    per_byte = keyed.groupBy("user_id", "_b").agg(F.count(F.lit(1)).alias("_nb"))
    w_user = Window.partitionBy("user_id")
    w_cum = w_user.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (per_byte.withColumn("_n", F.sum("_nb").over(w_user))
            .withColumn("_upto", F.sum("_nb").over(w_cum))
            .withColumn("_k", F.ceil(F.lit(share) * F.col("_n")))
            .withColumn("_before", F.col("_upto") - F.col("_nb"))
            .where((F.col("_before") < F.col("_k")) & (F.col("_upto") >= F.col("_k")))
            .select("user_id", F.col("_b").alias("_cut"), "_k", "_before"))
    # Users whose cut is 0 rows (share * n == 0) have no boundary byte: all test.
    flagged = keyed.join(cuts, "user_id", "left")
    boundary = flagged.where(F.col("_b") == F.col("_cut"))
    w_cut = Window.partitionBy("user_id").orderBy("_h", "movie_id", "rating")
    boundary = boundary.withColumn(
        "is_train", F.col("_before") + F.row_number().over(w_cut) <= F.col("_k"))
    rest = flagged.where(F.col("_cut").isNull() | (F.col("_b") != F.col("_cut"))).withColumn(
        "is_train", F.coalesce(F.col("_b") < F.col("_cut"), F.lit(False)))
    cols = ["user_id", "movie_id", "rating", "is_train"]
    return boundary.select(*cols).unionByName(rest.select(*cols))


SPLIT_PROFILE_SQL = """
SELECT user_id, movie_id, rating,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY md5('42:' || user_id || ':' || movie_id), movie_id, rating)
         <= ceil(0.5 * count(*) OVER (PARTITION BY user_id)) AS is_train
FROM profiles
"""


def train_test_union(ratings_split: DataFrame, profile_split: DataFrame) -> DataFrame:
    """Bag union of the flagged ratings and the flagged profile rows, tagged by source."""
    r = ratings_split.select("user_id", "movie_id", "rating", "ts",
                             F.lit("ratings").alias("source"), "is_train")
    p = profile_split.select("user_id", "movie_id", "rating", F.lit(None).cast("bigint").alias("ts"),
                             F.lit("profile").alias("source"), "is_train")
    return r.unionByName(p)


TRAIN_TEST_UNION_SQL = f"""
SELECT user_id, movie_id, rating, ts, 'ratings' AS source, is_train FROM ({SPLIT_RATINGS_SQL})
UNION ALL
SELECT user_id, movie_id, rating, CAST(NULL AS BIGINT) AS ts, 'profile' AS source, is_train
FROM ({SPLIT_PROFILE_SQL})
"""


def unseen_candidates(profiles: DataFrame, movies: DataFrame) -> DataFrame:
    """Every (profile user, catalogue movie) pair the user has not rated in the profile.

    The result is inherently users x movies, so pairs never move: movies are
    dealt into blocks, every user meets each block once, together with the
    movies of that block in the user's profile, and these are left out on the spot.
    """
    blocks = 64
    movie_blocks = movies.select("movie_id", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).alias("_b"))
    seen = profiles.groupBy("user_id", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).alias("_b")).agg(
        F.collect_set("movie_id").alias("_seen"))
    users = profiles.select("user_id").distinct()
    user_blocks = (users.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("_b"))
                   .join(seen, ["user_id", "_b"], "left")
                   .withColumn("_seen", F.coalesce("_seen", F.array().cast("array<long>"))))
    # Both sides are tiny beside their pairs; a fixed number of partitions keeps Spark from joining them in a few tasks.
    return user_blocks.repartition(blocks, "_b").join(movie_blocks.repartition(blocks, "_b"), "_b").where(~F.array_contains("_seen", F.col("movie_id"))).select("user_id", "movie_id")


UNSEEN_CANDIDATES_SQL = """
SELECT u.user_id, m.movie_id
FROM (SELECT DISTINCT user_id FROM profiles) u CROSS JOIN movies m
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.user_id = u.user_id AND p.movie_id = m.movie_id)
"""
