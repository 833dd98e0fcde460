"""Explicit-feedback matrix factorisation (ALS-WR) with Spark ML.

The model minimises the squared error of user · movie dot products over the
training ratings plus an L2 penalty of ``reg`` scaled by each id's rating
count, with no bias terms and no clamping.  Spark ML needs 32-bit ids; the
tables promise ids below 2^31, and factor tables are returned with 64-bit ids.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import half_star, squared_error
from reelstat.operators.joins import join_checked
from reelstat.operators.splits import split_profile, split_ratings
from reelstat.session import drop_unused_shuffle_files, ensure_checkpoint_dir, fresh_work_dir


# Users and movies are each cut into this many blocks: at most so many tasks
# solve at once, and one block of factors and ratings must fit in a task.
BLOCKS = 32


def training_sets(ratings: DataFrame, profiles: DataFrame | None, seed: int = 42):
    """(train, test) rows ``user_id, movie_id, rating, source`` with non-null ratings.

    ratings are split 80/20 by key hash, profiles exactly in half per user.
    """
    r = split_ratings(ratings, seed).where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating", F.lit("ratings").alias("source"), "is_train")
    parts = r
    if profiles is not None:
        p = split_profile(profiles, seed).select(
            "user_id", "movie_id", "rating", F.lit("profile").alias("source"), "is_train")
        parts = r.unionByName(p)
    train = parts.where(F.col("is_train")).drop("is_train")
    test = parts.where(~F.col("is_train")).drop("is_train")
    return train, test


def train(train_rows: DataFrame, rank: int = 20, iterations: int = 10, reg: float = 0.1,
          seed: int = 5, blocks: int = BLOCKS) -> ALSModel:
    """Fit ALS on ``user_id, movie_id, rating`` rows.

    The block counts are pinned: they change the factorisation, so they are
    part of the model's parameters rather than a property of the cluster.
    Every iteration sends each user's factors to all blocks with a movie that
    the user rated.  Checkpointing the movie factors each time lets Spark drop
    these shuffle files at once instead of keeping them for all iterations.
    The rows are written once, evenly dealt, because Spark ML reads them more
    than once and would keep the shuffle files of each time until the end.
    """
    spark = train_rows.sparkSession
    ensure_checkpoint_dir(spark)
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed,
              userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="drop", nonnegative=False, implicitPrefs=False,
              numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=1)
    rows = train_rows.select(F.col("user_id").cast("int").alias("user"),
                             F.col("movie_id").cast("int").alias("item"),
                             F.col("rating").cast("float").alias("rating"))
    path = fresh_work_dir(spark, "training_rows")
    rows.repartition(blocks).write.parquet(path)
    drop_unused_shuffle_files(spark)
    return als.fit(spark.read.schema("user int, item int, rating float").parquet(path))


def train_and_save(train_rows: DataFrame, path: str, **settings) -> ALSModel:
    """Train with the ``settings`` of ``train``, save to the new folder ``path``, and return the saved copy.

    A model fresh from training keeps the shuffled ratings on disk for as long
    as it is in use.  The saved copy does not need them, so whatever is done
    with it has that room.
    """
    save_model(train(train_rows, **settings), path)
    model = load_model(path)
    drop_unused_shuffle_files(train_rows.sparkSession)
    return model


def user_factors(model: ALSModel) -> DataFrame:
    return model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")


def movie_factors(model: ALSModel) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor sides as ``side, id, features``."""
    return (user_factors(model).select(F.lit("user").alias("side"), "id", "features")
            .unionByName(movie_factors(model).select(F.lit("movie").alias("side"), "id", "features")))


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` (double); pairs with an unknown user or movie vanish."""
    keyed = pairs.withColumn("user", F.col("user_id").cast("int")).withColumn(
        "item", F.col("movie_id").cast("int"))
    return model.transform(keyed).drop("user", "item").withColumn(
        "prediction", F.col("prediction").cast("double"))


def holdout_evaluation(model: ALSModel, test_rows: DataFrame) -> DataFrame:
    """RMSE and MSE of half-star rounded predictions, for all test rows and for profile rows."""
    scored = predict(model, test_rows).withColumn("predicted", half_star(F.col("prediction")))
    scored = scored.withColumn("sq_err", squared_error(F.col("rating"), F.col("predicted")))
    is_profile = F.col("source") == "profile"
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_all"), F.avg("sq_err").alias("mse_all"),
        F.count_if(is_profile).alias("n_profile"),
        F.avg(F.when(is_profile, F.col("sq_err"))).alias("mse_profile"))
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("n_all").alias("n"), F.col("mse_all").alias("mse")),
        F.struct(F.lit("profile").alias("scope"), F.col("n_profile").alias("n"),
                 F.col("mse_profile").alias("mse")))).alias("s"))
    return rows.select("s.scope", F.col("s.n").cast("bigint").alias("n"), "s.mse",
                       F.sqrt("s.mse").alias("rmse"))


def profile_eval_pairs(model: ALSModel, test_rows: DataFrame) -> DataFrame:
    """Actual against rounded prediction for each held-out profile row the model can score."""
    profile_test = test_rows.where(F.col("source") == "profile")
    scored = predict(model, profile_test)
    return scored.select("user_id", "movie_id", "rating",
                         half_star(F.col("prediction")).alias("predicted"))


def save_model(model: ALSModel, path: str) -> None:
    """Save to a new folder (an existing one is refused)."""
    model.write().save(path)


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)


def save_without_users(path: str, users: DataFrame, new_path: str) -> None:
    """Save the model at ``path`` to the new folder ``new_path``, without the factors of ``users`` (user_id)."""
    spark = users.sparkSession
    spark.read.text(f"{path}/metadata").coalesce(1).write.text(f"{new_path}/metadata")
    spark.read.parquet(f"{path}/itemFactors").write.parquet(f"{new_path}/itemFactors")
    factors = spark.read.parquet(f"{path}/userFactors")
    join_checked(factors, users.select(F.col("user_id").cast("int").alias("id")), "id", "left_anti").write.parquet(f"{new_path}/userFactors")
