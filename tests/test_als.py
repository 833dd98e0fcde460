"""Invariants of the trained model and of the recommendation job (no exact oracle exists)."""

from __future__ import annotations

import glob
import math
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from reelstat.functions.columns import dot
from reelstat.operators import model as als
from reelstat.session import drop_unused_shuffle_files, fresh_work_dir
from reelstat.sources.tables import read_profiles, read_ratings


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    ratings = read_ratings(spark, medium_dir)
    profiles = read_profiles(spark, medium_dir)
    train_rows, test_rows = als.training_sets(ratings, profiles)
    return als.train(train_rows), train_rows, test_rows


def test_factors_are_rank_20_and_finite(trained):
    model, _, _ = trained
    rows = als.factor_table(model).collect()
    assert {r.side for r in rows} == {"user", "movie"}
    assert all(len(r.features) == 20 and all(math.isfinite(x) for x in r.features) for r in rows)


def test_model_beats_global_mean(trained):
    model, train_rows, test_rows = trained
    mean = train_rows.agg(F.avg("rating")).first()[0]
    scored = als.predict(model, test_rows)
    row = scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("model"),
                     F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("mean")).first()
    assert row.model < row["mean"]
    metrics = {r.scope: r for r in als.holdout_evaluation(model, test_rows).collect()}
    assert metrics["all"].n > 0 and metrics["all"].rmse < row["mean"]
    assert abs(metrics["all"].rmse ** 2 - metrics["all"].mse) < 1e-9


def test_factor_scoring_agrees_with_transform(trained):
    model, _, test_rows = trained
    via_model = als.predict(model, test_rows.limit(500))
    uf = als.user_factors(model).withColumnRenamed("features", "u").withColumnRenamed("id", "user_id")
    mf = als.movie_factors(model).withColumnRenamed("features", "m").withColumnRenamed("id", "movie_id")
    joined = via_model.join(uf, "user_id").join(mf, "movie_id").withColumn("d", dot(F.col("u"), F.col("m")))
    worst = joined.agg(F.max(F.abs(F.col("d") - F.col("prediction")))).first()[0]
    assert worst < 1e-4


def test_training_drops_the_shuffle_files_of_earlier_iterations(spark, monkeypatch):
    # Made-up ratings.
    rows = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(6) for m in range(6)],
                                 "user_id long, movie_id long, rating double")
    intervals, fit = [], als.ALS.fit
    monkeypatch.setattr(als.ALS, "fit", lambda self, data: intervals.append(self.getCheckpointInterval()) or fit(self, data))
    als.train(rows, rank=2, iterations=2, blocks=2)
    assert intervals == [1] and spark.sparkContext.getCheckpointDir()


def test_training_reads_written_rows_and_a_saved_model_keeps_no_shuffle_files(spark, small_dir, monkeypatch):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    count = lambda: sum(len(glob.glob(f"{folder}/*/shuffle_*.data")) for folder in folders)
    drop_unused_shuffle_files(spark)
    time.sleep(3)
    before, read, fit = count(), [], als.ALS.fit
    monkeypatch.setattr(als.ALS, "fit", lambda self, data: read.append(len(data.inputFiles())) or fit(self, data))
    rows = read_ratings(spark, small_dir).where("rating is not null")
    model = als.train_and_save(rows, fresh_work_dir(spark, "saved-model"), rank=2, iterations=2, blocks=4)
    deadline = time.time() + 20
    while count() > before and time.time() < deadline:
        drop_unused_shuffle_files(spark)
        time.sleep(0.5)
    assert count() <= before and read == [4]
    assert model.rank == 2 and als.predict(model, rows).count() == rows.count()
