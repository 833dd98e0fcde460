"""Ranking quality, the choice of settings, and the nightly refresh."""

from __future__ import annotations

import glob
import math
import time
from collections import Counter

import numpy as np
import pytest
from reelstat.operators import model as als
from reelstat.sources.tables import read_profiles, read_ratings
from tests.conftest import spark_rows


def test_held_out_profile_pairs_match_factors(spark, medium_dir):
    train, test = als.training_sets(read_ratings(spark, medium_dir), read_profiles(spark, medium_dir))
    model = als.train(train, rank=3, iterations=2, blocks=4)
    factors = {(r.side, r.id): np.array(r.features) for r in als.factor_table(model).collect()}
    want = Counter()
    for r in test.where("source = 'profile'").collect():
        if ("user", r.user_id) in factors and ("movie", r.movie_id) in factors:
            twice = 2 * float(factors["user", r.user_id] @ factors["movie", r.movie_id])
            assert abs(twice % 1 - 0.5) > 1e-6  # no ties that single precision could turn
            want[r.user_id, r.movie_id, r.rating, math.floor(twice + 0.5) / 2] += 1
    assert want and Counter(spark_rows(als.profile_eval_pairs(model, test))) == want
