"""Training laws and scoring paths with small boosted models on the sf0.01 archive."""

import math

from airspark import jobs
from airspark.columns import COMPACT_FEATURES
from airspark.models import training as TR
from airspark.models.boosting import BoostSettings

SMALL = BoostSettings(trees=4, learning_rate=0.1, depth=3, row_sampling=0.8, feature_sampling=0.8)


def test_horizon_training_laws_and_rerun(spark, sf001):
    training = jobs.training_set_compact(spark, sf001)
    n = training.count()
    m1, models = TR.train_horizon_models(training, COMPACT_FEATURES, SMALL)
    m2, _ = TR.train_horizon_models(training, COMPACT_FEATURES, SMALL)
    rows1, rows2 = sorted(m1.collect()), sorted(m2.collect())
    assert [r.horizon for r in rows1] == ["24h", "48h", "72h"]
    for a, b in zip(rows1, rows2):
        assert a.n_train + a.n_test == n
        assert a.rmse >= a.mae >= 0 and a.r2 <= 1
        assert math.isclose(a.mae, b.mae, rel_tol=1e-12) and math.isclose(a.rmse, b.rmse, rel_tol=1e-12)
    assert set(models) == {"24h", "48h", "72h"}
