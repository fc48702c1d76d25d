"""Boosted trees against exhaustive search, and models continued after a stop."""

import numpy as np
import pytest

from airspark.models import boosting as B


def test_one_split_is_the_best_of_all():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, (60, 3)).astype(float)
    x[rng.random(x.shape) < 0.1] = np.nan
    y = np.where(x[:, 1] > 6, 5.0, 1.0) + rng.random(60)
    s = B.BoostSettings(trees=1, learning_rate=1.0, depth=1, l1=0.3, l2=1.5)
    got = B.grow(x, y, 0, 1, s)

    def leaf(errors):
        total = errors.sum()
        return np.sign(total) * max(abs(total) - 0.3, 0) / (len(errors) + 1.5)

    def gain(errors):
        return max(abs(errors.sum()) - 0.3, 0) ** 2 / (len(errors) + 1.5)

    error, best = y - y.mean(), (-1, None)
    for j in range(3):
        for cut in np.unique(x[~np.isnan(x[:, j]), j])[:-1]:
            right = x[:, j] > cut
            best = max(best, (gain(error[right]) + gain(error[~right]), (j, cut, right)), key=lambda b: b[0])
    _, (j, cut, right) = best
    want = y.mean() + np.where(right, leaf(error[right]), leaf(error[~right]))
    assert got.feature[0, 0] == j and got.threshold[0, 0] == cut
    np.testing.assert_allclose(got.score(x), want)


def test_more_trees_fit_better_and_constants_stay():
    rng = np.random.default_rng(1)
    x = rng.random((400, 4))
    y = 10 * x[:, 0] + np.sin(8 * x[:, 1])
    s = B.BoostSettings(trees=60, learning_rate=0.2, depth=4, row_sampling=0.8, feature_sampling=0.75)
    errors = [((B.grow(x, y, 0, n, s).score(x) - y) ** 2).mean() for n in (1, 10, 60)]
    assert errors[0] > errors[1] > errors[2] and errors[2] < 0.05 * y.var()
    assert (B.grow(x, np.full(400, 3.0), 0, 5, s).score(x) == 3.0).all()


def test_scores_follow_the_path_of_each_row():
    rng = np.random.default_rng(8)
    x = np.round(rng.random((130, 3)), 1)
    x[rng.random(x.shape) < 0.1] = np.nan
    for depth in (1, 3, 9):
        inner = 2 ** depth - 1
        model = B.BoostedTrees("abc", 1.5, rng.integers(0, 3, (11, inner)), np.round(rng.random((11, inner)), 1), rng.random((11, inner + 1)))
        want = np.full(len(x), 1.5)
        for feature, threshold, value in zip(model.feature, model.threshold, model.value):
            for i, row in enumerate(x):
                node = 0
                while node < inner:
                    node = 2 * node + 1 + (row[feature[node]] > threshold[node])
                want[i] += value[node - inner]
        np.testing.assert_array_equal(model.score(x), want)


def _table(spark, n=300):
    rng = np.random.default_rng(3)
    rows = [(int(i), float(a), float(b), float(3 * a - b)) for i, (a, b) in enumerate(rng.random((n, 2)))]
    return spark.createDataFrame(rows, "k long, a double, b double, y double")


@pytest.mark.parametrize("max_rows", [1000, 150])
def test_a_stopped_model_continues_as_if_never_stopped(spark, tmp_path, monkeypatch, max_rows):
    df = _table(spark)
    s = B.BoostSettings(trees=25, depth=3, row_sampling=0.9, feature_sampling=0.5, part_trees=10, max_rows=max_rows)
    whole = B.fit(df, ["a", "b"], "y", s, str(tmp_path / "whole"), ["k"])

    place, read = str(tmp_path / "stopped"), B._read
    monkeypatch.setattr(B, "_read", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        B.fit(df, ["a", "b"], "y", s, place, ["k"])
    monkeypatch.setattr(B, "_read", read)
    assert B.load(spark, place) is None  # one part of three
    B.fit(df.repartition(5), ["a", "b"], "y", s, place, ["k"])
    again = B.load(spark, place)
    assert len(again.value) == 25 and again.inputs == ["a", "b"]
    for a in ("feature", "threshold", "value"):
        np.testing.assert_array_equal(getattr(again, a), getattr(whole, a))


def test_scoring_in_spark_equals_scoring_in_memory(spark, tmp_path):
    df = _table(spark)
    model = B.fit(df, ["b", "a"], "y", B.BoostSettings(trees=5), str(tmp_path / "m"), ["k"])
    rows = model.transform(df).collect()
    np.testing.assert_allclose([r.prediction for r in rows], model.score(np.array([[r.b, r.a] for r in rows])))


def test_no_rows_is_an_error(spark):
    with pytest.raises(ValueError, match="no rows"):
        B.fit(_table(spark).filter("k < 0"), ["a"], "y", B.BoostSettings(), keys=["k"])


@pytest.mark.parametrize("orders", [1, 3, 20])
def test_steps_are_the_differences_of_scores(orders):
    rng = np.random.default_rng(2)
    n, d = 70, 4
    x, other = (np.where(rng.random((n, d)) < 0.1, np.nan, np.round(rng.random((n, d)), 1)) for _ in range(2))
    model = B.BoostedTrees("abcd", 1.5, rng.integers(0, d, (130, 31)), np.round(rng.random((130, 31)), 1), rng.random((130, 32)))
    rank = rng.random((n, orders, d)).argsort(axis=2) + 1
    mixed = np.where(rank[:, :, None] <= np.arange(d + 1)[:, None], x[:, None, None], other[:, None, None])
    scores = model.score(mixed.reshape(-1, d)).reshape(n, orders, d + 1)
    want = np.take_along_axis(np.diff(scores, axis=2), rank - 1, axis=2)
    np.testing.assert_allclose(model.steps(x, other, rank), want, atol=1e-10)
