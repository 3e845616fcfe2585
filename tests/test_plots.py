"""Data behind the plots: smoothed curves with their band, and Q-Q points of residuals."""

import math
import statistics

import numpy as np

from cohortlens.operators import logit as lg
from cohortlens.operators import survival as sv
from cohortlens.plans import survival_queries as sq


def smoothed(spark, points):
    df = spark.createDataFrame([(1, int(t), float(y)) for t, y in points], "cohort int, time int, curve double")
    return sorted(sv.smooth_with_band(df).collect(), key=lambda r: r.time)


def test_a_parabola_comes_back(spark):
    points = [(t, 1 - t / 100 + t * t / 3e4) for t in (0, 1, 2, 5, 9, 14, 15, 21, 30, 44, 60, 61, 75)]
    for (_, y), r in zip(points, smoothed(spark, points)):
        assert math.isclose(r.smooth, y, abs_tol=1e-12) and r.upper - r.lower < 1e-9


def test_band_holds_the_true_curve(spark):
    rng = np.random.default_rng(0)
    times = np.arange(300)
    true = np.exp(-times / 200)
    rows = smoothed(spark, zip(times, true + rng.normal(0, 0.05, 300)))
    held = np.mean([r.lower <= y <= r.upper for r, y in zip(rows, true)])
    assert 0.85 < held <= 1 and all(r.lower < r.smooth < r.upper for r in rows)


def test_smooth_of_one_point_by_weighted_least_squares(spark):
    rng = np.random.default_rng(1)
    times = np.sort(rng.choice(500, 40, replace=False)).astype(float)
    y = rng.random(40)
    for i, r in enumerate(smoothed(spark, zip(times, y))):
        u = np.abs(times - times[i])
        h = np.sort(u)[29]
        w = np.where(u < h, (1 - np.minimum(u / h, 1) ** 3) ** 3, 0)
        assert math.isclose(np.polyval(np.polyfit(times - times[i], y, 2, w=np.sqrt(w)), 0), r.smooth, abs_tol=1e-9)


def test_too_few_points(spark):
    assert [(r.smooth, r.lower) for r in smoothed(spark, [(0, 1), (3, 0.5), (4, 0.2), (9, 0.1)])] == [(None, None)] * 4
    # Three neighbours each: the smooth meets every point.
    exact = smoothed(spark, [(0, 1), (1, 0.5), (2, 0.2), (3, 0.1), (4, 0)])
    assert all((r.smooth is None) == (exact[0].smooth is None) and r.lower is None for r in exact)


def test_band_has_every_point_of_the_curve(spark, sf001):
    band, curve = sq.survival_curve_band(spark, sf001), sq.na_curve(spark, sf001)
    assert band.select("cohort", "time", "curve").exceptAll(curve.select("cohort", "time", "curve")).count() == 0
    assert band.count() == curve.count()
    # A cohort with few deaths has too few points to smooth.
    whole = {bool(r[0]) for r in band.groupBy("cohort").agg({"smooth": "count"}).select("count(smooth)").collect()}
    assert True in whole and band.filter("smooth < lower OR smooth > upper OR isnull(lower) != isnull(smooth)").count() == 0


def qq(spark, rows, terms):
    df = spark.createDataFrame(rows, "cohort int, y int, " + ", ".join(f"{t} int" for t in terms))
    patterns = lg.compress(df, "y", terms, "cohort")
    fits = lg.fit_batch(patterns, [lg.Spec(c, c, [lg.INTERCEPT, *terms]) for c in (1, 2)], "y", "cohort")
    found = lg.qq_points(patterns, fits, "y", "cohort").collect()
    return fits, {c: sorted((r for r in found if r.cohort == c), key=lambda r: r.position) for c in (1, 2)}


def test_qq_points_by_matrix_algebra(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(1, 3)), int(rng.random() < 0.3), int(rng.integers(0, 5)), int(rng.integers(0, 2))) for _ in range(300)]
    fits, points = qq(spark, rows, ["a", "b"])
    for c, found in points.items():
        mine = np.array([r[1:] for r in rows if r[0] == c], float)
        x, y = np.column_stack([np.ones(len(mine)), mine[:, 1:]]), mine[:, 0]
        mu = 1 / (1 + np.exp(-x @ fits[c].beta))
        root = np.sqrt(mu * (1 - mu))[:, None] * x
        leverage = np.diag(root @ np.linalg.inv(root.T @ root) @ root.T)
        residual = np.sign(y - mu) * np.sqrt(-2 * np.log(np.where(y == 1, mu, 1 - mu))) / np.sqrt(1 - leverage)
        assert np.allclose([r.sample for r in found], np.sort(residual), atol=1e-8)
        n = len(found)
        assert [r.position for r in found] == list(range(1, n + 1))
        assert np.allclose([r.theoretical for r in found], [statistics.NormalDist().inv_cdf((i + 0.5) / n) for i in range(n)])
        assert all(a.theoretical == -b.theoretical for a, b in zip(found, reversed(found)))


def test_qq_points_of_a_flag_without_events(spark):
    rows = [(c, y, f) for c in (1, 2) for y, f, n in ((0, 0, 30), (1, 0, 10), (0, 1, 7)) for _ in range(n)]
    _, points = qq(spark, rows, ["flag"])
    low = -math.sqrt(-2 * math.log(0.75)) / math.sqrt(1 - 1 / 40)
    assert np.allclose([r.sample for r in points[1]][:37], [low] * 30 + [0] * 7, atol=1e-6)
