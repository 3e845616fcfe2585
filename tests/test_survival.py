import math

import numpy as np
from pyspark.sql import functions as F

from cohortlens.operators import survival as sv


def _frame(spark, rows):
    return spark.createDataFrame(rows, "cohort int, time_to_event int, outcome_var int")


def _brute_km(times, events):
    out = {}
    s, g = 1.0, 0.0
    for t in sorted(set(times)):
        n = sum(1 for x in times if x >= t)
        d = sum(1 for x, e in zip(times, events) if x == t and e == 1)
        s *= 1 - d / n
        g = g + d / (n * (n - d)) if n > d else float("nan")
        out[t] = (n, d, s, g)
    return out


def test_km_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(int(c), int(t), int(e)) for c, t, e in zip(rng.integers(1, 3, 300), rng.integers(-5, 40, 300), rng.integers(0, 2, 300))]
    rows += [(1, None, 1), (2, 10, 0), (2, 10, 0)]
    km = {(r.cohort, r.time): r for r in sv.kaplan_meier(sv.life_table(_frame(spark, rows))).collect()}
    for c in (1, 2):
        ts = [t for cc, t, e in rows if cc == c and t is not None]
        es = [e for cc, t, e in rows if cc == c and t is not None]
        for t, (n, d, s, g) in _brute_km(ts, es).items():
            r = km[(c, t)]
            assert r.n_risk == n and r.n_event == d
            assert math.isclose(r.surv, s, rel_tol=1e-9, abs_tol=1e-12)
            if not math.isnan(g) and s > 0:
                assert math.isclose(r.std_err, s * math.sqrt(g), rel_tol=1e-9)
                assert math.isclose(r.lower, s * math.exp(-1.959964 * math.sqrt(g)), rel_tol=1e-9)


def test_all_die_at_last_time(spark):
    rows = [(1, 1, 0), (1, 2, 1), (1, 3, 1), (1, 3, 1)]
    km = {r.time: r for r in sv.kaplan_meier(sv.life_table(_frame(spark, rows))).collect()}
    assert km[3].surv == 0.0
    assert km[3].lower is None and km[3].upper is None


def test_tied_censored_still_at_risk(spark):
    rows = [(1, 5, 1), (1, 5, 1), (1, 5, 0), (1, 9, 0)]
    lt = {r.time: r for r in sv.life_table(_frame(spark, rows)).collect()}
    assert (lt[5].n_risk, lt[5].n_event, lt[5].n_censor) == (4, 2, 1)


def test_logrank_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(int(c), int(t), int(e)) for c, t, e in zip(rng.integers(1, 3, 200), rng.integers(0, 30, 200), rng.integers(0, 2, 200))]
    res = {r.cohort: r for r in sv.logrank(_frame(spark, rows)).collect()}
    exp1 = v = 0.0
    for t in sorted({r[1] for r in rows}):
        n = sum(1 for r in rows if r[1] >= t)
        n1 = sum(1 for r in rows if r[1] >= t and r[0] == 1)
        d = sum(1 for r in rows if r[1] == t and r[2] == 1)
        exp1 += d * n1 / n
        if n > 1:
            v += d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1)
    o1 = sum(1 for r in rows if r[0] == 1 and r[2] == 1)
    assert math.isclose(res[1].expected, exp1, rel_tol=1e-9)
    assert math.isclose(res[1].chisq, (o1 - exp1) ** 2 / v, rel_tol=1e-9)
    assert math.isclose(res[1].expected + res[2].expected, res[1].observed + res[2].observed, rel_tol=1e-9)


def test_nelson_aalen_sums_negative_times(spark):
    rows = [(1, -2, 1), (1, 0, 1), (1, 3, 0)]
    na = {r.time: r for r in sv.nelson_aalen(sv.life_table(_frame(spark, rows))).collect()}
    assert -2 not in na
    assert math.isclose(na[0].cumhaz, 1 / 3 + 1 / 2)
    assert math.isclose(na[0].curve, 1 - (1 / 3 + 1 / 2))


def test_result_invariant_to_partitioning(spark):
    rng = np.random.default_rng(11)
    rows = [(int(c), int(t), int(e)) for c, t, e in zip(rng.integers(1, 3, 100), rng.integers(0, 20, 100), rng.integers(0, 2, 100))]
    a = sorted(sv.kaplan_meier(sv.life_table(_frame(spark, rows))).collect())
    b = sorted(sv.kaplan_meier(sv.life_table(_frame(spark, rows).repartition(7, F.rand(1)))).collect())
    assert [tuple(x)[:5] for x in a] == [tuple(x)[:5] for x in b]
