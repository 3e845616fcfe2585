import math

import numpy as np

from cohortlens.operators import cox, logit
from cohortlens.functions import distributions as dist


def test_logit_single_binary_closed_form(spark):
    # 2x2 table a (x=1,y=1), b (x=1,y=0), c (x=0,y=1), d (x=0,y=0)
    a, b, c, d = 12, 30, 7, 51
    rows = [(1, 1, 1)] * a + [(1, 0, 1)] * b + [(1, 1, 0)] * c + [(1, 0, 0)] * d + [(1, None, 1)]
    df = spark.createDataFrame(rows, "g int, y int, x int")
    pats = logit.compress(df, "y", ["x"], "g")
    fit = logit.fit_batch(pats, [logit.Spec(1, 1, [logit.INTERCEPT, "x"])], "y", "g")[1]
    assert math.isclose(fit.beta[1], math.log(a * d / (b * c)), rel_tol=1e-8)
    assert math.isclose(fit.se()[1], math.sqrt(1 / a + 1 / b + 1 / c + 1 / d), rel_tol=1e-6)
    assert fit.n == a + b + c + d


def test_logit_constant_term_fails(spark):
    df = spark.createDataFrame([(1, 0, 1), (1, 1, 1)], "g int, y int, x int")
    pats = logit.compress(df, "y", ["x"], "g")
    try:
        logit.check_not_constant(pats, ["x"], "g", [1])
    except logit.ConstantTermError as e:
        assert "x" in str(e)
    else:
        raise AssertionError("constant term not detected")


def _efron_loglik(beta, t, e, x):
    ll = 0.0
    for tt in sorted(set(t[e == 1])):
        risk = t >= tt
        dead = (t == tt) & (e == 1)
        d = dead.sum()
        r0 = np.exp(x[risk] @ beta).sum()
        e0 = np.exp(x[dead] @ beta).sum()
        ll += (x[dead] @ beta).sum()
        for l in range(d):
            ll -= math.log(r0 - l / d * e0)
    return ll


def test_cox_efron_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 150
    x = np.column_stack([rng.integers(0, 2, n), rng.normal(0, 1, n).round(1)])
    t = rng.integers(0, 12, n).astype(float)
    e = rng.integers(0, 2, n)
    rows = [(float(ti), int(ei), float(a), float(b)) for ti, ei, (a, b) in zip(t, e, x)]
    df = spark.createDataFrame(rows, "time double, ev int, a double, b double")
    data = cox.prepare(df, "time", "ev", ["a", "b"])
    fit = cox.fit_many(data, [["a", "b"]])[0]
    # the fit maximises the brute-force Efron likelihood: gradient ~ 0
    h = 1e-5
    for j in range(2):
        dv = np.zeros(2)
        dv[j] = h
        g = (_efron_loglik(fit.beta + dv, t, e, x) - _efron_loglik(fit.beta - dv, t, e, x)) / (2 * h)
        assert abs(g) < 1e-4
    assert math.isclose(fit.loglik, _efron_loglik(fit.beta, t, e, x), rel_tol=1e-8)
    assert math.isclose(fit.loglik0, _efron_loglik(np.zeros(2), t, e, x), rel_tol=1e-8)


def test_concordance_brute_force(spark):
    rng = np.random.default_rng(9)
    n = 80
    t = rng.integers(0, 10, n).astype(float)
    e = rng.integers(0, 2, n)
    a = rng.integers(0, 3, n).astype(float)
    df = spark.createDataFrame([(float(ti), int(ei), float(ai)) for ti, ei, ai in zip(t, e, a)], "time double, ev int, a double")
    fit = cox.CoxFit(["a"], np.array([0.7]), np.eye(1), 0.0, 0.0, np.zeros(1), np.eye(1), 0)
    got = cox.concordance(cox.prepare(df, "time", "ev", ["a"]), fit)
    lp = 0.7 * a
    num = den = 0.0
    for i in range(n):
        if e[i] != 1:
            continue
        for j in range(n):
            if t[j] > t[i]:
                den += 1
                num += 1.0 if lp[i] > lp[j] else (0.5 if lp[i] == lp[j] else 0.0)
    assert math.isclose(got, num / den, rel_tol=1e-12)


def test_distributions_known_values():
    assert math.isclose(dist.chi2_sf(3.841459, 1), 0.05, rel_tol=1e-5)
    assert math.isclose(dist.chi2_sf(21.02607, 12), 0.05, rel_tol=1e-5)
    assert math.isclose(dist.t_quantile(0.975, 10), 2.228139, rel_tol=1e-5)
    # 2x2 Fisher exact, two-sided (tea-tasting table)
    assert math.isclose(dist.fisher_exact_two_sided([[3, 1], [1, 3]]), 0.4857143, rel_tol=1e-6)


def test_cox_step_sums_do_not_depend_on_the_partitions(spark):
    import numpy as np

    from cohortlens.operators import cox

    rng = np.random.default_rng(5)
    rows = [(float(t), int(e), float(a), float(b)) for t, e, a, b in
            zip(rng.integers(1, 60, 300), rng.random(300) < 0.3, rng.normal(0, 1, 300), rng.integers(0, 2, 300))]
    df = spark.createDataFrame(rows, "t double, e int, a double, b double")
    models = [([0, 1], np.array([0.2, -0.1])), ([1], np.array([0.3]))]
    one, four = (cox._sums(cox.prepare(df.repartition(n), "t", "e", ["a", "b"]), models) for n in (1, 4))
    for a, b in zip(one, four):
        assert a.shape == b.shape and np.allclose(a, b, rtol=1e-9, atol=1e-9)


def test_cox_without_events_says_so(spark):
    import pytest

    from cohortlens.operators import cox

    df = spark.createDataFrame([(1.0, 0, 0.0), (2.0, 0, 1.0)], "t double, e int, a double")
    with pytest.raises(cox.NoEventsError, match="no row used has an event"):
        cox.prepare(df, "t", "e", ["a"])


def _with_separated_flag():
    # made-up rows: flag f is never set on a row with an event
    rng = np.random.default_rng(8)
    rows = [(float(t), int(e), float(a), 0.0) for t, e, a in
            zip(rng.integers(1, 30, 200), rng.random(200) < 0.25, rng.normal(0, 1, 200).round(1))]
    return rows + [(float(t), 0, float(a), 1.0) for t, a in zip(rng.integers(1, 30, 40), rng.normal(0, 1, 40).round(1))]


def test_cox_flag_without_events_runs_to_minus_infinity(spark):
    df = spark.createDataFrame(_with_separated_flag(), "t double, e int, a double, f double")
    fit = cox.fit_many(cox.prepare(df, "t", "e", ["a", "f"]), [["a", "f"]])[0]
    # in the limit the rows with the flag are in no risk set
    rest = cox.fit_many(cox.prepare(df.filter("f = 0"), "t", "e", ["a"]), [["a"]])[0]
    a, f = cox.coef_rows(fit)
    assert f[1] == -math.inf and f[2] == 0 and math.isnan(f[3]) and f[5] is None
    assert np.allclose(a[1:], cox.coef_rows(rest)[0][1:], rtol=1e-6)
    assert math.isclose(fit.loglik, rest.loglik, rel_tol=1e-9)
    wald = {name: statistic for name, statistic, _, _ in cox.global_tests(fit)}["wald"]
    assert math.isclose(wald, (rest.beta[0] / rest.se()[0]) ** 2, rel_tol=1e-6)


def test_cox_late_entry_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 160
    begin, x = rng.integers(0, 10, n), rng.integers(0, 3, n).astype(float)
    end, e = begin + rng.integers(1, 12, n), rng.integers(0, 2, n)
    df = spark.createDataFrame(
        [(int(b), int(t), int(ev), float(v)) for b, t, ev, v in zip(begin, end, e, x)], "b int, t int, e int, x double")
    data = cox.prepare(df, "t", "e", ["x"], entry_col="b")
    fit = cox.fit_many(data, [["x"]])[0]
    assert (data.n_rows, data.n_events) == (n, e.sum())

    def loglik(beta):
        total = 0.0
        for t in sorted(set(end[e == 1])):
            risk, dead = (begin < t) & (t <= end), (end == t) & (e == 1)
            r, d = np.exp(x[risk] * beta).sum(), np.exp(x[dead] * beta).sum()
            total += (x[dead] * beta).sum() - sum(math.log(r - k / dead.sum() * d) for k in range(dead.sum()))
        return total

    b = fit.beta[0]
    assert math.isclose(fit.loglik, loglik(b), rel_tol=1e-9)
    assert abs(loglik(b + 1e-5) - loglik(b - 1e-5)) / 2e-5 < 1e-4


def test_profile_limits_reach_the_threshold(spark):
    # 12 of 60 rows have the outcome: the deviance at intercept b is known in closed form
    df = spark.createDataFrame([(1, int(i < 12)) for i in range(60)], "g int, y int")
    pats = logit.compress(df, "y", [], "g")
    fit = logit.fit_batch(pats, [logit.Spec(1, 1, [logit.INTERCEPT])], "y", "g")[1]

    def deviance(b):
        return -2 * (12 * b - 60 * math.log1p(math.exp(b)))

    limits = logit.profile_limits(pats, [fit], "y", "g")[(1, logit.INTERCEPT)]
    assert limits[0] < fit.beta[0] < limits[1]
    for b in limits:
        assert math.isclose(deviance(b) - deviance(math.log(12 / 48)), 3.841459, rel_tol=1e-6)


def test_logit_flag_without_events_has_only_an_upper_limit(spark):
    df = spark.createDataFrame([(1, *r) for r in _with_separated_flag()], "g int, t double, e int, a double, f double")
    terms = [logit.INTERCEPT, "a", "f"]
    pats = logit.compress(df, "e", ["a", "f"], "g")
    fit = logit.fit_batch(pats, [logit.Spec(1, 1, terms)], "e", "g")[1]
    rest = logit.fit_batch(logit.compress(df.filter("f = 0"), "e", ["a"], "g"), [logit.Spec(1, 1, terms[:2])], "e", "g")[1]
    assert fit.estimates()[2] == -math.inf and math.isnan(fit.se()[2])
    assert np.allclose(fit.estimates()[:2], rest.beta, rtol=1e-6) and np.allclose(fit.se()[:2], rest.se(), rtol=1e-6)
    limits = logit.profile_limits(pats, [fit], "e", "g")
    lower, upper = limits[(1, "f")]
    assert lower is None
    held = logit.fit_batch(pats, [logit.Spec(1, 1, terms[:2], {"f": upper})], "e", "g")[1]
    assert math.isclose(held.deviance - rest.deviance, 3.841459, rel_tol=1e-5)
    assert None not in limits[(1, "a")]


def test_comparing_fits_turns_around(spark):
    from cohortlens.plans.infection_queries import compare_fits

    def fit(beta, var, gone):
        return cox.CoxFit(["a", "f"], np.array(beta), np.diag(var), 0.0, 0.0, np.zeros(2), np.eye(2), 1, np.array(gone))

    one, two = fit([0.5, 0.1], [0.04, 0.09], [0, 0]), fit([0.2, -40.0], [0.01, 0.0], [0, -1])
    (_, _, _, ratio, lower, upper, p), f = compare_fits(one, two)
    back = compare_fits(two, one)[0]
    assert math.isclose(ratio, math.exp(0.3)) and math.isclose(ratio * back[3], 1) and math.isclose(p, back[6])
    assert math.isclose(upper / lower, math.exp(2 * 1.959964 * math.sqrt(0.05)))
    assert f[2] == 0 and f[3:] == (None,) * 4


def test_pairs_below_are_counted_like_all_pairs():
    rng = np.random.default_rng(2)
    rank, time, n = rng.integers(0, 13, 60), rng.integers(0, 7, 60), rng.integers(1, 5, 60).astype(float)
    lower, equal = cox.later_rows_below(rank, time, n, 7)
    later = time[None, :] > time[:, None]
    assert np.array_equal(lower, ((rank[None, :] < rank[:, None]) & later) @ n)
    assert np.array_equal(equal, ((rank[None, :] == rank[:, None]) & later) @ n)


def _backward(fit, terms):
    """Backward selection that fits every candidate from the start."""
    kept, current = list(terms), fit(terms)
    while kept:
        best = min((fit([t for t in kept if t != drop]) for drop in kept), key=lambda f: f.aic)
        if best.aic >= current.aic - 1e-9:
            break
        current = best
        kept = [t for t in (best.terms if hasattr(best, "terms") else best.spec.free) if t != "(Intercept)"]
    return kept, current


def test_backward_selection_equals_a_full_search(spark):
    rng = np.random.default_rng(5)
    n = 400
    x = rng.integers(0, 2, (n, 4))
    x[:, 3] = rng.random(n) < 0.05
    risk = 0.1 + 0.3 * x[:, 0]
    event = (rng.random(n) < risk) & (x[:, 3] == 0)  # nobody with the last flag has an event
    rows = [(1, int(t), int(e), *map(int, r)) for t, e, r in zip(rng.integers(1, 40, n), event, x)]
    terms = ["a", "b", "c", "d"]
    df = spark.createDataFrame(rows, "cohort int, time int, ev int, a int, b int, c int, d int")

    data = cox.prepare(df, "time", "ev", terms)
    kept, full = _backward(lambda ts: cox.fit_many(data, [ts])[0], terms)
    found = cox.backward_step(data, terms)
    assert found.terms == kept and "a" in kept
    assert np.allclose(found.estimates(), full.estimates(), atol=1e-5) and math.isclose(found.aic, full.aic, abs_tol=1e-6)

    patterns = logit.compress(df, "ev", terms, "cohort")
    kept, full = _backward(
        lambda ts: logit.fit_batch(patterns, [logit.Spec(0, 1, [logit.INTERCEPT, *ts])], "ev", "cohort")[0], terms)
    found = logit.backward_step(patterns, [1], terms, "ev", "cohort")[1]
    assert found.spec.free == [logit.INTERCEPT, *kept]
    assert np.allclose(found.estimates(), full.estimates(), atol=1e-5) and math.isclose(found.aic, full.aic, abs_tol=1e-6)
