import math

import numpy as np

from cohortlens.operators import describe as ds
from cohortlens.operators import survival as sv


def test_survival_at_landmarks_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(int(c), int(t), int(e)) for c, t, e in zip(rng.integers(1, 3, 200), rng.integers(2, 50, 200), rng.integers(0, 2, 200))]
    df = spark.createDataFrame(rows, "cohort int, time_to_event int, outcome_var int")
    km = sv.kaplan_meier(sv.life_table(df))
    table = {(r.cohort, r.time): r.surv for r in km.collect()}
    got = {(r.cohort, r.landmark): r.surv for r in sv.survival_at(km, [1, 10, 25, 100]).collect()}
    for (c, lm), s in got.items():
        before = [t for (cc, t) in table if cc == c and t <= lm]
        expect = table[(c, max(before))] if before else 1.0
        assert math.isclose(s, expect, rel_tol=1e-12)


def test_standardized_differences_numpy(spark):
    rng = np.random.default_rng(4)
    g = rng.integers(1, 3, 120)
    x = rng.normal(40, 10, 120).round(0)
    f = rng.integers(0, 2, 120)
    rows = [(int(a), float(b), int(c)) for a, b, c in zip(g, x, f)] + [(1, None, 1), (2, 5.0, 0)]
    df = spark.createDataFrame(rows, "cohort int, age double, flag int")
    got = {r.variable: r.smd for r in ds.standardized_differences(df, ["age", "flag"], "cohort", 1, 2).collect()}
    for name, col in (("age", 1), ("flag", 2)):
        a = np.array([r[col] for r in rows if r[0] == 1 and r[col] is not None], dtype=float)
        b = np.array([r[col] for r in rows if r[0] == 2 and r[col] is not None], dtype=float)
        expect = (a.mean() - b.mean()) / math.sqrt((a.var(ddof=1) + b.var(ddof=1)) / 2)
        assert math.isclose(got[name], expect, rel_tol=1e-9)


def test_incidence_rates_brute_force(spark):
    from cohortlens.functions import distributions as dist

    rng = np.random.default_rng(7)
    rows = [(int(c), int(t), int(e)) for c, t, e in zip(rng.integers(1, 3, 150), rng.integers(-5, 400, 150), rng.random(150) < 0.08)]
    rows += [(1, None, 1), (2, 0, 1)]
    df = spark.createDataFrame(rows, "cohort int, time_to_event int, outcome_var int")
    got = {r.cohort: r for r in sv.incidence_rates(df, reference=2).collect()}
    kept = [r for r in rows if r[1] is not None and r[1] >= 0]
    for c in (1, 2):
        mine = [r for r in kept if r[0] == c]
        d = sum(r[2] for r in mine)
        py = sum(r[1] for r in mine) / 365.25
        assert got[c].n == len(mine) and got[c].events == d
        assert math.isclose(got[c].person_years, py, rel_tol=1e-12)
        assert math.isclose(got[c].rate, 1000 * d / py, rel_tol=1e-12)
        # the exact limits solve the Poisson tail equations, summed term by term
        lo, hi = got[c].lower * py / 1000, got[c].upper * py / 1000

        def cdf(k, mu):
            return sum(math.exp(-mu) * mu ** i / math.factorial(i) for i in range(k + 1))

        assert math.isclose(cdf(d, hi), 0.025, abs_tol=1e-9)
        assert d == 0 or math.isclose(1 - cdf(d - 1, lo), 0.025, abs_tol=1e-9)
    r1, r2 = got[1], got[2]
    assert math.isclose(r1.rate_ratio, r1.rate / r2.rate, rel_tol=1e-12) and r2.rate_ratio == 1.0
    half = 1.959964 * math.sqrt(1 / r1.events + 1 / r2.events)
    assert math.isclose(r1.ratio_lower, r1.rate_ratio * math.exp(-half), rel_tol=1e-12)
    assert dist.poisson_limits(0)[0] == 0.0


def test_cumulative_incidence_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = [(int(c), int(t), int(s)) for c, t, s in zip(rng.integers(1, 3, 160), rng.integers(-3, 40, 160), rng.choice([0, 0, 1, 2], 160))]
    rows += [(1, None, 1)]
    df = spark.createDataFrame(rows, "cohort int, time_to_event int, status int")
    got = {(r.cohort, r.time): r for r in sv.cumulative_incidence(df, min_time=None).collect()}
    for c in (1, 2):
        mine = [r for r in rows if r[0] == c and r[1] is not None]
        surv, cif1, cif2 = 1.0, 0.0, 0.0
        for t in sorted({r[1] for r in mine}):
            n = sum(1 for r in mine if r[1] >= t)
            d1 = sum(1 for r in mine if r[1] == t and r[2] == 1)
            d2 = sum(1 for r in mine if r[1] == t and r[2] == 2)
            cif1 += surv * d1 / n
            cif2 += surv * d2 / n
            surv *= 1 - (d1 + d2) / n
            g = got[(c, t)]
            assert (g.n_risk, g.n_event, g.n_competing) == (n, d1, d2)
            assert math.isclose(g.cif_event, cif1, abs_tol=1e-12) and math.isclose(g.cif_competing, cif2, abs_tol=1e-12)
            assert math.isclose(g.surv + g.cif_event + g.cif_competing, 1.0, abs_tol=1e-12)


def test_one_death_per_person_with_two_registrations(spark):
    from cohortlens.operators.outcomes import attach_outcomes

    person = spark.createDataFrame([(1, 40), (2, 50)], "alf_pe long, age_at_diag int")
    dates = "DATE'2020-01-05', DATE'2020-03-01'"
    outcome = spark.sql(f"SELECT 1L alf_pe, explode(array({dates})) saa_event, 1 outcome_var")
    deaths = spark.sql(f"SELECT 1L alf_pe, explode(array({dates})) death_date, 1 dead")
    assert attach_outcomes(person, outcome, deaths).count() == 5
    rows = {r.alf_pe: r for r in attach_outcomes(person, outcome, deaths, dedupe="earliest").collect()}
    assert len(rows) == 2 and str(rows[1].death_date) == "2020-01-05" and rows[2].outcome_var == 0


def test_rates_count_people(spark, sf001):
    from cohortlens.plans import survival_queries as sq

    frame = sq._one_row_each(spark, sf001).survival_frame()
    assert frame.count() == frame.select("alf_pe").distinct().count()
    used = frame.filter("time_to_event >= 0").groupBy("cohort").agg({"outcome_var": "sum"}).collect()
    assert {r.cohort: r.events for r in sq.incidence_rates(spark, sf001).collect()} == {r[0]: r[1] for r in used}


def test_loess_of_a_line_and_of_a_single_time(spark):
    rows = [(1, float(t), 2.0 * t + 1) for t in range(20)] + [(2, 5.0, 0.7)]
    out = sv.loess_curve(spark.createDataFrame(rows, "cohort int, time double, curve double")).collect()
    assert [(r.time, r.smooth) for r in out if r.cohort == 2] == [(5.0, 0.7)]
    line = [r for r in out if r.cohort == 1]
    assert len(line) == 80 and all(math.isclose(r.smooth, 2 * r.time + 1, abs_tol=1e-9) for r in line)
