"""Care-planning queries against versions that follow one person or one table at a time."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from cohortlens.functions.distributions import chi2_sf
from cohortlens.operators.screening import screen_features, table_p_value
from cohortlens.operators.self_controlled import rate_ratios
from cohortlens.plans import care_queries as care
from cohortlens.plans import cox_queries
from cohortlens.plans.infection_queries import INFECTION_SPLIT_FOLLOW_UP_SQL
from cohortlens.plans.study_sql import ASTHMA_INDEX_DATE_SQL, RESP_DEATH_OUTCOME_SQL, SURVIVAL_FRAME_SQL

from .helpers import duck


def exact_p(n_with, died_with, n_without, died_without):
    """Fisher's exact test by counting the ways to fill the table."""
    n, died = n_with + n_without, died_with + died_without
    ways = [math.comb(n_with, a) * math.comb(n_without, died - a) for a in range(died + 1)]
    return sum(w for w in ways if w <= ways[died_with]) / math.comb(n, died)


def test_small_tables_get_the_exact_test():
    for table in [(8, 4, 20, 1), (3, 0, 30, 4), (9, 1, 9, 8), (1, 1, 5, 0), (12, 6, 12, 2)]:
        assert table_p_value(*table) == pytest.approx(exact_p(*table), rel=1e-9)
    assert table_p_value(5, 2, 0, 0) is None
    assert table_p_value(5, 0, 7, 0) is None
    large = [[40, 60], [30, 170]]
    expected = sum((large[i][j] - sum(large[i]) * (large[0][j] + large[1][j]) / 300) ** 2
                   / (sum(large[i]) * (large[0][j] + large[1][j]) / 300) for i in (0, 1) for j in (0, 1))
    assert table_p_value(100, 40, 200, 30) == pytest.approx(chi2_sf(expected, 1))


def corrected(p_values):
    """Smallest m * p / k over all p-values at or above each one."""
    known = [p for p in p_values if p is not None]
    share = lambda p: len(p_values) * p / sum(q <= p for q in known)
    return [None if own is None else min(share(p) for p in known if p >= own) for own in p_values]


def test_screen_of_a_few_people(spark):
    people = spark.createDataFrame([(i, i % 3 == 0) for i in range(12)], "alf_pe long, died boolean")
    records = [(i, "everyone") for i in range(12)] + [(i, "the dead") for i in (0, 3, 6, 9)] + [(1, "once"), (1, "once")]
    records += [(99, "a stranger"), (None, "nobody"), (2, None), (2, "Once")]
    found = {r.code: r for r in screen_features(spark.createDataFrame(records, "alf_pe long, code string"), people, ["code"]).collect()}
    assert set(found) == {"everyone", "the dead", "once", "Once"}
    assert found["everyone"].p_value is None and found["everyone"].q_value is None and found["everyone"].odds_ratio is None
    assert found["the dead"].odds_ratio == math.inf and found["once"].odds_ratio == 0
    assert found["the dead"].q_value == pytest.approx(4 * exact_p(4, 4, 8, 0))
    assert (found["once"].n_with, found["once"].died_with, found["once"].n_without, found["once"].died_without) == (1, 0, 11, 4)
    nobody = screen_features(spark.createDataFrame([], "alf_pe long, code string"), people, ["code"])
    assert nobody.count() == 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_factor_screen_counts_each_person_once(spark, data_root, which):
    folder = f"{data_root}/{which}"
    people = set(duck(folder, ASTHMA_INDEX_DATE_SQL).alf_pe)
    dead = people & set(duck(folder, RESP_DEATH_OUTCOME_SQL).alf_pe.dropna())
    having = defaultdict(set)
    for coding, code, person in duck(folder, """
        SELECT 'diagnosis', diag_cd_1234, alf_pe FROM hosp_diag UNION ALL
        SELECT 'diagnosis', diag_cd_1, alf_pe FROM ed_attend UNION ALL SELECT 'gp', event_cd, alf_pe FROM gp_event
    """).itertuples(index=False):
        if person in people and isinstance(code, str):
            having[coding, code].add(person)
    expected = {
        key: (len(who), len(who & dead), len(people - who), len(dead - who)) for key, who in having.items()
    }
    found = care.factor_screen(spark, folder).collect()
    assert {(r.coding, r.code): tuple(r[2:6]) for r in found} == expected and len(found) == len(expected)
    p_values = [table_p_value(*r[2:6]) for r in found]
    assert [r.p_value for r in found] == p_values
    assert [r.q_value for r in found] == [None if q is None else pytest.approx(q) for q in corrected(p_values)]


def test_rate_ratio_solves_its_equation(spark):
    rows = [("a", 100, 50, 7, 9), ("a", 10, 400, 1, 30), ("a", 700, 3, 12, 0), ("b", 5, 5, 4, 0), ("c", 5, 9, 0, 2),
            ("d", 5, 9, 0, 0), ("e", 30, 60, 10, 40)]
    found = rate_ratios(spark.createDataFrame(rows, "g string, days_before int, days_after int, before long, after long"), "g")
    assert found["b"] == (4, 0, 0.0, None, None) and found["c"] == (0, 2, math.inf, None, None) and "d" not in found
    assert found["e"][2] == pytest.approx(2)
    before, after, r, lower, upper = found["a"]
    shares = [(b + a, r * t1 / (t0 + r * t1)) for g, t0, t1, b, a in rows if g == "a"]
    assert sum(n * p for n, p in shares) == pytest.approx(after, rel=1e-9)
    width = 1.959964 / math.sqrt(sum(n * p * (1 - p) for n, p in shares))
    assert (lower, upper) == (pytest.approx(r * math.exp(-width)), pytest.approx(r * math.exp(width)))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_contacts_before_and_after_infection(spark, data_root, which):
    folder = f"{data_root}/{which}"
    periods = defaultdict(list)
    for r in duck(folder, INFECTION_SPLIT_FOLLOW_UP_SQL).itertuples():
        periods[r.alf_pe].append((r.begin.date() if hasattr(r.begin, "date") else r.begin, r.end.date() if hasattr(r.end, "date") else r.end))
    one_day = dt.timedelta(1)
    compared = {p: sorted(rows) for p, rows in periods.items() if len(rows) == 2 and all(e - b > one_day for b, e in rows)}
    days = duck(folder, """
        SELECT DISTINCT * FROM (
            SELECT 'emergency' AS source, alf_pe, CAST(arr_ts AS DATE) AS day FROM ed_attend UNION ALL
            SELECT 'hospital', alf_pe, CAST(admis_dt AS DATE) FROM hosp_diag UNION ALL
            SELECT 'gp', alf_pe, CAST(event_dt AS DATE) FROM gp_event
        ) WHERE day IS NOT NULL AND alf_pe IS NOT NULL
    """)
    counts = {s: [0, 0] for s in ("emergency", "hospital", "gp")}
    for source, person, day in days.itertuples(index=False):
        for late, (begin, end) in enumerate(compared.get(person, [])):
            counts[source][late] += begin < day.date() < end
    found = {r.source: r for r in care.care_use_after_infection(spark, folder).collect()}
    assert {s: [r.contacts_before, r.contacts_after] for s, r in found.items()} == counts
    assert {r.n_persons for r in found.values()} == {len(compared)}


def test_risk_follows_from_the_model(spark, sf001):
    coefficients = {r.term: r.coef for r in cox_queries.cox_coef_table(spark, sf001).collect()}
    frame = duck(sf001, SURVIVAL_FRAME_SQL)
    used = frame[frame.time_to_event.notna()]
    weigh = lambda rows: sum(rows[t].astype(float) * b for t, b in coefficients.items() if math.isfinite(b)).map(math.exp)
    # A coefficient of minus infinity takes its people out of every sum.
    gone = lambda rows: sum((rows[t] * (b == -math.inf) for t, b in coefficients.items()), 0 * rows.gender) > 0
    assert math.inf not in coefficients.values()
    weights = weigh(used).where(~gone(used), 0)
    hazard, events = 0.0, used[used.outcome_var == 1]
    for time in sorted(set(events.time_to_event)):
        if time <= 365:
            tied, at_risk = weights[events.index[events.time_to_event == time]], weights[used.time_to_event >= time].sum()
            hazard += sum(1 / (at_risk - tied.sum() * j / len(tied)) for j in range(len(tied)))
    living = frame[(frame.outcome_var == 0) & (frame.dead == 0)]
    expected = dict(zip(living.alf_pe, 1 - (-hazard * weigh(living).where(~gone(living), 0)).map(math.exp)))
    found = {r.alf_pe: r.risk for r in care.patient_risk_scores(spark, sf001).collect()}
    assert len(living) == len(found) and set(found) == set(expected)
    assert all(found[p] == pytest.approx(expected[p], rel=1e-6, abs=1e-12) for p in expected)
