"""Matched controls and row numbers against versions that look at every pair or row."""

import datetime as dt
import random

import pytest

from cohortlens.operators.matching import match_controls
from cohortlens.operators.ordering import number_rows
from cohortlens.plans import cohort_queries as cq

START = dt.date(2020, 1, 1)


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


def fits(case, control):
    """Rows are (key, stratum, day) and (key, stratum, first day, last day)."""
    if None in case or None in control[:3] or case[1] != control[1]:
        return False
    return control[2] <= case[2] and (control[3] is None or case[2] <= control[3])


def most_pairs(cases, controls):
    """Size of the largest matching, by augmenting paths."""
    partner = {}

    def place(i, tried):
        for j, c in enumerate(controls):
            if j not in tried and fits(cases[i], c):
                tried.add(j)
                if j not in partner or place(partner[j], tried):
                    partner[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(cases)))


def people(seed, n_cases, n_controls, strata=3, days=12):
    rng = random.Random(seed)
    cases = [(i, rng.randrange(strata), rng.randrange(days)) for i in range(n_cases)]
    controls = []
    for i in range(n_controls):
        first = rng.randrange(-5, days)
        controls.append((1000 + i, rng.randrange(strata), first, rng.choice([None, first + rng.randrange(8)])))
    return cases, controls


def matched(spark, cases, controls, **how):
    left = spark.createDataFrame([(k, s, day(d)) for k, s, d in cases], "id long, stratum int, day date")
    right = spark.createDataFrame(
        [(k, s, day(a), day(b)) for k, s, a, b in controls], "id long, stratum int, first_day date, last_day date"
    )
    return {tuple(r) for r in match_controls(left, right, "id", ["stratum"], **how).collect()}


@pytest.mark.parametrize("seed,n_controls", [(1, 25), (2, 60), (3, 10)])
def test_as_many_pairs_as_can_be(spark, seed, n_controls):
    cases, controls = people(seed, 30, n_controls)
    cases += [(900, None, 3), (901, 1, None)]
    controls += [(1900, None, 0, None), (1901, 0, None, None)]
    pairs = matched(spark, cases, controls)
    case, control = {c[0]: c for c in cases}, {c[0]: c for c in controls}
    assert all(fits(case[a], control[b]) and (s, d) == (case[a][1], day(case[a][2])) for a, b, s, d in pairs)
    assert len({p[0] for p in pairs}) == len({p[1] for p in pairs}) == len(pairs) == most_pairs(cases, controls)


def test_pairs_depend_on_people_and_seed_only(spark):
    cases, controls = people(4, 200, 300, strata=1)
    first = matched(spark, cases, controls)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (4, 16):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            random.Random(partitions).shuffle(cases)
            random.Random(partitions).shuffle(controls)
            assert matched(spark, cases, controls) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert matched(spark, cases, controls, seed=1) != first


def test_nobody_to_match(spark):
    assert matched(spark, [], [(1, 1, 0, None)]) == set()
    assert matched(spark, [(1, 1, 0)], []) == set()


def test_pairs_of_a_study(spark, sf001):
    exposed = {r.alf_pe: r for r in cq.study_cohort(spark, sf001).filter("age_at_diag >= 5").collect()}
    control = {r.alf_pe: r for r in cq.control_cohort(spark, sf001).filter("age_at_diag >= 5").collect()}
    died = {}
    for r in cq.all_cause_death(spark, sf001).collect():
        died[r.alf_pe] = min(r.death_date, died.get(r.alf_pe, r.death_date))

    def suits(e, c):
        return (e.gender, e.age_at_diag) == (c.gender, c.age_at_diag) and c.asthma_onset <= e.covid_onset <= died.get(
            c.alf_pe, dt.date.max)

    pairs = cq.matched_control_pairs(spark, sf001).collect()
    assert pairs and all(suits(exposed[p.exposed_alf_pe], control[p.control_alf_pe]) for p in pairs)
    assert all(p.index_date == exposed[p.exposed_alf_pe].covid_onset for p in pairs)
    left = [e for k, e in exposed.items() if k not in {p.exposed_alf_pe for p in pairs}]
    unused = [c for k, c in control.items() if k not in {p.control_alf_pe for p in pairs}]
    assert not any(suits(e, c) for e in left for c in unused)


def test_row_numbers_follow_the_order(spark):
    values = [random.Random(5).randrange(40) for _ in range(500)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(7)
    rows = number_rows(df, "v", "i").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 501))
    assert [(r.v, r.i) for r in rows] == sorted((v, i) for i, v in enumerate(values))
    assert number_rows(df.filter("v < 0"), "v").count() == 0
