import datetime as d

from pyspark.sql import functions as F

from cohortlens.operators.cohort import one_row_per_person
from cohortlens.operators.followup import follow_up
from cohortlens.operators.outcomes import all_deaths, attach_outcomes


def test_one_row_per_person_order_and_gender(spark):
    rows = [
        (1, d.date(1980, 1, 1), 2), (1, d.date(1970, 5, 5), 9), (1, None, 1),
        (2, None, 1), (2, None, None),
        (3, d.date(1990, 1, 1), None), (3, d.date(1990, 1, 1), 1),
        (4, d.date(1850, 3, 1), 2),
        (5, d.date(2000, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "alf_pe long, wob date, gndr_cd int")
    got = {r.alf_pe: (r.wob, r.gender) for r in one_row_per_person(df).collect()}
    assert got[1] == (d.date(1970, 5, 5), 1)
    assert got[2] == (None, 0)
    assert got[3] == (d.date(1990, 1, 1), 0)
    assert got[4] == (d.date(1850, 3, 1), 1)
    assert got[5] == (d.date(2000, 1, 1), None)


def test_follow_up_rules(spark):
    rows = [
        # outcome with a date before the exposure gives a negative time
        (1, d.date(2020, 5, 1), 1, d.date(2020, 1, 1)),
        # outcome recorded without a date: end and time unknown
        (2, d.date(2020, 5, 1), 1, None),
        # no outcome: the whole study window
        (3, d.date(2020, 5, 1), 0, None),
        # outcome after the end of the window
        (4, d.date(2018, 5, 1), 1, d.date(2023, 3, 1)),
    ]
    df = spark.createDataFrame(rows, "id int, onset date, outcome_var int, saa_event date")
    out = {r.id: r for r in follow_up(df, "onset").collect()}
    assert out[1].begin == d.date(2020, 5, 1) and out[1].time_to_event == -121
    assert out[2].end is None and out[2].time_to_event is None
    assert out[3].begin == d.date(2019, 1, 1) and out[3].time_to_event == 1460
    assert out[4].begin == d.date(2019, 1, 1) and out[4].end == d.date(2022, 12, 31)


def test_attach_outcomes_fan_out_and_cut(spark):
    cohort = spark.createDataFrame([(1, 30), (2, 30), (3, 4), (4, 40)], "alf_pe long, age_at_diag int")
    outcome = spark.createDataFrame(
        [(1, d.date(2020, 1, 1), 1), (1, d.date(2021, 1, 1), 1), (4, d.date(2018, 12, 31), 1)],
        "alf_pe long, saa_event date, outcome_var int",
    )
    deaths = all_deaths(spark.createDataFrame(
        [(1, d.date(2020, 1, 1)), (1, d.date(2020, 2, 1)), (1, d.date(2020, 3, 1)), (1, None), (None, d.date(2020, 1, 1))],
        "alf_pe long, death_dt date",
    ))
    out = attach_outcomes(cohort, outcome, deaths).collect()
    ids = sorted(r.alf_pe for r in out)
    # 2 outcome dates x 3 death dates; person 2 without rows; 3 too young; 4's only outcome is on the cut-off
    assert ids == [1] * 6 + [2]
    two = [r for r in out if r.alf_pe == 2][0]
    assert two.outcome_var == 0 and two.dead == 0
    dedup = attach_outcomes(cohort, outcome, deaths, dedupe="earliest").filter(F.col("alf_pe") == 1).count()
    assert dedup == 1


def test_changes_since_the_snapshots(spark, sf001, tmp_path):
    from cohortlens.plans import cohort_queries as cq
    from cohortlens.sources.tables import SCHEMAS, load, table_path

    # the earlier delivery, written out as such
    tables = {"gp_event": "gp", "hosp_diag": "hospital", "death_reg": "deaths"}
    for name in SCHEMAS:
        rows = load(spark, sf001, name)
        if name in tables:
            rows = rows.filter(f"date(load_ts) <= date'{cq.SNAPSHOT_DAYS[tables[name]]}'")
        rows.write.parquet(table_path(str(tmp_path), name))
    before, after = (
        {r.alf_pe: (r.cohort, r.outcome_var) for r in cq.survival_frame(spark, folder).collect()} for folder in (str(tmp_path), sf001)
    )
    none = (None, None)
    expected = {
        (p, *[x for pair in zip(before.get(p, none), after.get(p, none)) for x in pair])
        for p in before.keys() | after.keys() if before.get(p, none) != after.get(p, none)
    }
    assert expected and {tuple(r) for r in cq.study_refresh_changes(spark, sf001).collect()} == expected
    late = dict.fromkeys(cq.SNAPSHOT_DAYS, "2999-01-01")
    assert cq.study_refresh_changes(spark, sf001, late).count() == 0
