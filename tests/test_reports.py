"""The combined Table 1 and the ordered export, read back from their files."""

import csv
import glob
import math
import statistics

import duckdb
import pytest

from cohortlens.functions import distributions as dist
from cohortlens.plans import cohort_queries as cq
from cohortlens.plans import job_queries as jq
from cohortlens.plans import table_queries as tq


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_table_one_restates_its_parts(spark, data_root, tmp_path, which):
    folder = f"{data_root}/{which}"
    table = tq.write_table_one(spark, folder, f"{tmp_path}/t").collect()
    cell = {(r.variable, r.level, r.statistic): r for r in table}
    assert len(cell) == len(table)
    assert list(dict.fromkeys(r.variable for r in table)) == list(tq.TABLE_ONE_VARIABLES)

    frame = [r.asDict() for r in cq.survival_frame(spark, folder).collect()]
    part = {name: [r for r in frame if all(r[c] == v for c, v in rows.items())] for name, rows in tq.TABLE_ONE_COLUMNS.items()}
    for (variable, level, statistic), row in cell.items():
        labels = tq.TABLE_ONE_VARIABLES[variable]
        for name, rows in part.items():
            known = [r[variable] for r in rows if r[variable] is not None]
            if statistic == "Non-missing":
                expected = len(known)
            elif statistic in ("n", "%"):
                n = sum(labels.get(r[variable], "Unknown") == level for r in rows)
                expected = n if statistic == "n" else 100 * n / len(rows) if rows else None
            elif statistic == "Mean":
                expected = statistics.fmean(known) if known else None
            elif statistic == "SD":
                expected = statistics.stdev(known) if len(known) > 1 else None
            elif statistic in ("Q1", "Median", "Q3") and len(known) > 1:
                cuts = statistics.quantiles(known, n=4, method="inclusive")
                expected = cuts[("Q1", "Median", "Q3").index(statistic)]
            elif labels is None and statistic == "CI low" and len(known) > 1:
                t = dist.t_quantile(0.975, len(known) - 1)
                expected = statistics.fmean(known) - t * statistics.stdev(known) / math.sqrt(len(known))
            else:
                continue
            got = row[name]
            assert got == expected or math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9), (variable, level, statistic, name)

    for r in tq.t1_chisq(spark, folder).collect() + tq.t1_ranksum(spark, folder).collect():
        for row in table:
            if row.variable == r.variable:
                assert row.p_value == r.p_value or math.isclose(row.p_value, r.p_value, rel_tol=1e-9)
    limits = {(r.variable, r.level, r.cohort): r for r in tq.t1_ci(spark, folder).collect()}
    for (variable, level, cohort), r in limits.items():
        if (variable, level, "CI low") in cell and r.lower is not None:
            low, high = (cell[variable, level, s][cohort.lower()] for s in ("CI low", "CI high"))
            scale = 1 if level is None else 100
            assert math.isclose(low, scale * r.lower, abs_tol=1e-9) and math.isclose(high, scale * r.upper, abs_tol=1e-9)

    (file,) = glob.glob(f"{tmp_path}/t/*.csv")
    with open(file) as f:
        assert [(x["variable"], x["level"] or None, x["statistic"]) for x in csv.DictReader(f)] == list(cell)


def test_table_one_report_names_its_file(spark, sf001):
    (row,) = jq.table_one_report(spark, sf001).collect()
    assert row.rows == spark.read.option("header", True).csv(row.path).count() > 0


def test_ordered_export(spark, sf001):
    # Without this, Spark joins the small ranges of the test data into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        out = jq.survival_frame_sorted_export(spark, sf001)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    frame = cq.survival_frame(spark, sf001)
    assert out.drop("position").exceptAll(frame).count() == frame.exceptAll(out.drop("position")).count() == 0
    files = sorted(f.removeprefix("file://") for f in out.inputFiles())
    assert len(files) > 1
    read = [row for f in files for row in duckdb.sql(f"SELECT position, alf_pe FROM read_parquet('{f}')").fetchall()]
    assert [p for p, _ in read] == list(range(1, len(read) + 1))
    assert [a for _, a in read] == sorted(a for _, a in read)
