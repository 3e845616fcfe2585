"""Checks of the five extracts before a study run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohort as cohortops
from cohortlens.operators import outcomes as outops
from cohortlens.plans.study_sql import ALL_CAUSE_DEATH_SQL, DEMOGRAPHICS_ONE_ROW_SQL
from cohortlens.session import small_frame
from cohortlens.sources.tables import load

# the date of each table's rows
TABLE_DATES = {
    "gp_event": "event_dt",
    "hosp_diag": "start_date",
    "ed_attend": "CAST(arr_ts AS DATE)",
    "death_reg": "death_dt",
    "person_demog": "reg_start_dt",
}
# rows failing each check, as a sum over (table, person, date) counts
CHECKS = {
    "rows": "n",
    "repeated": "n - different",
    "no_person": "IF(alf_pe IS NULL, n, 0)",
    "no_demographics": "IF(alf_pe IS NOT NULL AND known IS NULL, n, 0)",
    "no_date": "IF(dt IS NULL, n, 0)",
    "before_birth": "IF(dt < wob, n, 0)",
    "after_death": "IF(dt > died, n, 0)",
}


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each extract that are repeated, unlinked, undated or impossible; one row per table and check.

    Rows are counted by content and then by person and date before they meet
    the people, so neither rows without a person nor people with very many
    records are gathered in one task.
    """
    counts = []
    for table, date in TABLE_DATES.items():
        rows = load(spark, data_dir, table)
        counts.append(
            rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("alf_pe", F.expr(date).alias("dt"))
            .agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("different"))
            .select(F.lit(table).alias("table"), "*")
        )
    people = cohortops.one_row_per_person(load(spark, data_dir, "person_demog")).select(
        "alf_pe", "wob", F.lit(True).alias("known")
    )
    deaths = outops.all_deaths(load(spark, data_dir, "death_reg")).groupBy("alf_pe").agg(F.max("death_date").alias("died"))
    found = (
        reduce(DataFrame.unionByName, counts)
        .join(people, "alf_pe", "left").join(deaths, "alf_pe", "left")
        .groupBy("table").agg(*[F.sum(F.expr(rule)).alias(check) for check, rule in CHECKS.items()])
    )
    tables = small_frame(spark, [(t,) for t in TABLE_DATES], "table string")  # empty ones are reported too
    return tables.join(found, "table", "left").na.fill(0).unpivot("table", list(CHECKS), "check", "n")


# what extract_quality_report returns
EXTRACT_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS "table", "check", n FROM (
    UNPIVOT (
        SELECT count(*) AS "rows", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated,
               count(*) FILTER (alf_pe IS NULL) AS no_person,
               count(*) FILTER (alf_pe IS NOT NULL AND alf_pe NOT IN (SELECT alf_pe FROM person_demog)) AS no_demographics,
               count(*) FILTER ({date} IS NULL) AS no_date,
               count(*) FILTER ({date} < born) AS before_birth,
               count(*) FILTER ({date} > died) AS after_death
        FROM {table}
        LEFT JOIN (SELECT alf_pe, wob AS born FROM ({DEMOGRAPHICS_ONE_ROW_SQL})) USING (alf_pe)
        LEFT JOIN (SELECT alf_pe, max(death_date) AS died FROM ({ALL_CAUSE_DEATH_SQL}) GROUP BY alf_pe) USING (alf_pe)
    ) ON COLUMNS(*) INTO NAME "check" VALUE n)"""
    for table, date in TABLE_DATES.items()
)
