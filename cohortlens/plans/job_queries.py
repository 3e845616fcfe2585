"""Loading, merging, streaming and end-to-end jobs that write their results.

Every job writes under a fresh run folder (see ``session.new_run_dir``) and
returns either the table it wrote, read back, or a manifest of the files it
wrote with their row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import survival as sv
from cohortlens.plans import cox_queries as xq
from cohortlens.plans import model_queries as mq
from cohortlens.plans import table_queries as tq
from cohortlens.plans import tree_queries as rq
from cohortlens.plans.study import ALL_FLAGS, CohortStudy
from cohortlens.session import ensure_checkpoint_dir, new_run_dir, small_frame
from cohortlens.sources import incremental, ingest
from cohortlens.sources.sinks import write_csv, write_ordered, write_partitioned
from cohortlens.sources.tables import load, table_path
from cohortlens.streaming import flags as streams

MANIFEST = "output string, path string, rows bigint"


def ingest_gp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every primary-care event, written and read back."""
    return ingest.ingest_gp_events(spark, data_dir, new_run_dir(spark, "gp_event") + "/gp_event.parquet")


def ingest_hospital_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital diagnosis once, written and read back."""
    return ingest.ingest_hospital_diagnoses(spark, data_dir, new_run_dir(spark, "hosp_diag") + "/hosp_diag.parquet")


def ingest_emergency_attendances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each emergency attendance once, written and read back."""
    return ingest.ingest_emergency_attendances(spark, data_dir, new_run_dir(spark, "ed_attend") + "/ed_attend.parquet")


def ingest_death_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death registrations without exact repeats, written and read back."""
    return ingest.ingest_death_registrations(spark, data_dir, new_run_dir(spark, "death_reg") + "/death_reg.parquet")


def ingest_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic registrations without exact repeats, written and read back."""
    return ingest.ingest_demographics(spark, data_dir, new_run_dir(spark, "person_demog") + "/person_demog.parquet")


def gp_events_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the primary-care extract, one batch for each day it was loaded, into a new keyed target."""
    return incremental.merge_batches(load(spark, data_dir, "gp_event"), new_run_dir(spark, "gp-merge"))


def _stream_dirs(spark, name):
    ensure_checkpoint_dir(spark)
    root = new_run_dir(spark, name)
    return root + "/out", root + "/checkpoint"


def factor_flags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed risk-factor flags per person, after all available records are processed."""
    out, ck = _stream_dirs(spark, "flags-stream")
    return streams.run_factor_flags_stream(spark, data_dir, out, ck, ALL_FLAGS)


def first_onset_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed earliest asthma and covid dates per person."""
    out, ck = _stream_dirs(spark, "onset-stream")
    return streams.run_first_onset_stream(spark, data_dir, out, ck, ["asthma", "covid"])


def _clean_extracts(spark: SparkSession, data_dir: str, root: str) -> str:
    """Load all five extracts into clean tables (plus the code list) under ``root/clean``."""
    clean = root.rstrip("/") + "/clean"
    ingest.ingest_gp_events(spark, data_dir, table_path(clean, "gp_event"))
    ingest.ingest_hospital_diagnoses(spark, data_dir, table_path(clean, "hosp_diag"))
    ingest.ingest_emergency_attendances(spark, data_dir, table_path(clean, "ed_attend"))
    ingest.ingest_death_registrations(spark, data_dir, table_path(clean, "death_reg"))
    ingest.ingest_demographics(spark, data_dir, table_path(clean, "person_demog"))
    load(spark, data_dir, "code_list").write.mode("overwrite").parquet(table_path(clean, "code_list"))
    return clean


def _cohort_job(spark: SparkSession, data_dir: str, cohort: int, name: str) -> DataFrame:
    root = new_run_dir(spark, name)
    clean = _clean_extracts(spark, data_dir, root)
    frame = CohortStudy.from_dir(spark, clean).survival_frame().filter(F.col("cohort") == cohort)
    path = root + "/analysis_frame"
    frame.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cohort_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts -> clean tables -> written study analysis frame (flags, outcomes, follow-up)."""
    return _cohort_job(spark, data_dir, 1, "study-job")


def control_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts -> clean tables -> written control analysis frame (flags, outcomes, follow-up)."""
    return _cohort_job(spark, data_dir, 2, "control-job")


def cohort_population_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both populations as Parquet and CSV partitioned by cohort; returns a manifest."""
    root = new_run_dir(spark, "population-export")
    frame = CohortStudy.from_dir(spark, data_dir).survival_frame()
    rows = []
    for fmt in ("parquet", "csv"):
        options = {"header": True} if fmt == "csv" else {}
        path = write_partitioned(frame, f"{root}/{fmt}", "cohort", fmt, **options)
        back = spark.read.parquet(path) if fmt == "parquet" else spark.read.option("header", True).csv(path)
        if fmt == "parquet":
            # the CSV copy is written from the Parquet files, not recomputed
            frame = back
        for r in back.groupBy("cohort").count().collect():
            rows.append((f"{fmt}/cohort={r['cohort']}", path, r["count"]))
    return small_frame(spark, rows, MANIFEST)


def table_one_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statistic of Table 1, for all patients, by cohort, and by cohort and outcome; also written as one CSV file."""
    return tq.write_table_one(spark, data_dir, new_run_dir(spark, "table-one") + "/table_one")


def table_one_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combined Table 1 as one CSV file; returns a manifest."""
    path = new_run_dir(spark, "table-one") + "/table_one"
    return small_frame(spark, [("table_one", path, tq.write_table_one(spark, data_dir, path).count())], MANIFEST)


def survival_frame_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stacked analysis frame in order of person; returns it with each row's place in the files."""
    path = new_run_dir(spark, "sorted-frame") + "/survival_frame"
    return write_ordered(CohortStudy.from_dir(spark, data_dir).survival_frame(), path, "alf_pe")


def logit_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cohort's logistic coefficient table as CSV; returns a manifest."""
    m = mq.logit_report_to(spark, data_dir, new_run_dir(spark, "logit-report"))
    return m.select(F.concat(F.lit("logit_cohort"), F.col("cohort").cast("string")).alias("output"), "path", "rows")


def cox_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Cox coefficient and hazard-ratio tables as CSV; returns a manifest."""
    m = xq.cox_report_to(spark, data_dir, new_run_dir(spark, "cox-report"))
    return m.select(F.col("table").alias("output"), "path", "rows")


def survival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write life tables, KM and NA curves, the log-rank test and Cox tables; returns a manifest."""
    root = new_run_dir(spark, "survival-report")
    study = CohortStudy.from_dir(spark, data_dir)
    frame = study.survival_frame().cache()
    lt = sv.life_table(frame)
    years = sv.life_table(frame, time_expr=F.ceil(F.col("time_to_event") / F.lit(365)))
    parts = {
        "life_table": lt,
        "km_by_day": sv.kaplan_meier(lt),
        "km_by_year": sv.kaplan_meier(years),
        "na_curve": sv.nelson_aalen(lt),
        "logrank_test": sv.logrank(frame),
    }
    rows = [(name, *write_csv(df, f"{root}/{name}")) for name, df in parts.items()]
    cox_manifest = xq.cox_report_to(spark, data_dir, root).collect()
    rows += [(r["table"], r["path"], r["rows"]) for r in cox_manifest]
    frame.unpersist()
    return small_frame(spark, rows, MANIFEST)


def tree_roc_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, grow, prune, score, confusion counts, ROC and AUC written for both cohorts; returns a manifest."""
    from cohortlens.operators import roc as rocops
    from cohortlens.operators import tree as tr

    root = new_run_dir(spark, "tree-report")
    run = rq.TreeRun(spark, data_dir, root)
    grown = run.grown(rq.TREE_FEATURES)
    pruned = {c: tr.prune(t, rq.PRUNE_CP[c]) for c, t in grown.items()}
    roc_trees = run.pruned(rq.ROC_FEATURES)
    scored = run.scored_test(pruned)
    roc_scored = run.scored_test(roc_trees)
    parts = {
        "tree_fit": rq._nodes(spark, grown),
        "tree_pruned": rq._nodes(spark, pruned, round_digits=3),
        "tree_test_confusion": scored.groupBy(
            "cohort", F.col("outcome_var").alias("actual"), (F.col("score") >= 0.5).cast("int").alias("predicted")
        ).agg(F.count(F.lit(1)).alias("n")),
        "roc_by_cohort": rocops.roc_curve(roc_scored, "score", "outcome_var", "cohort"),
        "roc_auc": rocops.auc(roc_scored, "score", "outcome_var", "cohort"),
    }
    rows = [("train_test_split", f"{root}/train_test_split", run.split.count())]
    rows += [(name, *write_csv(df, f"{root}/{name}")) for name, df in parts.items()]
    return small_frame(spark, rows, MANIFEST)
