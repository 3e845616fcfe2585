"""Table 1 and descriptive queries over the analysis frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.operators import describe as ds
from cohortlens.operators import table_one as t1
from cohortlens.plans.study import ALL_FLAGS, PRIMARY_FLAGS, CohortStudy
from cohortlens.session import small_frame

YES_NO = {1: "Yes", 0: "No"}
DIED_ALIVE = {1: "Died", 0: "Alive"}
COHORT_LABELS = {1: "Exposed", 2: "Control"}
# display labels of the categorical variables
CATEGORICAL = {"gender": {1: "Female", 0: "Male"}} | {f: YES_NO for f in ALL_FLAGS} | {
    "outcome_var": DIED_ALIVE, "dead": DIED_ALIVE,
}
CONTINUOUS = ["age_at_diag", "time_to_event"]
SUMMARY_COLUMNS = ["gender", "age_at_diag", *PRIMARY_FLAGS, "outcome_var", "dead"]
PAIRS_COLUMNS = ["outcome_var", "gender", "age_at_diag", *PRIMARY_FLAGS]


def _frame(spark, data_dir):
    return CohortStudy.from_dir(spark, data_dir).survival_frame()


def t1_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of each categorical level by cohort."""
    return t1.categorical_counts(_frame(spark, data_dir), CATEGORICAL, {"cohort": ("cohort", COHORT_LABELS)})


def t1_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of each categorical level over both cohorts together."""
    return t1.categorical_counts(_frame(spark, data_dir), CATEGORICAL)


def t1_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of each categorical level by cohort and outcome."""
    return t1.categorical_counts(
        _frame(spark, data_dir), CATEGORICAL,
        {"cohort": ("cohort", COHORT_LABELS), "outcome": ("outcome_var", DIED_ALIVE)},
    )


def t1_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and standard deviation of age and follow-up time by cohort."""
    return t1.continuous_summary(_frame(spark, data_dir), CONTINUOUS, "cohort", COHORT_LABELS)


def t1_median_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of age and follow-up time by cohort."""
    return t1.quartile_summary(_frame(spark, data_dir), CONTINUOUS, {"cohort": ("cohort", COHORT_LABELS)})


def t1_stratified_median_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of age by cohort and outcome."""
    return t1.quartile_summary(
        _frame(spark, data_dir), ["age_at_diag"],
        {"cohort": ("cohort", COHORT_LABELS), "outcome": ("outcome_var", DIED_ALIVE)},
    )


def t1_chisq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association of each categorical variable with cohort (chi-square or Fisher)."""
    return t1.association_tests(_frame(spark, data_dir), list(CATEGORICAL), "cohort")


def t1_ranksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum comparison of age and follow-up time between the cohorts."""
    return t1.rank_sum_tests(_frame(spark, data_dir), CONTINUOUS, "cohort", 1, 2)


def t1_ci_from(frame: DataFrame) -> DataFrame:
    """Wilson intervals of level shares and t intervals of means, by cohort."""
    cats = t1.categorical_counts(frame, CATEGORICAL, {"cohort": ("cohort", COHORT_LABELS)})
    total = F.col("n") * 100.0 / F.col("pct")
    est, lo, hi = t1.wilson_interval(F.col("n").cast("double"), total)
    props = cats.select("variable", "level", "cohort", est.alias("estimate"), lo.alias("lower"), hi.alias("upper"))
    cont = t1.continuous_summary(frame, CONTINUOUS, "cohort", COHORT_LABELS).collect()
    rows = []
    for r in cont:
        if r.n is None or r.n < 2 or r.sd is None:
            rows.append((r.variable, None, r.cohort, r.mean, None, None))
            continue
        half = dist.t_quantile(0.975, r.n - 1) * r.sd / (r.n ** 0.5)
        rows.append((r.variable, None, r.cohort, r.mean, r.mean - half, r.mean + half))
    means = small_frame(frame.sparkSession, 
        rows, "variable string, level string, cohort string, estimate double, lower double, upper double"
    )
    return props.unionByName(means)


def t1_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilson intervals for level shares and t intervals for means, by cohort."""
    return t1_ci_from(_frame(spark, data_dir))


#: Variables of the combined table, in its order; age is a quantity, the others have levels.
TABLE_ONE_VARIABLES = {"outcome_var": DIED_ALIVE, "gender": CATEGORICAL["gender"], "age_at_diag": None} | {
    f: YES_NO for f in ALL_FLAGS
}
#: Value columns of the combined table and the rows that each covers.
TABLE_ONE_COLUMNS = {
    "overall": {},
    "exposed": {"cohort": 1},
    "control": {"cohort": 2},
    "exposed_died": {"cohort": 1, "outcome_var": 1},
    "exposed_alive": {"cohort": 1, "outcome_var": 0},
    "control_died": {"cohort": 2, "outcome_var": 1},
    "control_alive": {"cohort": 2, "outcome_var": 0},
}


def write_table_one(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The study's Table 1 in one, written to ``path`` as one CSV file and returned in the file's order."""
    table = t1.labelled_table(_frame(spark, data_dir), TABLE_ONE_VARIABLES, TABLE_ONE_COLUMNS, "cohort")
    table.coalesce(1).write.option("header", True).csv(path)
    return table


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-number summary and null count of the study frame's numeric columns."""
    return ds.column_summary(CohortStudy.from_dir(spark, data_dir).study_hypothesis, SUMMARY_COLUMNS)


def approx_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As column_summary with approximate quartiles, for very large frames."""
    return ds.column_summary(
        CohortStudy.from_dir(spark, data_dir).study_hypothesis, SUMMARY_COLUMNS, approx_accuracy=10000
    )


def frame_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the survival frame with its type and non-null count."""
    return ds.frame_profile(_frame(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of age at diagnosis in 15-year bins centred on multiples of 15, per cohort."""
    return ds.histogram(_frame(spark, data_dir), "age_at_diag", 15, "cohort")


def pairs_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between the logistic-model columns of the study frame."""
    return ds.pairwise_correlations(CohortStudy.from_dir(spark, data_dir).study_hypothesis, PAIRS_COLUMNS)


def pairs_binned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint value counts of every pair of logistic-model columns of the study frame."""
    return ds.pairwise_value_counts(CohortStudy.from_dir(spark, data_dir).study_hypothesis, PAIRS_COLUMNS)


BALANCE_COLUMNS = ["gender", "age_at_diag", *ALL_FLAGS]


def cohort_balance_smd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised mean differences of the covariates between exposed and control rows."""
    return ds.standardized_differences(_frame(spark, data_dir), BALANCE_COLUMNS, "cohort", 1, 2)
