"""Logistic-model queries: each cohort's outcome on seven terms, fitted alone."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import logit as lg
from cohortlens.plans.study import PRIMARY_FLAGS, CohortStudy
from cohortlens.sources.sinks import write_csv
from cohortlens.session import small_frame

Z975 = 1.959964


def _exp(x: float | None) -> float | None:
    if x is None:
        return None
    try:
        return math.exp(x)
    except OverflowError:
        return math.inf
LOGIT_TERMS = ["gender", "age_at_diag", *PRIMARY_FLAGS]
COHORTS = [1, 2]


class LogitModels:
    """Compressed model frame of both cohorts and their fitted seven-term models."""

    def __init__(self, spark: SparkSession, data_dir: str, terms: list[str] | None = None):
        self.spark = spark
        self.study = CohortStudy.from_dir(spark, data_dir)
        self.terms = list(terms or LOGIT_TERMS)
        self.patterns = lg.compress(self.study.hypothesis, "outcome_var", self.terms, "cohort")
        lg.check_not_constant(self.patterns, self.terms, "cohort", COHORTS)
        specs = [lg.Spec(c, c, [lg.INTERCEPT, *self.terms]) for c in COHORTS]
        specs += [lg.Spec(("null", c), c, [lg.INTERCEPT]) for c in COHORTS]
        self.fits = lg.fit_batch(self.patterns, specs, "outcome_var", "cohort")

    def coef_table(self) -> DataFrame:
        rows = [(c, *r) for c in COHORTS for r in lg.coefficient_rows(self.fits[c])]
        return small_frame(self.spark, 
            rows, "cohort int, term string, estimate double, std_error double, z_value double, p_value double"
        )


def logit_coef_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates, standard errors, z and p of the seven-term logistic model per cohort."""
    return LogitModels(spark, data_dir).coef_table()


def logit_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviance, null deviance, residual degrees of freedom and AIC per cohort."""
    m = LogitModels(spark, data_dir)
    rows = []
    for c in COHORTS:
        f, f0 = m.fits[c], m.fits[("null", c)]
        k = len(f.spec.free)
        rows.append((c, f.n, f.deviance, f0.deviance, f.n - k, f.n - 1, f.deviance + 2 * k))
    return small_frame(spark, 
        rows, "cohort int, n bigint, deviance double, null_deviance double, df_residual bigint, df_null bigint, aic double"
    )


def logit_odds_ratio_wald(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios with Wald 95% limits per cohort and term."""
    m = LogitModels(spark, data_dir)
    rows = []
    for c in COHORTS:
        for term, b, se, _, _ in lg.coefficient_rows(m.fits[c]):
            rows.append((c, term, _exp(b), _exp(b - Z975 * se), _exp(b + Z975 * se)))
    return small_frame(spark, rows, "cohort int, term string, odds_ratio double, lower double, upper double")


def logit_odds_ratio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios with profile-likelihood 95% limits per cohort and term."""
    m = LogitModels(spark, data_dir)
    limits = lg.profile_limits(m.patterns, [m.fits[c] for c in COHORTS], "outcome_var", "cohort")
    rows = [
        (c, term, _exp(b), *map(_exp, limits[(c, term)]))
        for c in COHORTS for term, b in zip(m.fits[c].spec.free, m.fits[c].estimates())
    ]
    return small_frame(spark, rows, "cohort int, term string, odds_ratio double, lower double, upper double")


def logit_step_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward AIC selection per cohort: kept terms with estimates and the final AIC."""
    m = LogitModels(spark, data_dir)
    rows = []
    finals = lg.backward_step(m.patterns, COHORTS, m.terms, "outcome_var", "cohort")
    for c in COHORTS:
        f = finals[c]
        for term, b, se, _, _ in lg.coefficient_rows(f):
            rows.append((c, term, b, se, f.aic))
    return small_frame(spark, rows, "cohort int, term string, estimate double, std_error double, aic double")


def logit_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of the residuals of each cohort's model after backward selection."""
    m = LogitModels(spark, data_dir)
    finals = lg.backward_step(m.patterns, COHORTS, m.terms, "outcome_var", "cohort")
    return lg.qq_points(m.patterns, finals, "outcome_var", "cohort")


def logit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row residuals, leverage and Cook's distance of the study cohort's model."""
    m = LogitModels(spark, data_dir)
    rows = m.study.study_hypothesis.select("outcome_var", *m.terms).na.drop("any")
    return lg.diagnostics(rows, m.fits[1], "outcome_var")


def logit_report_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each cohort's coefficient table as CSV with the term first; returns (cohort, path, rows)."""
    table = LogitModels(spark, data_dir).coef_table()
    out = []
    for c in COHORTS:
        path, n = write_csv(
            table.filter(F.col("cohort") == c).drop("cohort"), f"{out_dir.rstrip('/')}/logit_cohort{c}", "term"
        )
        out.append((c, path, n))
    return small_frame(spark, out, "cohort int, path string, rows bigint")
