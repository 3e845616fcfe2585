"""Cox-model queries over both cohorts' analysis frame (cohort is not a term)."""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.operators import cox
from cohortlens.plans.study import CohortStudy
from cohortlens.session import small_frame
from cohortlens.sources.sinks import write_csv

Z975 = 1.959964
# the twelve-term model and the eight-term reduced model, in their stated order
FULL_TERMS = ["gender", "age_at_diag", "obesity", "anxiety", "sleep_apnea", "smoking", "alcohol",
              "fam_hist_asthma", "allergies", "gerd", "sinusitis", "depression"]
REDUCED_TERMS = ["age_at_diag", "obesity", "sleep_apnea", "smoking", "fam_hist_asthma", "gerd",
                 "sinusitis", "depression"]
COEF_SCHEMA = "term string, coef double, exp_coef double, se double, z double, p_value double"


class CoxModels:
    def __init__(self, spark: SparkSession, data_dir: str, terms: list[str] = FULL_TERMS):
        self.spark = spark
        self.frame = CohortStudy.from_dir(spark, data_dir).survival_frame()
        self.data = cox.prepare(self.frame, "time_to_event", "outcome_var", terms)
        self.terms = list(terms)

    def fit(self) -> cox.CoxFit:
        return cox.fit_many(self.data, [self.terms])[0]


def cox_coef_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, hazard ratios, errors and p-values of the twelve-term Cox model."""
    return small_frame(spark, cox.coef_rows(CoxModels(spark, data_dir).fit()), COEF_SCHEMA)


def cox_reduced_coef_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the eight-term Cox model."""
    return small_frame(spark, cox.coef_rows(CoxModels(spark, data_dir, REDUCED_TERMS).fit()), COEF_SCHEMA)


def _hr_rows(fit: cox.CoxFit) -> list[tuple]:
    rows = []
    for t, b, s in zip(fit.terms, fit.estimates(), fit.se()):
        rows.append((t, cox._safe_exp(b), cox._safe_exp(-b), cox._safe_exp(b - Z975 * s), cox._safe_exp(b + Z975 * s)))
    return rows


def cox_hr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard ratios of the twelve-term model with 95% limits."""
    return small_frame(spark, _hr_rows(CoxModels(spark, data_dir).fit()),
                       "term string, hr double, inv_hr double, lower double, upper double")


def cox_global_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood-ratio, Wald and score tests, and concordance, of the twelve-term model."""
    m = CoxModels(spark, data_dir)
    fit = m.fit()
    rows = cox.global_tests(fit)
    rows.append(("concordance", cox.concordance(m.data, fit), None, None))
    return small_frame(spark, rows, "test string, statistic double, df int, p_value double")


def cox_step_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward AIC selection of the twelve-term model: kept terms, estimates and final AIC."""
    m = CoxModels(spark, data_dir)
    fit = cox.backward_step(m.data, m.terms)
    aic = fit.aic if fit.terms else -2 * fit.loglik
    rows = [(t, float(b), float(s), aic) for t, b, s in zip(fit.terms, fit.estimates(), fit.se())]
    return small_frame(spark, rows, "term string, coef double, se double, aic double")


def forest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest-plot rows of the eight-term model: rows used, events, HR, limits and p."""
    m = CoxModels(spark, data_dir, REDUCED_TERMS)
    fit = m.fit()
    rows = []
    for t, b, eb, s, z, p in cox.coef_rows(fit):
        rows.append((t, m.data.n_rows, m.data.n_events, eb, cox._safe_exp(b - Z975 * s), cox._safe_exp(b + Z975 * s), p))
    return small_frame(spark, rows, "term string, n bigint, events bigint, hr double, lower double, upper double, p_value double")


def forest_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures below the forest plot: rows, events, global likelihood-ratio test, AIC and concordance."""
    m = CoxModels(spark, data_dir, REDUCED_TERMS)
    fit = m.fit()
    _, statistic, _, p_value = cox.global_tests(fit)[0]
    concordance = cox.concordance(m.data, fit)
    return small_frame(
        spark, [(m.data.n_rows, m.data.n_events, statistic, p_value, fit.aic, concordance)],
        "n bigint, events bigint, statistic double, p_value double, aic double, concordance double",
    )


def _schoenfeld(m: CoxModels, fit: cox.CoxFit) -> DataFrame:
    """Per event row and term: time, covariate minus its risk-set mean, and the scaled residual.

    Risk-set means use the Efron weights of tied events; they come from one
    pass of per-time sums and join the event rows as a small broadcast table
    (one row per distinct event time).
    """
    data = m.data
    acc = cox._sums(data, [(list(range(len(fit.terms))), fit.beta)])[0]
    p = len(fit.terms)
    size, iu = cox._layout(p)
    a0, a1 = acc[:, 0], acc[:, 1:1 + p]
    o = 1 + p + len(iu[0])
    e0, e1 = acc[:, o], acc[:, o + 1:o + 1 + p]
    d = acc[:, o + 1 + p + len(iu[0])]
    r0 = np.cumsum(a0[::-1])[::-1]
    r1 = np.cumsum(a1[::-1], axis=0)[::-1]
    rows = []
    for k, t in enumerate(data.event_times):
        dk = int(round(d[k]))
        if dk == 0:
            continue
        fr = np.arange(dk) / dk
        z0 = r0[k] - fr * e0[k]
        z1 = r1[k][None, :] - fr[:, None] * e1[k][None, :]
        mean = (z1 / z0[:, None]).mean(axis=0) + data.means
        rows.append((float(t), *[float(v) for v in mean]))
    means = small_frame(m.spark, rows, "t double, " + ", ".join(f"m_{i} double" for i in range(p)))
    events = m.frame.filter((F.col("outcome_var") == 1) & F.col("time_to_event").isNotNull()).select(
        F.col("time_to_event").cast("double").alias("t"), *fit.terms
    )
    joined = events.join(F.broadcast(means), "t")
    resid = [(F.col(tm).cast("double") - F.col(f"m_{i}")).alias(tm) for i, tm in enumerate(fit.terms)]
    r = joined.select("t", *resid)
    scale = fit.cov * data.n_events
    scaled = []
    for i, tm in enumerate(fit.terms):
        expr = F.lit(float(fit.beta[i]))
        for j, tj in enumerate(fit.terms):
            expr = expr + F.lit(float(scale[j, i])) * F.col(tj)
        scaled.append(expr.alias(f"s_{tm}"))
    wide = r.select("t", *fit.terms, *scaled)
    stack = F.explode(F.array(*[
        F.struct(F.lit(tm).alias("term"), F.col(tm).alias("residual"), F.col(f"s_{tm}").alias("scaled"))
        for tm in fit.terms
    ]))
    return wide.select(F.col("t").cast("int").alias("time"), stack.alias("x")).select("time", "x.*")


def schoenfeld_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schoenfeld and scaled Schoenfeld residuals of the twelve-term model per event and term."""
    m = CoxModels(spark, data_dir)
    return _schoenfeld(m, m.fit())


def cox_zph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportional-hazards test per term and globally on the Kaplan-Meier time scale.

    Correlates each term's scaled Schoenfeld residuals d V r with g(t), 1 minus the
    survival just before t, over the events: chi-square = (sum (g - mean g) d (V r)_j)^2 / (d V_jj sum (g - mean g)^2), 1 df;
    the global test uses the full vector and V, with p degrees of freedom.
    """
    m = CoxModels(spark, data_dir)
    fit = m.fit()
    res = _schoenfeld(m, fit)
    from cohortlens.operators import survival as sv

    km = sv.kaplan_meier(sv.life_table(m.frame.withColumn("cohort", F.lit(0))))
    before = F.lag("surv", 1, 1.0).over(Window.orderBy("time"))  # one row for each day of follow-up
    g = km.select("time", (1 - before).alias("g"))
    rg = res.join(F.broadcast(g), "time")
    gbar = rg.filter(F.col("term") == fit.terms[0]).agg(F.avg("g")).first()[0]
    sums = rg.groupBy("term").agg(
        F.sum((F.col("g") - gbar) * F.col("residual")).alias("u"),
    ).collect()
    ss = rg.filter(F.col("term") == fit.terms[0]).agg(F.sum((F.col("g") - gbar) ** 2)).first()[0] or 0.0
    u = np.array([{r.term: r.u for r in sums}.get(t, 0.0) for t in fit.terms])
    d = m.data.n_events
    vu = fit.cov @ u
    rows = []
    for i, t in enumerate(fit.terms):
        stat = d * vu[i] ** 2 / (fit.cov[i, i] * ss) if ss > 0 and fit.cov[i, i] > 0 else None
        rows.append((t, stat, 1, dist.chi2_sf(stat, 1) if stat is not None else None))
    gl = float(u @ fit.cov @ u) * d / ss if ss > 0 else None
    rows.append(("GLOBAL", gl, len(fit.terms), dist.chi2_sf(gl, len(fit.terms)) if gl is not None else None))
    return small_frame(spark, rows, "term string, chisq double, df int, p_value double")


def cox_report_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the coefficient and hazard-ratio tables as CSV, term first; returns (table, path, rows)."""
    fit = CoxModels(spark, data_dir).fit()
    coef = small_frame(spark, cox.coef_rows(fit), COEF_SCHEMA)
    hr = small_frame(spark, _hr_rows(fit), "term string, hr double, inv_hr double, lower double, upper double")
    out = [("coefficients", *write_csv(coef, f"{out_dir.rstrip('/')}/cox_coefficients", "term")),
           ("hazard_ratios", *write_csv(hr, f"{out_dir.rstrip('/')}/cox_hazard_ratios", "term"))]
    return small_frame(spark, out, "table string, path string, rows bigint")
