"""Non-parametric survival: life tables, Kaplan-Meier, Nelson-Aalen, log-rank, smoothing.

Every estimator first reduces the rows to one row per (group, distinct time)
with a hash aggregation, so the cumulative windows that follow run over at
most a few thousand rows per group (follow-up is bounded by the study window
in days) whatever the number of input rows.  The windows are partitioned by
the group column, never global over raw rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.session import small_frame

Z975 = 1.959964


def life_table(
    df: DataFrame,
    time_col: str = "time_to_event",
    event_col: str = "outcome_var",
    group_col: str = "cohort",
    time_expr=None,
) -> DataFrame:
    """(group, time, n_risk, n_event, n_censor) at each distinct time of each group.

    Rows with NULL time are left out; censored rows at t are still at risk at t.
    ``time_expr`` optionally maps the time column (e.g. to whole years).
    """
    t = F.col(time_col) if time_expr is None else time_expr
    per_time = (
        df.select(F.col(group_col).alias(group_col), t.cast("int").alias("time"), F.col(event_col).alias("_e"))
        .filter(F.col("time").isNotNull())
        .groupBy(group_col, "time")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.when(F.col("_e") == 1, 1).otherwise(0)).cast("long").alias("n_event"),
        )
    )
    w = Window.partitionBy(group_col).orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_time.select(
        group_col,
        "time",
        F.sum("_n").over(w).cast("long").alias("n_risk"),
        "n_event",
        (F.col("_n") - F.col("n_event")).cast("long").alias("n_censor"),
    )


def kaplan_meier(table: DataFrame, group_col: str = "cohort", z: float = Z975) -> DataFrame:
    """Kaplan-Meier survival with Greenwood error and log-scale confidence limits.

    surv is a running product of (1 - d/n) (never a sum of logs, so d = n
    gives exactly 0).  Limits are NULL when surv is 0 or the Greenwood sum is
    undefined (d = n at some time up to t).
    """
    w = Window.partitionBy(group_col).orderBy("time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d, n = F.col("n_event"), F.col("n_risk")
    step = 1 - d / n
    g_term = F.when(d == 0, F.lit(0.0)).when(n > d, d / (n * (n - d)))
    out = table.withColumn("surv", F.product(step).over(w)).withColumn(
        "_g", F.sum(g_term).over(w)
    ).withColumn("_gnull", F.max(F.when(g_term.isNull(), 1).otherwise(0)).over(w))
    g = F.when(F.col("_gnull") == 1, F.lit(None)).otherwise(F.col("_g"))
    ok = (F.col("surv") > 0) & g.isNotNull()
    se_log = F.sqrt(g)
    return out.select(
        *[c for c in table.columns],
        "surv",
        F.when(g.isNotNull(), F.col("surv") * se_log).alias("std_err"),
        F.when(ok, F.col("surv") * F.exp(-z * se_log)).alias("lower"),
        F.when(ok, F.least(F.lit(1.0), F.col("surv") * F.exp(z * se_log))).alias("upper"),
    )


def nelson_aalen(table: DataFrame, group_col: str = "cohort", min_time: int | None = 0) -> DataFrame:
    """Cumulative hazard sum(d/n) over all times up to t; curve = 1 - cumhaz.

    The sum runs over every time, negative ones included; ``min_time`` only
    limits which rows are shown.
    """
    w = Window.partitionBy(group_col).orderBy("time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = table.withColumn("cumhaz", F.sum(F.col("n_event") / F.col("n_risk")).over(w))
    out = out.select(group_col, "time", "n_risk", "n_event", "cumhaz", (1 - F.col("cumhaz")).alias("curve"))
    if min_time is not None:
        out = out.filter(F.col("time") >= min_time)
    return out


def curves_side_by_side(curves: DataFrame, names: dict[int, str], group_col: str = "cohort") -> DataFrame:
    """One row per time of any group, one curve column per group (NULL where absent)."""
    return (
        curves.groupBy("time")
        .pivot(group_col, list(names))
        .agg(F.first("curve"))
        .select("time", *[F.col(f"`{k}`").alias(v) for k, v in names.items()])
    )


def logrank(
    df: DataFrame,
    time_col: str = "time_to_event",
    event_col: str = "outcome_var",
    group_col: str = "cohort",
    first_group=1,
    second_group=2,
) -> DataFrame:
    """Two-group log-rank test: per group n, observed, expected; chi-square and p.

    One aggregation gives, per distinct time, the rows and events of both
    groups together and of the first group; running sums over those (a few
    thousand distinct times at most) give the risk sets, and one global
    aggregate finishes the expected count, the variance and the group totals,
    so the input is read once.  The chi-square tail is evaluated on the driver
    from the resulting scalars.
    """
    base = df.select(
        F.col(group_col).alias("g"), F.col(time_col).alias("t"), F.col(event_col).alias("e")
    ).filter(F.col("t").isNotNull() & F.col("g").isin(first_group, second_group))
    first, event = F.col("g") == first_group, F.col("e") == 1
    per = base.groupBy("t").agg(
        F.count(F.lit(1)).alias("n_t"),
        F.sum(F.when(first, 1).otherwise(0)).alias("n1_t"),
        F.sum(F.when(event, 1).otherwise(0)).alias("d_t"),
        F.sum(F.when(first & event, 1).otherwise(0)).alias("d1_t"),
    )
    w = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = per.select(
        "t", "d_t", "n_t", "n1_t", "d1_t",
        F.sum("n_t").over(w).alias("n"),
        F.sum("n1_t").over(w).alias("n1"),
    )
    n, n1, d = F.col("n").cast("double"), F.col("n1").cast("double"), F.col("d_t").cast("double")
    tot = risk.agg(
        F.sum(d * n1 / n).alias("exp1"),
        F.sum(F.when(n > 1, d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1)).otherwise(0.0)).alias("v"),
        F.sum("n_t").cast("long").alias("n_all"),
        F.sum("n1_t").cast("long").alias("n_first"),
        F.sum("d_t").cast("long").alias("d_all"),
        F.sum("d1_t").cast("long").alias("d_first"),
    ).first()
    n1_, o1 = int(tot.n_first or 0), int(tot.d_first or 0)
    n2_, o2 = int(tot.n_all or 0) - n1_, int(tot.d_all or 0) - o1
    exp1 = float(tot.exp1 or 0.0)
    v = float(tot.v or 0.0)
    exp2 = (o1 + o2) - exp1
    chisq = (o1 - exp1) ** 2 / v if v > 0 else None
    p = dist.chi2_sf(chisq, 1) if chisq is not None else None
    spark = df.sparkSession
    return small_frame(spark, 
        [(first_group, n1_, o1, exp1, chisq, p), (second_group, n2_, o2, exp2, chisq, p)],
        "cohort int, n bigint, observed bigint, expected double, chisq double, p_value double",
    )


def loess_curve(
    curves: DataFrame,
    span: float = 0.75,
    group_col: str = "cohort",
    x_col: str = "time",
    y_col: str = "curve",
    grid_points: int = 80,
) -> DataFrame:
    """Local-linear tricube smoother of a curve per group, evaluated on a regular grid.

    For each grid point the nearest ``span`` share of the group's points get
    tricube weights and a weighted linear fit gives the smoothed value.  A group
    with a single time gets that one value.  The
    points are one row per distinct time (a few thousand per group at most),
    so each group is smoothed in one pandas task after Spark has reduced the
    rows.
    """
    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=[x_col, y_col]).sort_values(x_col)
        g = pdf[group_col].iloc[0] if len(pdf) else None
        x = pdf[x_col].to_numpy(dtype=float)
        y = pdf[y_col].to_numpy(dtype=float)
        n = len(x)
        if n == 0:
            return pd.DataFrame({group_col: [], x_col: [], "smooth": []})
        grid = np.linspace(x.min(), x.max(), grid_points) if x[0] < x[-1] else x[:1]
        q = min(n, max(2, math.ceil(span * n)))
        out = []
        for x0 in grid:
            dx = np.abs(x - x0)
            h = np.partition(dx, q - 1)[q - 1]
            h = h if h > 0 else 1.0
            wts = np.clip(1 - (dx / (h * 1.000001)) ** 3, 0, None) ** 3
            sw = wts.sum()
            if sw <= 0:
                out.append(np.nan)
                continue
            xm = (wts * x).sum() / sw
            ym = (wts * y).sum() / sw
            sxx = (wts * (x - xm) ** 2).sum()
            b = (wts * (x - xm) * (y - ym)).sum() / sxx if sxx > 0 else 0.0
            out.append(ym + b * (x0 - xm))
        return pd.DataFrame({group_col: g, x_col: grid, "smooth": out})

    schema = f"{group_col} int, {x_col} double, smooth double"
    return curves.select(group_col, x_col, y_col).groupBy(group_col).applyInPandas(smooth, schema)


def _local_quadratics(x: np.ndarray, q: int) -> np.ndarray | None:
    """The matrix that turns values at ``x`` into smoothed ones, or None if some point has too few neighbours.

    The smoothed value at a point is that of a quadratic fitted to the points
    nearer than the ``q``-th nearest, with tricube weights.
    """
    rows = []
    for at in x:
        u = np.abs(x - at)
        h = np.partition(u, q - 1)[q - 1] if q else 0.0
        near = u < h
        if near.sum() < 3:
            return None
        z, root = (x[near] - at) / h, np.sqrt((1 - (u[near] / h) ** 3) ** 3)
        # The fitted constant is the value at the point itself.
        basis, triangle = np.linalg.qr(root[:, None] * np.vander(z, 3, increasing=True))
        row = np.zeros(len(x))
        row[near] = basis @ np.linalg.solve(triangle.T, [1.0, 0.0, 0.0]) * root
        rows.append(row)
    return np.array(rows)


def smooth_with_band(curves: DataFrame, span: float = 0.75, group_col: str = "cohort", level: float = 0.95) -> DataFrame:
    """Each group's ``curve`` over ``time`` with its local quadratic smooth and the smooth's confidence band.

    A point is smoothed from the ``span`` nearest share of its group's points.
    The band uses Student's t with the smoother's approximate degrees of
    freedom.  Groups with too few points for a quadratic have NULLs; so has the
    band where the smooth meets every point and leaves no error to judge by.
    Points on a parabola come back unchanged.

    One task smooths a group, which has one row for each distinct day of follow-up.
    """

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time")
        y = pdf["curve"].to_numpy(float)
        fit = _local_quadratics(pdf["time"].to_numpy(float), int(span * len(pdf)))
        if fit is None:
            return pdf.assign(smooth=np.nan, lower=np.nan, upper=np.nan)
        smoothed, rest = fit @ y, np.eye(len(y)) - fit
        a, b = (rest ** 2).sum(), ((rest @ rest.T) ** 2).sum()
        if a < 1e-12 * len(y):
            return pdf.assign(smooth=smoothed, lower=np.nan, upper=np.nan)
        error = math.sqrt(((y - smoothed) ** 2).sum() / a) * np.sqrt((fit ** 2).sum(axis=1))
        half = dist.t_quantile((1 + level) / 2, a * a / b) * error
        return pdf.assign(smooth=smoothed, lower=smoothed - half, upper=smoothed + half)

    points = curves.select(group_col, "time", "curve").na.drop()
    results = ("smooth", "lower", "upper")
    schema = ", ".join(f"{name} {kind}" for name, kind in points.dtypes) + "".join(f", {r} double" for r in results)
    smoothed = points.groupBy(group_col).applyInPandas(smooth, schema)
    return smoothed.select(group_col, "time", "curve", *[F.nanvl(r, F.lit(None).cast("double")).alias(r) for r in results])


def survival_at(km: DataFrame, landmarks: list[int], group_col: str = "cohort") -> DataFrame:
    """Kaplan-Meier survival and limits per group at each landmark time.

    The estimate at a landmark is the one of the last distinct time at or
    before it (1 before the first time).  One aggregation per group with a
    conditional ``max_by`` per landmark -- no join.
    """
    aggs = []
    for lm in landmarks:
        at = F.when(F.col("time") <= lm, F.col("time"))
        pick = F.max_by(F.struct("surv", "lower", "upper", "n_risk"), at)
        aggs.append(F.struct(F.lit(lm).alias("landmark"), pick.alias("v")).alias(f"l{lm}"))
    wide = km.groupBy(group_col).agg(*aggs)
    long = wide.select(group_col, F.explode(F.array(*[F.col(f"l{lm}") for lm in landmarks])).alias("x"))
    return long.select(
        group_col,
        F.col("x.landmark").alias("landmark"),
        F.coalesce(F.col("x.v.surv"), F.lit(1.0)).alias("surv"),
        F.col("x.v.lower").alias("lower"),
        F.col("x.v.upper").alias("upper"),
    )


RATE_SCHEMA = (
    "cohort int, n bigint, events bigint, person_years double, rate double, lower double, upper double, "
    "rate_ratio double, ratio_lower double, ratio_upper double"
)


def incidence_rates(
    df: DataFrame,
    reference,
    time_col: str = "time_to_event",
    event_col: str = "outcome_var",
    group_col: str = "cohort",
    per: float = 1000.0,
    days_per_year: float = 365.25,
) -> DataFrame:
    """Crude event rate per ``per`` person-years of each group, with exact Poisson 95% limits.

    Person-time is the follow-up in days over ``days_per_year``; rows with an
    unknown or negative follow-up are left out (they were never at risk in
    the window).  Each group's rate ratio against ``reference`` has log-normal
    95% limits (NULL when either group has no events).  One aggregation by
    group; only the per-group totals reach the Spark driver.
    """
    t = F.col(time_col)
    totals = (
        df.filter(t.isNotNull() & (t >= 0))
        .groupBy(F.col(group_col).alias("g"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col(event_col) == 1, 1).otherwise(0)).cast("long").alias("d"),
            F.sum(t.cast("double")).alias("days"),
        )
        .collect()
    )
    by = {r.g: (int(r.n), int(r.d), float(r.days or 0.0) / days_per_year) for r in totals}
    ref = by.get(reference)
    rows = []
    for g in sorted(by, key=repr):
        n, d, py = by[g]
        rate = lower = upper = None
        if py > 0:
            lo, hi = dist.poisson_limits(d)
            rate, lower, upper = per * d / py, per * lo / py, per * hi / py
        ratio = r_lo = r_hi = None
        if ref is not None and py > 0 and ref[2] > 0 and ref[1] > 0:
            ratio = (d / py) / (ref[1] / ref[2])
            if g != reference and d > 0:
                half = Z975 * math.sqrt(1.0 / d + 1.0 / ref[1])
                r_lo, r_hi = ratio * math.exp(-half), ratio * math.exp(half)
        rows.append((g, n, d, py, rate, lower, upper, ratio, r_lo, r_hi))
    return small_frame(df.sparkSession, rows, RATE_SCHEMA)


def cumulative_incidence(
    df: DataFrame,
    time_col: str = "time_to_event",
    status_col: str = "status",
    group_col: str = "cohort",
    min_time: int | None = 0,
) -> DataFrame:
    """Aalen-Johansen cumulative incidence of an event and of a competing event.

    ``status`` is 1 for the event, 2 for the competing event and anything else
    for censoring.  Per group and distinct time: at risk, both event counts,
    all-cause survival S(t) (a running product of 1 - (d1 + d2) / n) and the
    cumulative incidences CIF_k(t) = sum over s <= t of S(s-) d_k(s) / n(s), so
    S + CIF_1 + CIF_2 = 1 at every time.  Rows are first reduced to one row per
    (group, time); the windows run over those, partitioned by group.  Like
    the other curves, every time enters the estimate and ``min_time`` only
    limits the rows shown.
    """
    st = F.col(status_col)
    per_time = (
        df.select(F.col(group_col).alias(group_col), F.col(time_col).cast("int").alias("time"), st.alias("_s"))
        .filter(F.col("time").isNotNull())
        .groupBy(group_col, "time")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.when(F.col("_s") == 1, 1).otherwise(0)).cast("long").alias("n_event"),
            F.sum(F.when(F.col("_s") == 2, 1).otherwise(0)).cast("long").alias("n_competing"),
        )
    )
    order = Window.partitionBy(group_col).orderBy("time")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = Window.partitionBy(group_col).orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n, d1, d2 = F.col("n_risk"), F.col("n_event"), F.col("n_competing")
    out = (
        per_time.withColumn("n_risk", F.sum("_n").over(at_risk).cast("long"))
        .withColumn("surv", F.product(1 - (d1 + d2) / n).over(upto))
        .withColumn("_before", F.coalesce(F.lag("surv").over(order), F.lit(1.0)))
        .withColumn("cif_event", F.sum(F.col("_before") * d1 / n).over(upto))
        .withColumn("cif_competing", F.sum(F.col("_before") * d2 / n).over(upto))
    )
    out = out.select(group_col, "time", "n_risk", "n_event", "n_competing", "surv", "cif_event", "cif_competing")
    if min_time is not None:
        out = out.filter(F.col("time") >= min_time)
    return out
