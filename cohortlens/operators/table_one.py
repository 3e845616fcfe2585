"""Descriptive "Table 1": counts and shares by group, summaries, intervals and tests.

Variables are stacked with ``unpivot`` and counted in one aggregation, so the
result has one row per (variable, level, group) whatever the number of rows.
Tests are computed from those small contingency tables or from per-value
counts; only these summaries reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.functions.columns import label
from cohortlens.session import small_frame

Z975 = 1.959964


def _stack_levels(df: DataFrame, variables: dict[str, dict], keep: list[str], unknown: str) -> DataFrame:
    """Long frame (keep..., variable, level) with display labels; NULL gives ``unknown``."""
    labelled = df.select(
        *keep, *[label(F.col(v), m, unknown).alias(v) for v, m in variables.items()]
    )
    return labelled.unpivot(keep, list(variables), "variable", "level")


def categorical_counts(
    df: DataFrame,
    variables: dict[str, dict],
    by: dict[str, tuple[str, dict]] | None = None,
    unknown: str = "Unknown",
) -> DataFrame:
    """n and pct of each level of each variable within each stratum of ``by``.

    ``variables`` maps column names to {value: label}; ``by`` maps output
    names to (column, {value: label}).  pct = 100 * n / rows of the stratum;
    with no ``by`` the stratum is the whole frame.
    """
    by = by or {}
    strata = df.select(
        *[label(F.col(c), m, None).alias(name) for name, (c, m) in by.items()],
        *list(variables),
    )
    long = _stack_levels(strata, variables, list(by), unknown)
    counts = long.groupBy("variable", "level", *by).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("variable", *by)
    return counts.select(
        "variable", "level", *by, "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(w)).alias("pct"),
    )


def continuous_summary(df: DataFrame, variables: list[str], by: str, by_labels: dict) -> DataFrame:
    """n, mean and sample sd of each variable per group (non-null values)."""
    long = df.select(
        label(F.col(by), by_labels, None).alias(by), *variables
    ).unpivot([by], variables, "variable", "value")
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("variable", by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("value").cast("double")).alias("mean"),
            F.stddev_samp(F.col("value").cast("double")).alias("sd"),
        )
    )


def quartile_summary(df: DataFrame, variables: list[str], by: dict[str, tuple[str, dict]]) -> DataFrame:
    """n, median, q1, q3 (linear interpolation, position (n-1)p) per variable and stratum.

    ``by`` maps output names to (column, {value: label}).
    """
    long = df.select(
        *[label(F.col(c), m, None).alias(name) for name, (c, m) in by.items()], *variables
    ).unpivot(list(by), variables, "variable", "value")
    q = F.percentile(F.col("value").cast("double"), F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)))
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("variable", *by)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("variable", *by, "n",
                F.col("q")[0].alias("median"), F.col("q")[1].alias("q1"), F.col("q")[2].alias("q3"))
    )


def association_tests(df: DataFrame, variables: list[str], by: str) -> DataFrame:
    """Pearson chi-square (Fisher exact when an expected count is below 5) of each variable against ``by``.

    One aggregation gives every contingency table; each table (levels x
    groups, a handful of cells) is tested on the driver.
    """
    long = df.select(F.col(by).alias("_g"), *variables).unpivot(["_g"], variables, "variable", "value")
    cells = (
        long.filter(F.col("value").isNotNull() & F.col("_g").isNotNull())
        .groupBy("variable", "value", "_g")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    tables: dict[str, dict] = {}
    for r in cells:
        tables.setdefault(r.variable, {})[(r.value, r._g)] = r.n
    out = []
    for v in variables:
        cells_v = tables.get(v, {})
        levels = sorted({k[0] for k in cells_v})
        groups = sorted({k[1] for k in cells_v})
        table = [[cells_v.get((lv, g), 0) for g in groups] for lv in levels]
        out.append((v, *contingency_test(table)))
    return small_frame(df.sparkSession, 
        out, "variable string, test string, statistic double, df int, p_value double"
    )


def contingency_test(table: list[list[int]]) -> tuple[str, float | None, int, float | None]:
    """Name of the test, statistic, degrees of freedom and p-value of a table of counts."""
    r, c = len(table), len(table[0]) if table else 0
    if r < 2 or c < 2:
        return ("chisq", None, max(r - 1, 0) * max(c - 1, 0), None)
    rows = [sum(x) for x in table]
    cols = [sum(x) for x in zip(*table)]
    n = sum(rows)
    stat, small = 0.0, False
    for i in range(r):
        for j in range(c):
            e = rows[i] * cols[j] / n
            small = small or e < 5
            stat += (table[i][j] - e) ** 2 / e if e > 0 else 0.0
    df_ = (r - 1) * (c - 1)
    if small:
        return ("fisher", stat, df_, dist.fisher_exact_two_sided(table))
    return ("chisq", stat, df_, dist.chi2_sf(stat, df_))


def rank_sum_tests(df: DataFrame, variables: list[str], by: str, first_group, second_group) -> DataFrame:
    """Wilcoxon rank-sum of each variable between two groups, normal approximation.

    Midranks come from per-value counts and a running sum over distinct
    values; W = rank sum of the first group minus n1(n1+1)/2; variance with
    tie correction and a 0.5 continuity correction.
    """
    long = df.select(F.col(by).alias("_g"), *variables).unpivot(["_g"], variables, "variable", "value")
    per = (
        long.filter(F.col("value").isNotNull() & F.col("_g").isin(first_group, second_group))
        .groupBy("variable", "value")
        .agg(
            F.count(F.lit(1)).alias("t"),
            F.sum(F.when(F.col("_g") == first_group, 1).otherwise(0)).alias("t1"),
        )
    )
    w = Window.partitionBy("variable").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per.withColumn("_cum", F.sum("t").over(w)).withColumn(
        "_mid", F.col("_cum") - (F.col("t") - 1) / 2.0
    )
    sums = ranked.groupBy("variable").agg(
        F.sum(F.col("t1") * F.col("_mid")).alias("r1"),
        F.sum("t1").alias("n1"),
        F.sum("t").alias("nn"),
        F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("ties"),
    ).collect()
    found = {r.variable: r for r in sums}
    out = []
    for v in variables:
        r = found.get(v)
        if r is None or r.n1 == 0 or r.nn - r.n1 == 0:
            out.append((v, None, None))
            continue
        out.append((v, *_rank_sum(r.r1, r.n1, r.nn, r.ties)))
    return small_frame(df.sparkSession, out, "variable string, w double, p_value double")


def _rank_sum(r1: float, n1: int, nn: int, ties: float) -> tuple[float, float | None]:
    """W and two-sided p of ``n1`` of ``nn`` values with rank sum ``r1``; ``ties`` is the sum of t^3 - t."""
    n2 = nn - n1
    w_stat = r1 - n1 * (n1 + 1) / 2.0
    var = n1 * n2 / 12.0 * ((nn + 1) - ties / (nn * (nn - 1)))
    if var <= 0:
        return w_stat, None
    z = w_stat - n1 * n2 / 2.0
    z = (z - math.copysign(0.5, z) if z != 0 else 0.0) / math.sqrt(var)
    return w_stat, dist.normal_two_sided(z)


def wilson_interval(n: F.Column, total: F.Column, z: float = Z975):
    """(estimate, lower, upper) column expressions of the Wilson score interval."""
    p = n / total
    z2 = z * z
    denom = 1 + z2 / total
    centre = (p + z2 / (2 * total)) / denom
    half = z * F.sqrt(p * (1 - p) / total + z2 / (4 * total * total)) / denom
    return p, centre - half, centre + half


def labelled_table(
    df: DataFrame, variables: dict[str, dict | None], columns: dict[str, dict[str, int]], by: str, unknown: str = "Unknown"
) -> DataFrame:
    """A whole Table 1: one row for each variable, level and statistic, in the order of ``variables``.

    ``variables`` maps a column to the labels of its values, or to None for a
    quantity, which is described by mean, quartiles and the like; its level is
    NULL.  ``columns`` names the value columns and says which rows each covers,
    as {column of df: value}; {} covers all.  NULL values form the level
    ``unknown``.  ``p_value`` compares the groups of ``by``: rank sums of the
    first two for a quantity, else chi-square or Fisher's exact test.

    The frame is read once, for the counts of each value in each stratum.  These
    come to the Spark driver, so a quantity should have few distinct values, as
    an age in years has.
    """
    strata = sorted({by, *(c for rows in columns.values() for c in rows)})
    stratum = F.struct(*[F.col(c).cast("int").alias(c) for c in strata]).alias("stratum")
    cells = (
        df.select(stratum, *[F.col(v).cast("double").alias(v) for v in variables])
        .unpivot(["stratum"], list(variables), "variable", "value")
        .groupBy("variable", "stratum", "value").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    counts: dict[str, dict[str, dict]] = {v: {c: {} for c in columns} for v in variables}
    groups: dict[str, dict] = {v: {} for v in variables}
    for cell in cells:
        for name, rows in columns.items():
            if all(cell.stratum[c] == x for c, x in rows.items()):
                seen = counts[cell.variable][name]
                seen[cell.value] = seen.get(cell.value, 0) + cell.n
        group = cell.stratum[by]
        if cell.value is not None and group is not None:
            of_value = groups[cell.variable].setdefault(cell.value, {})
            of_value[group] = of_value.get(group, 0) + cell.n
    out = []
    for variable, labels in variables.items():
        found = counts[variable]
        if labels is None:
            p = _rank_sum_p(groups[variable])
            parts = {None: {name: _quantity_statistics(found[name]) for name in columns}}
        else:
            p = _level_test_p(groups[variable])
            present = {labels.get(value, unknown) for seen in found.values() for value in seen}
            parts = {
                level: {name: _level_statistics(found[name], labels, level, unknown) for name in columns}
                for level in [*labels.values(), unknown] if level in present
            }
        known = {name: {"Non-missing": float(sum(n for x, n in found[name].items() if x is not None))} for name in columns}
        for level, by_column in [*parts.items(), (None, known)]:
            for statistic in next(iter(by_column.values())):
                out.append((variable, level, statistic, *[by_column[name][statistic] for name in columns], p))
    values = ", ".join(f"`{name}` double" for name in columns)
    return small_frame(df.sparkSession, out, f"variable string, level string, statistic string, {values}, p_value double")


def _level_statistics(seen: dict, labels: dict, level: str, unknown: str) -> dict[str, float | None]:
    n, total = sum(k for x, k in seen.items() if labels.get(x, unknown) == level), sum(seen.values())
    if not total:
        return {"n": 0.0, "%": None, "CI low": None, "CI high": None}
    p, z2 = n / total, Z975 ** 2
    centre, half = p + z2 / (2 * total), Z975 * math.sqrt(p * (1 - p) / total + z2 / (4 * total ** 2))
    scale = 100 / (1 + z2 / total)
    return {"n": float(n), "%": 100 * p, "CI low": (centre - half) * scale, "CI high": (centre + half) * scale}


def _quantity_statistics(seen: dict) -> dict[str, float | None]:
    values = sorted((x, n) for x, n in seen.items() if x is not None)
    n = sum(k for _, k in values)
    names = ("Mean", "SD", "Median", "Q1", "Q3", "CI low", "CI high")
    if not n:
        return dict.fromkeys(names)

    def at(place: int) -> float:
        for x, k in values:
            if place < k:
                return x
            place -= k
        return values[-1][0]

    def quantile(p: float) -> float:
        low = math.floor((n - 1) * p)
        share = (n - 1) * p - low
        return at(low) + share * (at(low + 1) - at(low))

    mean = math.fsum(x * k for x, k in values) / n
    sd = math.sqrt(math.fsum(k * (x - mean) ** 2 for x, k in values) / (n - 1)) if n > 1 else None
    half = None if sd is None else dist.t_quantile(0.975, n - 1) * sd / math.sqrt(n)
    limits = (None, None) if half is None else (mean - half, mean + half)
    return dict(zip(names, (mean, sd, quantile(0.5), quantile(0.25), quantile(0.75), *limits)))


def _level_test_p(groups: dict) -> float | None:
    kinds = sorted({g for of_value in groups.values() for g in of_value})
    return contingency_test([[groups[x].get(g, 0) for g in kinds] for x in sorted(groups)])[-1]


def _rank_sum_p(groups: dict) -> float | None:
    kinds = sorted({g for of_value in groups.values() for g in of_value})[:2]
    if len(kinds) < 2:
        return None
    before, r1, n1, ties = 0, 0.0, 0, 0.0
    for x in sorted(groups):
        first, t = groups[x].get(kinds[0], 0), sum(groups[x].get(g, 0) for g in kinds)
        r1, n1, ties = r1 + first * (before + (t + 1) / 2), n1 + first, ties + float(t) ** 3 - t
        before += t
    return _rank_sum(r1, n1, before, ties)[1]
