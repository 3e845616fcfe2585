"""Descriptive summaries of an analysis frame: column summaries, structure, histograms, pairs.

Each summary is one aggregation pass.  Exact quantiles use Spark's
``percentile``, whose state is a map of distinct values to counts, so memory
follows the number of distinct values (ages, day counts, 0/1 flags), not the
number of rows; the approximate variant uses ``percentile_approx`` for columns
with unbounded distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_summary(df: DataFrame, columns: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """Per column: min, q1, median, mean, q3, max over non-null values, and the null count.

    Quantiles interpolate linearly between order statistics (position (n-1)p)
    when exact; with ``approx_accuracy`` they come from ``percentile_approx``
    (rank error at most 1/accuracy of n).
    """
    structs = []
    for c in columns:
        x = F.col(c).cast("double")
        if approx_accuracy is None:
            q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        else:
            q = F.percentile_approx(x, [0.25, 0.5, 0.75], approx_accuracy).cast("array<double>")
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.min(x).alias("min"),
                q.alias("q"),
                F.avg(x).alias("mean"),
                F.max(x).alias("max"),
                F.count(F.when(F.col(c).isNull(), 1)).alias("n_null"),
            )
        )
    one = df.agg(F.array(*structs).alias("s"))
    return one.select(F.inline("s")).select(
        "column",
        "min",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        "mean",
        F.col("q")[2].alias("q3"),
        "max",
        F.col("n_null").cast("long").alias("n_null"),
    )


def frame_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type name, row count and non-null count (one pass)."""
    structs = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.col(f"`{f.name}`")).alias("n_non_null"),
        )
        for f in df.schema.fields
    ]
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def histogram(df: DataFrame, value_col: str, width: float, group_col: str) -> DataFrame:
    """Counts per (group, bin) for bins of ``width`` centred on multiples of ``width``.

    The bin centred on c holds values in (c - width/2, c + width/2]; NULL values are left out.
    """
    centre = (F.ceil((F.col(value_col) - width / 2.0) / width) * width).cast("int")
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(group_col, centre.alias("bin_centre"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null.

    NULL when either column is constant on those rows.  All pairs come from
    one aggregation pass.
    """
    structs = []
    for a in columns:
        for b in columns:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            # both restricted to rows where the other is present too
            xm, ym = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
            r = F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))
            structs.append(
                F.struct(
                    F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                    F.when(~F.isnan(r), r).alias("corr"),
                )
            )
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def pairwise_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Joint counts of value pairs for every unordered column pair (NULL is a value).

    Each row emits one (pair, value, value) item per column pair; the counts
    are combined map-side before the shuffle, so the shuffled data is at most
    the number of distinct value pairs per partition.
    """
    items = [
        F.struct(
            F.lit(a).alias("var1"), F.lit(b).alias("var2"),
            F.col(a).cast("int").alias("value1"), F.col(b).cast("int").alias("value2"),
        )
        for i, a in enumerate(columns)
        for b in columns[i + 1:]
    ]
    return (
        df.select(F.explode(F.array(*items)).alias("p"))
        .select("p.*")
        .groupBy("var1", "var2", "value1", "value2")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def standardized_differences(df: DataFrame, columns: list[str], group_col: str, first, second) -> DataFrame:
    """Standardised mean difference of each column between two groups.

    smd = (mean_1 - mean_2) / sqrt((var_1 + var_2) / 2) with sample variances
    over non-null values; NULL when both variances are 0.  One aggregation.
    """
    structs = []
    for c in columns:
        x = F.col(c).cast("double")
        a = F.when(F.col(group_col) == first, x)
        b = F.when(F.col(group_col) == second, x)
        ma, mb, va, vb = F.avg(a), F.avg(b), F.var_samp(a), F.var_samp(b)
        pooled = F.sqrt((va + vb) / 2)
        structs.append(F.struct(
            F.lit(c).alias("variable"), ma.alias("mean_1"), mb.alias("mean_2"),
            F.when(pooled > 0, (ma - mb) / pooled).alias("smd"),
        ))
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))
