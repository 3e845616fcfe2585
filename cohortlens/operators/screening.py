"""Screen many binary features of people for a link with an outcome."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohortlens.operators.table_one import contingency_test
from cohortlens.session import materialize


def table_p_value(n_with: int, died_with: int, n_without: int, died_without: int) -> float | None:
    """p-value of a two-by-two table; None if everyone is in one row or one column of it."""
    table = [[died_with, n_with - died_with], [died_without, n_without - died_without]]
    if not all(map(sum, table)) or not all(map(sum, zip(*table))):
        return None
    return contingency_test(table)[3]


@F.pandas_udf(DoubleType())
def _p_values(n_with: pd.Series, died_with: pd.Series, n_without: pd.Series, died_without: pd.Series) -> pd.Series:
    counts = zip(n_with.tolist(), died_with.tolist(), n_without.tolist(), died_without.tolist())
    return pd.Series([table_p_value(*c) for c in counts], dtype="float64")


def screen_features(records: DataFrame, people: DataFrame, features: list[str], person: str = "alf_pe") -> DataFrame:
    """Test each feature that any of the people has, one row per distinct ``features``.

    ``people`` has one row for each person with a boolean ``died``; ``records``
    has a row for each time a person showed a feature, and repeats do not count.
    ``q_value`` is the p-value corrected for the number of features.  Features
    that everyone has get no p-value, and none has one if nobody or everybody died.
    """
    had = records.select(person, *features).na.drop("any").distinct()
    counts = had.join(people, person).groupBy(*features).agg(
        F.count(F.lit(1)).alias("n_with"), F.count_if("died").alias("died_with")
    )
    total = people.agg(F.count(F.lit(1)).alias("n"), F.count_if("died").alias("n_died")).first()
    counts = materialize(
        counts.withColumn("n_without", total.n - F.col("n_with"))
        .withColumn("died_without", total.n_died - F.col("died_with"))
    )
    # Rare features share few tables, so each table is tested once.  What follows has a row for each of them.
    tables = counts.groupBy("n_with", "died_with", "n_without", "died_without").agg(F.count(F.lit(1)).alias("n_tables"))
    tested = materialize(
        tables.repartition("n_with", "died_with")
        .withColumn("p_value", _p_values("n_with", "died_with", "n_without", "died_without"))
    )
    upto = Window.orderBy("p_value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = Window.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    corrected = (
        tested.filter("p_value IS NOT NULL")
        .withColumn("share", counts.count() * F.col("p_value") / F.sum("n_tables").over(upto))
        .select("n_with", "died_with", "p_value", F.min("share").over(onwards).alias("q_value"))
    )
    odds = F.col("died_with") * (F.col("n_without") - F.col("died_without"))
    divisor = F.col("died_without") * (F.col("n_with") - F.col("died_with"))
    ratio = F.when(divisor != 0, odds / divisor).when(odds != 0, F.lit(float("inf")))
    return counts.join(corrected, ["n_with", "died_with"], "left").select(
        *features, "n_with", "died_with", "n_without", "died_without", ratio.alias("odds_ratio"), "p_value", "q_value"
    )
