"""ROC curves and AUC from scores, via per-score counts and running windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def score_counts(df: DataFrame, score_col: str, label_col: str, group_col: str) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return df.groupBy(group_col, F.col(score_col).alias("score")).agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("double").alias("neg"),
    )


def roc_curve(df: DataFrame, score_col: str, label_col: str, group_col: str) -> DataFrame:
    """(curve, group, score, tpr, fpr): shares of positives / negatives with score >= each value.

    One row per distinct score, a start row (score NULL, 0, 0) per group, and
    'chance' rows (0, 0) and (1, 1).  tpr (fpr) is NULL in a group without
    positives (negatives).
    """
    c = score_counts(df, score_col, label_col, group_col)
    w_all = Window.partitionBy(group_col)
    w_run = Window.partitionBy(group_col).orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # a group without positives (or negatives) has no defined rate: NULL
    pos_all, neg_all = F.sum("pos").over(w_all), F.sum("neg").over(w_all)
    pts = c.select(
        F.lit("roc").alias("curve"), group_col, "score",
        F.when(pos_all > 0, F.sum("pos").over(w_run) / pos_all).alias("tpr"),
        F.when(neg_all > 0, F.sum("neg").over(w_run) / neg_all).alias("fpr"),
    )
    starts = c.select(group_col).distinct().select(
        F.lit("roc").alias("curve"), group_col, F.lit(None).cast("double").alias("score"),
        F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"),
    )
    chance = df.sparkSession.range(2).select(
        F.lit("chance").alias("curve"), F.lit(None).cast(df.schema[group_col].dataType).alias(group_col),
        F.lit(None).cast("double").alias("score"),
        F.col("id").cast("double").alias("tpr"), F.col("id").cast("double").alias("fpr"),
    )
    return pts.unionByName(starts).unionByName(chance)


def auc(df: DataFrame, score_col: str, label_col: str, group_col: str) -> DataFrame:
    """P(score of a positive > score of a negative) + 0.5 P(equal), per group; NULL with one class."""
    c = score_counts(df, score_col, label_col, group_col)
    w = Window.partitionBy(group_col).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = c.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0.0)))
    agg = below.groupBy(group_col).agg(
        F.sum(F.col("pos") * F.col("neg_below") + 0.5 * F.col("pos") * F.col("neg")).alias("num"),
        F.sum("pos").alias("p"), F.sum("neg").alias("q"),
    )
    a = F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("num") / (F.col("p") * F.col("q")))
    return agg.select(
        group_col, a.alias("auc"),
        F.concat(F.lit("AUC = "), F.bround(a, 3).cast("string")).alias("label"),
    )
