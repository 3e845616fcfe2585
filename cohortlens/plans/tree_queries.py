"""Tree queries: seeded split, growth, pruning, test confusion, ROC and AUC per cohort.

The train/test assignment is written out and read back before any tree is
grown, so every tree and score of a run uses the same persisted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import roc as rocops
from cohortlens.operators import tree as tr
from cohortlens.operators.sampling import split_train_by_group
from cohortlens.plans.study import ALL_FLAGS, CohortStudy
from cohortlens.session import new_run_dir, small_frame

TREE_FEATURES = ["gender", "age_at_diag", *ALL_FLAGS]
ROC_FEATURES = [f for f in TREE_FEATURES if f != "anxiety"]
SPLIT_COLUMNS = ["cohort", "outcome_var", *TREE_FEATURES]
# seeds of each cohort's split, growth complexity and each cohort's pruning complexity
SPLIT_SEEDS = {1: 1792, 2: 2333}
GROW_CP = 0.0001
PRUNE_CP = {1: 0.00084, 2: 0.001}
TRAIN_FRACTION = 0.9
# folds of the cross-validated error in the complexity table
XVAL_FOLDS = 10


class TreeRun:
    """One run of the tree analysis with its persisted train/test assignment."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None, seeds: dict[int, int] = SPLIT_SEEDS
    ):
        self.spark = spark
        self.out_dir = out_dir or new_run_dir(spark, "tree-run")
        frame = CohortStudy.from_dir(spark, data_dir).survival_frame().select(*SPLIT_COLUMNS)
        split = split_train_by_group(frame, "cohort", TRAIN_FRACTION, seeds, folds=XVAL_FOLDS)
        path = f"{self.out_dir.rstrip('/')}/train_test_split"
        split.write.mode("overwrite").parquet(path)
        self.split = spark.read.parquet(path)

    def grown(self, features: list[str]):
        train = self.split.filter("train")
        return tr.grow(train, "outcome_var", features, "cohort", cp=GROW_CP)

    def pruned(self, features: list[str]):
        return {c: tr.prune(t, PRUNE_CP[c]) for c, t in self.grown(features).items()}

    def scored_test(self, trees) -> DataFrame:
        parts = [
            self.split.filter((F.col("cohort") == c) & ~F.col("train")).withColumn("score", tr.leaf_score(t))
            for c, t in sorted(trees.items())
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def train_test_split(spark: SparkSession, data_dir: str, seeds: dict[int, int] = SPLIT_SEEDS) -> DataFrame:
    """90/10 split of each cohort's tree frame (written, then read back); ``seeds`` has one seed per cohort."""
    return TreeRun(spark, data_dir, seeds=seeds).split.drop("fold")


def _nodes(spark, trees, round_digits=None) -> DataFrame:
    rows = [r for c, t in sorted(trees.items()) for r in tr.node_rows(c, t, round_digits)]
    return small_frame(spark, rows, tr.NODE_SCHEMA)


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree per cohort on twelve covariates, complexity 0.0001: one row per node."""
    return _nodes(spark, TreeRun(spark, data_dir).grown(TREE_FEATURES))


def tree_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's tree pruned at its complexity, node means rounded to 3 decimals."""
    return _nodes(spark, TreeRun(spark, data_dir).pruned(TREE_FEATURES), round_digits=3)


def tree_cp_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complexity table of each grown tree with 10-fold cross-validated error.

    One row per optimal subtree, root first: the cp from which it is optimal,
    its splits, its error relative to the root and the cross-validated error
    and standard error, in the same units.
    """
    run = TreeRun(spark, data_dir)
    table = tr.cross_validated_cp(
        run.split.filter("train"), "outcome_var", TREE_FEATURES, "cohort", "fold", XVAL_FOLDS, cp=GROW_CP
    )
    rows = [
        (c, r.cp, r.nsplit, r.rel_error, r.xerror, r.xstd)
        for c, cp_rows in sorted(table.items()) for r in cp_rows
    ]
    return small_frame(spark, rows, tr.CP_SCHEMA)


def tree_test_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted (rounded leaf mean >= 0.5) on each cohort's test rows."""
    run = TreeRun(spark, data_dir)
    scored = run.scored_test(run.pruned(TREE_FEATURES))
    return scored.groupBy(
        "cohort", F.col("outcome_var").alias("actual"), (F.col("score") >= 0.5).cast("int").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))


def _roc_scores(spark, data_dir) -> DataFrame:
    run = TreeRun(spark, data_dir)
    return run.scored_test(run.pruned(ROC_FEATURES))


def roc_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per cohort from test scores of the eleven-covariate pruned tree, with the chance line."""
    return rocops.roc_curve(_roc_scores(spark, data_dir), "score", "outcome_var", "cohort")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each cohort's ROC curve with a rounded label."""
    return rocops.auc(_roc_scores(spark, data_dir), "score", "outcome_var", "cohort")
