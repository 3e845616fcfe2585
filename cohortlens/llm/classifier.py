"""A quality classifier made of rules over text statistics.

Small decision trees are grown on labelled documents.  Every path from a root
down to a node is a rule: a few conditions on statistics that hold together.
A logistic regression with a lasso penalty keeps the rules that matter and
weighs them.  The result is one SQL expression, so scoring is a plain
projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import named, text_or_empty, using, words_of
from cohortlens.session import materialize

#: Characters that are counted, by the name of their share.
CHARACTERS = {"symbols": r"[#*$%&<>~^@{}\\]", "marks": "[!?]", "capitals": "[A-Z]", "digits": "[0-9]", "bars": r"\|"}
#: Statistics of a text.  Most are shares, so that they mean the same for short and long texts.
STATISTICS = ("words", "word_length", "distinct_triples", "stutters", "distinct_lines", *CHARACTERS)

#: Conditions that hold together: a statistic, whether it is at most or above a value, and the value.
Rule = tuple[tuple[str, str, float], ...]


def text_statistics(text: Column) -> Column:
    """The statistics of a text as a struct."""

    def of_words(w: Column) -> Column:
        n, chars = F.size(w), F.greatest(F.length(F.array_join(w, "")), F.lit(1))
        triples = F.transform(
            F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(3)])
        )
        stutters = F.filter(w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False)))
        return F.struct(
            F.log1p(n.cast("double")).alias("words"),
            (chars / n).alias("word_length"),
            (F.size(F.array_distinct(triples)) / F.greatest(n - 2, F.lit(1))).alias("distinct_triples"),
            (F.size(stutters) / n).alias("stutters"),
            using(F.split(text, "\n"), lambda x: F.size(F.array_distinct(x)) / F.size(x)).alias("distinct_lines"),
            *[(F.regexp_count(text, F.lit(which)) / chars).alias(name) for name, which in CHARACTERS.items()],
        )

    return using(words_of(text), of_words)


def tree_rules(tree: str) -> set[Rule]:
    """The rules of a tree's printed form: one for every node but the root."""
    path: list[tuple[int, tuple[str, str, float]]] = []
    rules = set()
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line):
            depth = len(found[1])
            while path and path[-1][0] >= depth:
                path.pop()
            path.append((depth, (STATISTICS[int(found[2])], found[3], float(found[4]))))
            rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def holds(rule: Rule, statistics: Column) -> Column:
    """Whether a rule holds, as a column expression."""
    conditions = [statistics[name] <= value if sign == "<=" else statistics[name] > value for name, sign, value in rule]
    return reduce(and_, conditions)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over the statistics of a text."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """Probability of good quality, from 0 to 1."""

        def of_statistics(statistics: Column) -> Column:
            votes = [F.when(holds(rule, statistics), weight).otherwise(0.0) for rule, weight in self.weights.items()]
            return 1 / (1 + F.exp(-reduce(add, votes, F.lit(self.intercept))))

        return using(text_statistics(text), of_statistics)


def lasso_logistic(held: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 2000) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with a lasso penalty, by accelerated proximal gradient steps."""
    x = np.column_stack([np.ones(len(held)), held]).astype(float)
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        moved = ahead - rate * (x.T @ (1 / (1 + np.exp(-x @ ahead)) - labels)) / len(x)
        # The intercept is free; the other weights shrink towards zero.
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        change = moved - weights
        ahead, weights = moved + step / (step + 3) * change, moved
        if np.abs(change).max() < 1e-6:
            break
    return float(weights[0]), weights[1:]


def fit_rules(
    df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
    n_trees: int = 20, depth: int = 3, penalty: float = 0.001, max_labels: int = 20_000, seed: int = 0,
) -> RuleEnsemble:
    """Learn a rule ensemble from the documents whose keys have a 0/1 label.

    At most ``max_labels`` labels are used, drawn by a hash of their key.  Null
    labels are left out.  With labels of one kind only the ensemble has no rules
    and scores every text with that label; without any it scores 1.
    """
    drawn = (
        labels.filter(named(label).isin(0, 1)).select(named(key).alias("_key"), named(label).cast("double").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "_key"), "label").limit(max_labels)
    )
    sample = materialize(
        df.select(named(key).alias("_key"), text_or_empty(text).alias("text")).join(F.broadcast(drawn), "_key")
        .select("_key", "label", text_statistics(F.col("text")).alias("statistics"))
        .select("_key", "label", "statistics.*")
    )
    n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return RuleEnsemble(-20.0 if n and not ones else 20.0, {})
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed, subsamplingRate=0.7).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    # The number of labels bounds what comes to the driver.
    votes = [holds(rule, F.col("statistics")).cast("byte").alias(f"rule{i}") for i, rule in enumerate(rules)]
    held = sample.select("label", F.struct(*STATISTICS).alias("statistics")).select("label", *votes).toPandas()
    intercept, weights = lasso_logistic(held.iloc[:, 1:].to_numpy(), held["label"].to_numpy(), penalty)
    return RuleEnsemble(intercept, {rule: float(w) for rule, w in zip(rules, weights) if w})


def score_quality(
    df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", **how: int
) -> DataFrame:
    """Every row of ``df`` with a ``score`` from 0 to 1; higher means that label 1 is likelier.

    Rules are learned from the documents that ``labels`` has, with the settings of
    ``fit_rules``.  Only the text counts.  Null and empty texts are scored by the
    same rules.  An input column called score is replaced.
    """
    return df.withColumn("score", fit_rules(df, labels, text, key, label, **how).score(text_or_empty(text)))


def keep_good(df: DataFrame, labels: DataFrame, text: str = "text", least_score: float = 0.5, **how: object) -> DataFrame:
    """The rows of ``df`` that score at least ``least_score``; takes the settings of ``score_quality``."""
    return df.filter(fit_rules(df, labels, text, **how).score(text_or_empty(text)) >= least_score)
