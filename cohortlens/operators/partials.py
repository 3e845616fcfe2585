"""Per-partition partial sums for iterative estimators.

Newton iterations re-evaluate the same sums with new coefficients.  Written
as Spark expressions the coefficients would be literals, and every iteration
would generate and compile new code; instead each partition evaluates the
sums with numpy over Arrow batches and returns one vector, and the vectors
(one per partition) are added on the Spark driver -- the tree-aggregate
pattern.  The plan is identical across iterations, and only one small vector
per partition leaves the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def sum_over_partitions(df: DataFrame, fn: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """Sum ``fn(batch)`` (a length-``size`` vector) over every Arrow batch of ``df``."""

    def run(batches):
        acc = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                acc += fn(pdf)
        yield pd.DataFrame({"v": [acc.tolist()]})

    rows = df.mapInPandas(run, "v array<double>").collect()
    total = np.zeros(size)
    for r in rows:
        total += np.asarray(r.v, dtype=float)
    return total


# distance, in spans of a term, at which its rows no longer count
FAR = 40.0


def drifting_terms(step: np.ndarray, cov: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Direction (-1, 1, or 0 for none) in which each coefficient runs to infinity.

    Where the likelihood only keeps rising, as for a flag without events, the
    information about the coefficient dies out like exp(b) and every Newton step
    moves it on by about one.  A finite estimate settles instead.
    """
    move = step * spans
    runs = (np.sqrt(np.abs(np.diag(cov))) * spans > 50) & (np.abs(move) > 0.5) & (np.abs(move) < 2)
    return np.where(runs, np.sign(move), 0.0)
