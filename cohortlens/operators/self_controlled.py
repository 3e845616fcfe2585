"""Compare how often something happens to the same people in two periods."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize

Z975 = 1.959964
MAX_STEPS = 200


def rate_ratios(counts: DataFrame, group: str) -> dict[object, tuple]:
    """For each group: events before, events after, and their rate ratio with 95% limits.

    ``counts`` has columns ``group``, ``days_before``, ``days_after`` (both above
    zero), ``before`` and ``after``, the events of people observed for so many
    days.  Given a person's events, each falls into the later period with
    probability r * days_after / (days_before + r * days_after); r is the ratio
    under which as many do as did.  Each person is compared with themselves only, so
    that what differs between people but stays the same over time cancels out.
    All groups are solved together, one pass for each step.
    """
    events = materialize(
        counts.groupBy(group, F.log(F.col("days_after") / F.col("days_before")).alias("offset"))
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .filter("before + after > 0")
    )
    totals = events.groupBy(group).agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"),
        F.min("offset").alias("least"), F.max("offset").alias("most"),
    ).collect()
    out, after, bounds, at = {}, {}, {}, {}
    for name, n_before, n_after, least, most in totals:
        if n_before and n_after:
            middle = math.log(n_after / n_before)
            after[name], bounds[name] = n_after, (middle - most, middle - least)
            at[name] = middle - (least + most) / 2
        out[name] = (n_before, n_after, math.inf if n_after else 0.0, None, None)
    found = {}
    for _ in range(MAX_STEPS):
        if not at:
            break
        log_ratio = F.element_at(F.create_map(*[F.lit(v) for item in at.items() for v in item]), F.col(group))
        p = 1 / (1 + F.exp(-(log_ratio + F.col("offset"))))
        n = F.col("before") + F.col("after")
        sums = events.filter(F.col(group).isin(*at)).groupBy(group).agg(F.sum(n * p), F.sum(n * p * (1 - p)))
        for name, expected, information in sums.collect():
            low, high = bounds[name]
            here, miss = at[name], after[name] - expected
            bounds[name] = low, high = (here, high) if miss > 0 else (low, here)
            step = miss / information
            if abs(step) < 1e-9:
                found[name] = here + step, 1 / math.sqrt(information)
                del at[name]
            else:
                # The solution lies between the bounds; a step beyond them is replaced by their middle.
                at[name] = here + step if low < here + step < high else (low + high) / 2
    if at:
        raise RuntimeError(f"no rate ratio found in {MAX_STEPS} steps for {', '.join(map(str, at))}")
    for name, (b, error) in found.items():
        out[name] = (*out[name][:2], math.exp(b), math.exp(b - Z975 * error), math.exp(b + Z975 * error))
    return out
