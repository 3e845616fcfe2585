"""One-to-one matching of people at a date with people whose time span holds it.

People of one stratum who share their date, or their span, are interchangeable.
So the plan of who is matched with whom is made on counts: one row for each
stratum and date or span, however many people there are.  The people are
numbered in one global order, and the plan pairs ranges of these numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ordering import number_rows
from cohortlens.session import materialize

#: Pairs that one row of the plan covers at most.
RANGE_PAIRS = 1 << 16


def pair_ranges(case_days: Iterable[tuple], control_spans: Iterable[tuple]) -> Iterator[tuple[int, int, int]]:
    """Ranges (first case, first control, pairs) that match as many people of a stratum as can be.

    ``case_days`` has (day, first number, people) and ``control_spans`` has
    (first day, last day, first number, people).  Days are swept in order, and
    each takes the open controls whose span ends first.
    """
    spans = sorted(control_spans, reverse=True)
    waiting: list[list] = []
    for day, case, cases in sorted(case_days):
        while spans and spans[-1][0] <= day:
            start, end, control, controls = spans.pop()
            heapq.heappush(waiting, [end, start, control, controls])
        while cases and waiting:
            first = waiting[0]
            if first[0] < day or not first[3]:
                heapq.heappop(waiting)
                continue
            pairs = min(cases, first[3], RANGE_PAIRS)
            yield case, first[2], pairs
            case, cases = case + pairs, cases - pairs
            first[2], first[3] = first[2] + pairs, first[3] - pairs


def match_controls(cases: DataFrame, controls: DataFrame, key: str, strata: list[str], seed: int = 0) -> DataFrame:
    """Pairs of a case and a control: (case_key, control_key, strata..., day).

    ``cases`` has ``key``, the strata and ``day``; ``controls`` has ``key``, the
    strata, ``first_day`` and ``last_day`` (null: no end).  A control fits a case
    of the same strata whose day lies in its span, both ends included.  Nobody is
    in two pairs, and as many cases as possible are paired.  Which of several
    people with the same strata and span is taken depends on ``seed`` and their
    keys alone.  People with a null key, stratum, day or first day fit nobody.

    One task plans a stratum, from at most one row for each pair of days in the
    period of the cases.
    """
    day, first, last = F.col("day"), F.col("first_day"), F.coalesce("last_day", F.lit("9999-12-31").cast("date"))
    people = materialize(
        cases.select(F.lit(0).alias("side"), key, *strata, day.alias("first"), day.alias("last"))
        .unionByName(controls.select(F.lit(1).alias("side"), key, *strata, first.alias("first"), last.alias("last")))
        .na.drop()
    )
    # Spans are cut to the period of the cases, where more of them are alike.
    begin, end = people.filter("side = 0").agg(F.min("first"), F.max("last")).first()
    people = people.withColumns({
        "first": F.greatest("first", F.lit(begin).cast("date")), "last": F.least("last", F.lit(end).cast("date")),
    }).filter("first <= last")
    kinds = ["side", *strata, "first", "last"]
    people = number_rows(people, *kinds, F.xxhash64(F.lit(seed), key), key, name="number")
    counts = people.groupBy(*kinds).agg(F.min("number").alias("number"), F.count(F.lit(1)).alias("people"))

    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        is_case = pdf["side"] == 0
        days = pdf.loc[is_case, ["first", "number", "people"]].itertuples(index=False, name=None)
        spans = pdf.loc[~is_case, ["first", "last", "number", "people"]].itertuples(index=False, name=None)
        return pd.DataFrame(pair_ranges(days, spans), columns=["case", "control", "pairs"])

    ranges = counts.groupBy(*strata).applyInPandas(plan, "case long, control long, pairs long")
    pairs = ranges.select("case", "control", F.explode(F.sequence(F.lit(0), F.col("pairs") - 1)).alias("step")).select(
        (F.col("case") + F.col("step")).alias("case"), (F.col("control") + F.col("step")).alias("control")
    )
    of_case = people.select(F.col("number").alias("case"), F.col(key).alias(f"case_{key}"), *strata, F.col("first").alias("day"))
    of_control = people.select(F.col("number").alias("control"), F.col(key).alias(f"control_{key}"))
    return pairs.join(of_case, "case").join(of_control, "control").select(f"case_{key}", f"control_{key}", *strata, "day")
