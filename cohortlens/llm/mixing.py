"""Mix sources to target weights by choosing documents whose lengths add up to each source's budget.

A source gives each of its documents as often as its budget allows in full.
What is left of the budget is filled with further documents: the same share of
every length, and then a bounded knapsack over the lengths that remain, so
that the words add up to the budget.  Which documents of a length are
taken is a seeded draw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import named, text_or_empty, unused, word_count
from cohortlens.session import materialize

#: Rows of one length that are ranked together, on average at most.
ROWS_PER_SLICE = 1 << 18


def target_sizes(sizes: dict[str | None, int], weights: tuple[float, ...], most_repeats: float) -> dict[str | None, float]:
    """Targets that share the total size by weight.

    Weights go round the sources in code point order, null last.  No target is above
    ``most_repeats`` times its source's size; the excess goes to the other
    sources by their weights.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = float(sum(sizes.values())), list(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > most_repeats * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in free}
        targets |= {s: float(most_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free = [s for s in free if s not in targets]
    return targets


def fill_exactly(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length to take so that they add up to the budget, or to the most below it.

    Bounded knapsack over all sums up to the budget; ends as soon as the budget is met.
    """
    taken = np.zeros(len(lengths), np.int64)
    reached, made_by = np.zeros(budget + 1, bool), np.full(budget + 1, -1)
    reached[0] = True
    packs: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        left, pack = min(int(counts[i]), budget // length), 1
        while left and not reached[budget]:
            pack = min(pack, left)
            step = pack * length
            new = step + np.flatnonzero(reached[:-step] & ~reached[step:])
            reached[new], made_by[new] = True, len(packs)
            packs.append((i, pack))
            left, pack = left - pack, pack * 2
        if reached[budget]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, pack = packs[made_by[at]]
        taken[i] += pack
        at -= pack * int(lengths[i])
    return taken


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length fill the budget, evenly over the lengths, which must ascend."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    shares = [divmod(int(n) * budget, total) for n in counts]
    taken = np.array([q for q, _ in shares], np.int64)
    left = budget - int((taken * lengths).sum())
    # One more of the lengths that rounding cost most, until the rest is small enough for the knapsack.
    # Of equal losses the longest go first, as short documents fill the rest best.
    most_lost = np.array(sorted(range(len(lengths)), key=lambda i: (-shares[i][1], -lengths[i])), np.int64)
    more = most_lost[np.cumsum(lengths[most_lost]) <= left - int(lengths.max())]
    taken[more] += 1
    # The shortest documents go back, to give the knapsack a choice.
    taken[np.cumsum(taken * lengths) <= 4 * lengths.max()] = 0
    left = budget - int((taken * lengths).sum())
    return taken + fill_exactly(lengths, counts - taken, left)


def mix_sources(
    df: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: ``copies``, from 0 to ``most_repeats``.

    Also returns the key, the source, the document's ``size`` in words, its
    ``source_size`` and the source's ``target``.  The words taken from a source
    add up to its target, or come as near as its lengths allow.  Null and empty
    texts have size 0 and fit any mix.  Documents without a source form one of
    their own.  Repeated rows count one by one.  Other columns are left out.
    """
    n_slices = 1 + df.count() // ROWS_PER_SLICE
    draw = F.xxhash64(F.lit(seed), named(key))
    sized = materialize(df.select(
        named(key).alias("key"), named(source).alias("source"), word_count(text_or_empty(text)).alias("size"),
        draw.alias("draw"), F.pmod(draw, F.lit(n_slices)).alias("slice"),
    ))
    slices = materialize(sized.groupBy("source", "size", "slice").agg(F.count("*").alias("n")))
    sizes = dict(map(tuple, slices.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()))
    targets = target_sizes(sizes, weights, most_repeats)

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        name = lengths["source"].iloc[0]
        name = None if pd.isna(name) else name
        repeats, more = divmod(round(targets[name]), max(sizes[name], 1))
        counts = lengths["n"].to_numpy(np.int64)
        has_words = (lengths["size"] > 0).to_numpy()
        quota = np.zeros(len(counts), np.int64)
        if has_words.any():
            quota[has_words] = choose_counts(lengths["size"].to_numpy(np.int64)[has_words], counts[has_words], more)
        return lengths[["source", "size"]].assign(repeats=repeats, quota=quota, source_size=sizes[name], target=targets[name])

    source_type = slices.schema["source"].dataType.simpleString()
    quotas = slices.groupBy("source", "size").agg(F.sum("n").alias("n")).groupBy("source").applyInPandas(
        choose, f"source {source_type}, size long, repeats long, quota long, source_size long, target double"
    )
    before = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    plan = offsets.alias("o").join(
        quotas.alias("q"), F.expr("o.source <=> q.source AND o.size = q.size")
    ).select("o.source", "o.size", "o.slice", "offset", "repeats", "quota", "source_size", "target")

    in_slice = Window.partitionBy("source", "size", "slice").orderBy("draw", "key")
    ranked = sized.withColumn("rank", F.row_number().over(in_slice))
    return ranked.alias("r").join(
        plan.alias("p"), F.expr("r.source <=> p.source AND r.size = p.size AND r.slice = p.slice")
    ).select(
        F.col("key").alias(key), F.col("r.source").alias(source), "r.size", "source_size", "target",
        (F.col("repeats") + (F.col("offset") + F.col("rank") <= F.col("quota")).cast("long")).alias("copies"),
    )


def take_mix(df: DataFrame, key: str = "doc_id", **how: object) -> DataFrame:
    """The mixed corpus: every row of ``df`` as often as ``mix_sources`` says.  Rows that repeat a key share its copies."""
    copies = mix_sources(df, key=key, **how).filter("copies > 0")
    taken, repeats = unused(df, "taken_key"), unused(df, "repeats")
    copies = copies.groupBy(named(key).alias(taken)).agg(F.max("copies").cast("int").alias(repeats))
    return (
        df.join(copies, named(key).eqNullSafe(F.col(taken)))
        .withColumn(repeats, F.explode(F.sequence(F.lit(1), repeats))).drop(taken, repeats)
    )
