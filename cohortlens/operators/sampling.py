"""Seeded exact-size sampling and exact-fraction train/test splits.

Rows are ordered by a seeded 64-bit hash of a row identity: the row's values
and, for equal rows, the number of the copy.  The draw therefore depends on
the rows and the seed alone, not on how the input is partitioned or in which
order it arrives, and copies are drawn independently.

Choosing the first ``k`` rows of that order never sorts the whole frame into
one task: the ``k``-th hash value is found by narrowing a histogram of the
hash's leading bits, 16 bits per round.  Each round is one distributed
aggregation whose result has at most 65,536 rows; four rounds pin the exact
value, and a final filter keeps the rows at or below it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize

_BITS = 16


def with_row_identity(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add ``_id``, a hash of the row's values and its copy number.

    Equal rows are counted and written out again as numbered copies; rows that
    are equal are interchangeable, so the result does not depend on their order.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    numbered = copies.select(*columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    # hashing skips nulls, so each value is hashed with whether it is null
    values = [x for c in columns for x in (c, c.isNull())]
    return materialize(numbered.withColumn("_id", F.xxhash64("_copy", *values)).drop("_copy"))


def with_hash_key(df: DataFrame, seed: int) -> DataFrame:
    """Checkpoint ``df`` and add an ``_id`` taken from the row itself and its seeded hash ``_key``."""
    return with_row_identity(df).withColumn("_key", F.xxhash64(F.lit(seed), F.col("_id")))


def kth_key(keyed: DataFrame, k: int) -> tuple[int, int] | None:
    """(key, id) of the k-th row (1-based) in (_key, _id) order, or None if k < 1.

    Each round groups the rows still in play by the next 16 bits of the key,
    takes the cumulative counts of the (at most 65,536) buckets on the driver
    and keeps only the bucket holding the k-th row.
    """
    if k < 1:
        return None
    cond = F.lit(True)
    need = k
    for shift in (48, 32, 16, 0):
        bucket = F.shiftright(F.col("_key"), shift)
        if shift < 48:
            bucket = bucket.bitwiseAND(F.lit((1 << _BITS) - 1))
        rows = (
            keyed.filter(cond)
            .groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("b")
            .collect()
        )
        seen = 0
        chosen = None
        for r in rows:
            if seen + r.n >= need:
                chosen = r.b
                break
            seen += r.n
        if chosen is None:
            return None
        need -= seen
        if shift == 48:
            cond = cond & (F.shiftright(F.col("_key"), 48) == F.lit(chosen))
        else:
            cond = cond & (
                F.shiftright(F.col("_key"), shift).bitwiseAND(F.lit((1 << _BITS) - 1))
                == F.lit(chosen)
            )
    # rows sharing the exact key (a 64-bit hash collision) are ordered by _id
    ties = keyed.filter(cond).select("_key", "_id").orderBy("_id").limit(need).collect()
    last = ties[-1]
    return last["_key"], last["_id"]


def first_k_flag(keyed: DataFrame, k: int, name: str) -> DataFrame:
    """Add boolean ``name``: True for the first ``k`` rows in (_key, _id) order."""
    cut = kth_key(keyed, k)
    if cut is None:
        flag = F.lit(k >= 1)
    else:
        key, rid = cut
        flag = (F.col("_key") < F.lit(key)) | (
            (F.col("_key") == F.lit(key)) & (F.col("_id") <= F.lit(rid))
        )
    return keyed.withColumn(name, flag)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, each row equally likely."""
    keyed = with_hash_key(df, seed)
    return first_k_flag(keyed, n, "_in").filter("_in").drop("_in", "_id", "_key")


def split_train(df: DataFrame, fraction: float, seed: int, folds: int | None = None) -> DataFrame:
    """Add boolean ``train``: exactly ``ceil(fraction * n)`` of the ``n`` rows are train.

    With ``folds``, also add ``fold`` (0 .. folds-1) for cross-validation,
    from a second seeded hash of the same row identity.
    """
    keyed = with_hash_key(df, seed)
    n = keyed.count()
    k = math.ceil(round(fraction * n, 9))
    out = first_k_flag(keyed, k, "train")
    if folds:
        fold_hash = F.xxhash64(F.lit(seed), F.lit("fold"), F.col("_id"))
        out = out.withColumn("fold", F.pmod(fold_hash, F.lit(folds)).cast("int"))
    return out.drop("_id", "_key")


def _by_group(group_col: str, values: dict, default=None):
    """A CASE expression giving ``values[g]`` for the row's group ``g``."""
    expr = None
    for g, v in values.items():
        cond = F.col(group_col) == F.lit(g)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def split_train_by_group(
    df: DataFrame,
    group_col: str,
    fraction: float,
    seeds: dict,
    folds: int | None = None,
) -> DataFrame:
    """Per group: exactly ``ceil(fraction * n)`` of its ``n`` rows get ``train`` true.

    Each group is drawn with its own seed; only groups in ``seeds`` are kept.
    All groups share the passes: one checkpoint, one count per group, and
    four histogram rounds that narrow every group's cut at once (each round
    aggregates to at most 65,536 buckets per group).  With ``folds``, a
    ``fold`` column (0 .. folds-1) is added from a second seeded hash.
    """
    base = with_row_identity(df.filter(F.col(group_col).isin(list(seeds))))
    seed = _by_group(group_col, seeds)
    keyed = base.withColumn("_key", F.xxhash64(seed, F.col("_id")))
    sizes = {r[0]: r[1] for r in keyed.groupBy(group_col).count().collect()}
    need = {g: math.ceil(round(fraction * n, 9)) for g, n in sizes.items()}
    # groups whose cut is still being narrowed: {group: (condition so far, rank still needed)}
    open_groups = {g: (F.lit(True), k) for g, k in need.items() if 1 <= k < sizes[g]}
    mask = (1 << _BITS) - 1
    for shift in (48, 32, 16, 0):
        if not open_groups:
            break
        bucket = F.shiftright(F.col("_key"), shift)
        if shift < 48:
            bucket = bucket.bitwiseAND(F.lit(mask))
        in_play = None
        for g, (cond, _) in open_groups.items():
            c = (F.col(group_col) == F.lit(g)) & cond
            in_play = c if in_play is None else in_play | c
        counts: dict = {}
        for r in (
            keyed.filter(in_play).groupBy(F.col(group_col).alias("g"), bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("n")).collect()
        ):
            counts.setdefault(r.g, []).append((r.b, r.n))
        for g, (cond, k) in list(open_groups.items()):
            seen = 0
            for b, n in sorted(counts.get(g, [])):
                if seen + n >= k:
                    open_groups[g] = (cond & (bucket == F.lit(b)), k - seen)
                    break
                seen += n
    cuts = {}
    if open_groups:
        in_play = None
        for g, (cond, _) in open_groups.items():
            c = (F.col(group_col) == F.lit(g)) & cond
            in_play = c if in_play is None else in_play | c
        # rows sharing a whole 64-bit key (a hash collision) are ordered by _id
        ties: dict = {}
        for r in keyed.filter(in_play).select(F.col(group_col).alias("g"), "_key", "_id").collect():
            ties.setdefault(r.g, []).append((r._id, r._key))
        for g, (_, k) in open_groups.items():
            rid, key = sorted(ties[g])[k - 1]
            cuts[g] = (key, rid)
    train = None
    for g, k in need.items():
        if g in cuts:
            key, rid = cuts[g]
            flag = (F.col("_key") < F.lit(key)) | ((F.col("_key") == F.lit(key)) & (F.col("_id") <= F.lit(rid)))
        else:
            flag = F.lit(k >= sizes[g])
        cond = F.col(group_col) == F.lit(g)
        train = F.when(cond, flag) if train is None else train.when(cond, flag)
    out = keyed.withColumn("train", train if train is not None else F.lit(False))
    if folds:
        fold_hash = F.xxhash64(seed, F.lit("fold"), F.col("_id"))
        out = out.withColumn("fold", F.pmod(fold_hash, F.lit(folds)).cast("int"))
    return out.drop("_id", "_key")
