"""Short codes for embedding vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found without comparing a part with all entries.  For each
dimension the entries are sorted, and a prefix mask says in 64 bits which
entries come before a place.  The distance to any one entry is a radius within
which the nearest must lie; it selects a range in every dimension.  The
intersection of the ranges' masks holds every entry that can be the nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import carried, named, unused
from cohortlens.session import fits_broadcast, materialize

#: Entries of a codebook; their set is one 64-bit mask.
ENTRIES = 64
#: Components are stored as whole multiples of 1 / SCALE.
SCALE = 256
#: Largest whole component; larger ones count as this.  Squared distances then fit 64 bits.
LARGEST = 1 << 26


class PartCodebook:
    """The entries of one part position, with their sorted coordinates and prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        bits = np.left_shift(np.uint64(1), order.T.astype(np.uint64))
        self.masks = np.concatenate([np.zeros((len(bits), 1), np.uint64), np.bitwise_or.accumulate(bits, axis=1)], axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and its squared distance for each row; the lower number of equals."""
        # Any entry gives a radius; one that is close in the first dimension gives a short one.
        place = np.clip(np.searchsorted(self.sorted[0], parts[:, 0]), 0, len(self.entries) - 1)
        first = np.argmax(self.entries[:, 0] == self.sorted[0][place][:, None], axis=1)
        best, least = first, ((parts - self.entries[first]) ** 2).sum(axis=1)
        radius = np.floor(np.sqrt(least.astype(float))).astype(np.int64) + 1
        masks = np.full(len(parts), np.uint64(2 ** 64 - 1))
        for values, prefix, x in zip(self.sorted, self.masks, parts.T):
            low, high = np.searchsorted(values, x - radius), np.searchsorted(values, x + radius, side="right")
            masks &= prefix[high] & ~prefix[low]
        rows = np.arange(len(parts))
        while len(rows):
            lowest = masks[rows] & (~masks[rows] + np.uint64(1))
            entry = np.frexp(lowest.astype(float))[1] - 1
            distance = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (distance < least[rows]) | ((distance == least[rows]) & (entry < best[rows]))
            best[rows[nearer]], least[rows[nearer]] = entry[nearer], distance[nearer]
            masks[rows] ^= lowest
            rows = rows[masks[rows] != 0]
        return best, least


@dataclass
class VectorCodebooks:
    """Codebooks of all part positions, as one array of (part, entry, component)."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For whole-number vectors: nearest entry and squared distance, one column for each part."""
        parts = np.split(vectors, len(self.entries), axis=1)
        found = [PartCodebook(e).nearest(p) for e, p in zip(self.entries, parts)]
        return np.column_stack([f[0] for f in found]), np.column_stack([f[1] for f in found])


def whole_components(vector: Column) -> Column:
    """The vector in multiples of 1 / SCALE, rounded down; null if it has null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    return F.when(finite, F.transform(vector, whole))


def _vectors(batch: pd.DataFrame) -> np.ndarray:
    return np.array(batch["vector"].tolist(), np.int64)


def _updated(whole: DataFrame, books: VectorCodebooks) -> VectorCodebooks:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; entries without any stay."""
    n_parts, n_entries, width = books.entries.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros((n_parts, n_entries, width), np.int64), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            vectors = _vectors(batch)
            codes, _ = books.encode(vectors)
            for i, part in enumerate(np.split(vectors, n_parts, axis=1)):
                np.add.at(total[i], codes[:, i], part)
                count[i] += np.bincount(codes[:, i], minlength=n_entries)
        i, j = np.nonzero(count)
        if len(i):
            yield pd.DataFrame({"part": i, "entry": j, "n": count[i, j], "total": total[i, j].tolist()})

    partial = whole.select("vector").mapInPandas(sums, "part int, entry int, n long, total array<long>")
    added = partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(k))) for k in range(width)]).alias("total")
    )
    entries = books.entries.copy()
    for r in added.collect():
        entries[r.part, r.entry] = np.array(r.total) // r.n
    return VectorCodebooks(entries)


def fit_codebooks(whole: DataFrame, key: str, n_parts: int, rounds: int) -> VectorCodebooks:
    """Codebooks for ``vector``, begun with the vectors of the smallest keys and refined in ``rounds`` passes."""
    first = whole.orderBy(F.col(key).asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toPandas()
    books = VectorCodebooks(np.stack(np.split(_vectors(first), n_parts, axis=1)))
    for _ in range(rounds):
        books = _updated(whole, books)
    return books


def compress_vectors(
    df: DataFrame, vector: str = "embedding", key: str = "vec_id", n_parts: int = 16, rounds: int = 2
) -> tuple[DataFrame, VectorCodebooks]:
    """Codes of all vectors, and the codebooks that turn them back into vectors.

    The result has the columns of ``df`` but the vector, and ``codes`` (an entry
    number for each part) and ``error`` (the squared distance to the coded
    vector, in whole components).  Rows whose vector is null, empty, or has null
    or non-finite components are left out; vectors of different lengths, or of a
    length that ``n_parts`` does not divide, are an error.  Repeated rows are
    coded each.  Columns with the names of the results are replaced.

    Only the codebooks, 64 entries for each part, pass through the driver.  ``df``
    is read once for each round and once to code it.
    """
    rest = [c for c in carried(df, "codes", "error") if c != vector]
    plain = df.select(F.struct(*[named(c) for c in rest]).alias("row"), whole_components(named(vector)).alias("vector"))
    plain = plain.filter(F.size("vector") > 0)
    sizes = [r[0] for r in plain.select(F.size("vector")).distinct().limit(3).collect()]
    if len(sizes) > 1 or sizes and sizes[0] % n_parts:
        raise ValueError(f"vectors of one length that {n_parts} divides are needed, not {sorted(sizes)}")
    if not sizes:
        empty = plain.select("row.*", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error"))
        return empty, VectorCodebooks(np.zeros((n_parts, 0, 0), np.int64))
    keyed = plain.select(named("row").getField(key).alias("key"), "vector")
    books = fit_codebooks(keyed, "key", n_parts, rounds)

    @F.pandas_udf("codes array<int>, error long")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        codes, distances = books.encode(np.array(vectors.tolist(), np.int64))
        return pd.DataFrame({"codes": codes.tolist(), "error": distances.sum(axis=1)})

    coded = plain.select("row", encode("vector").alias("code"))
    return coded.select("row.*", "code.codes", "code.error"), books


def with_total(df: DataFrame, value: str, by: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows with the same ``by``, nulls together, as ``name``.

    The sums are joined back.  Where they are too many to be sent to all tasks,
    they are shuffled, and a value that many rows share is split by Spark.
    """
    group = unused(df, "group")
    totals = materialize(df.groupBy(named(by).alias(group)).agg(F.sum(value).alias(name)))
    totals = F.broadcast(totals) if fits_broadcast(totals) else totals
    return df.join(totals, named(by).eqNullSafe(F.col(group)), "left").drop(group)
