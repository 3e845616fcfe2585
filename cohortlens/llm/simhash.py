"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are merged first.  Two fingerprints that differ in at most
``radius`` bits agree on all but ``radius`` of any bands the bits are cut
into, so they meet in at least one group of fingerprints with equal remaining
bands.  Each group becomes a BK-tree: a node's children are keyed by their
Hamming distance to it, and a search follows only those edges whose distance
is within the radius of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import named, unused
from cohortlens.llm.graph import connected_components
from cohortlens.session import materialize

BITS = 64
#: Bands beyond the radius.  With four, a group has at most 2 ** (64 * radius / (radius + 4)) members.
EQUAL_BANDS = 4
#: Fingerprints searched at once.
CHUNK = 1 << 17


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over the word shingles of a text, A-Z lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(df: DataFrame, text: str, key: str, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """The key of every row and its fingerprint as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), shingle_words, seed) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["key", "fingerprint"]
            )

    rows = df.select(named(key).alias("key"), named(text).alias("text"))
    return rows.mapInArrow(hashed, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def band_masks(radius: int) -> list[int]:
    """Signed masks; fingerprints within the radius agree under at least one of them."""
    n_bands = radius + EQUAL_BANDS
    edges = [BITS * i // n_bands for i in range(n_bands + 1)]
    bands = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) - (sum(chosen) >> (BITS - 1) << BITS) for chosen in combinations(bands, EQUAL_BANDS)]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the least node that the links a-b connect it to."""
    root = np.arange(n)
    while True:
        ra, rb = root[a], root[b]
        if (ra == rb).all():
            return root
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]


def bk_tree_links(group: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions within the radius of each other and in the same group.

    ``group`` is sorted, ``prints`` are distinct in each group.  One BK-tree per
    group; all trees are built, and then searched, level by level together.
    """
    points = np.arange(len(group))
    is_root = np.diff(group, prepend=-1) != 0
    root = points[is_root][np.cumsum(is_root) - 1]
    edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # Every point falls from the root along the edge of its distance; the first to need an edge becomes its child.
    falling, node = points[~is_root], root[~is_root]
    while len(falling):
        edge, first, which = np.unique(
            node * (BITS + 1) + np.bitwise_count(prints[falling] ^ prints[node]), return_index=True, return_inverse=True
        )
        edges.append(edge)
        children.append(falling[first])
        node = falling[first][which]
        stays = falling != node
        falling, node = falling[stays], node[stays]
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    edge, child = edge[order], child[order]

    found: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(points), CHUNK):
        query, node = points[at : at + CHUNK], root[at : at + CHUNK]
        while len(query) and len(edge):
            distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near = (distance <= radius) & (query < node)
            found.append((query[near], node[near]))
            wanted = (node * (BITS + 1) + distance)[:, None] + np.arange(-radius, radius + 1)
            inside = (distance[:, None] + np.arange(-radius, radius + 1) >= 0) & (
                distance[:, None] + np.arange(-radius, radius + 1) <= BITS)
            slot = np.minimum(np.searchsorted(edge, wanted), len(edge) - 1)
            row, column = np.nonzero(inside & (edge[slot] == wanted))
            query, node = query[row], child[slot[row, column]]
    if not found:
        return points[:0], points[:0]
    return np.concatenate([q for q, _ in found]), np.concatenate([n for _, n in found])


def _linked(radius: int):
    """Task that turns sorted groups of fingerprints into links to one member of each cluster."""

    def search(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = bk_tree_links(group, prints, radius)
        root = _roots(len(prints), a, b)
        moved = root != np.arange(len(prints))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[moved].view(np.int64)), pa.array(prints[root[moved]].view(np.int64))], ["node", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table, band, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            held.append((table, band, prints))
            if sum(len(x[0]) for x in held) < CHUNK:
                continue
            table, band, prints = (np.concatenate(x) for x in zip(*held))
            # The last group may go on in the next batch.
            whole = int(np.argmax((table == table[-1]) & (band == band[-1])))
            held = [(table[whole:], band[whole:], prints[whole:])]
            if whole:
                yield search(*_numbered(table[:whole], band[:whole], prints[:whole]))
        if held:
            yield search(*_numbered(*(np.concatenate(x) for x in zip(*held))))

    return run


def _numbered(table: np.ndarray, band: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.r_[True, (table[1:] != table[:-1]) | (band[1:] != band[:-1])]
    group = np.cumsum(starts)
    shared = np.bincount(group)[group] > 1
    return group[shared], prints[shared].view(np.uint64)


def near_duplicates(
    df: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3, radius: int = 2, seed: int = 42
) -> DataFrame:
    """``key``, ``fingerprint`` (signed 64-bit) and ``component`` of every row.

    Documents link when their fingerprints differ in at most ``radius`` bits.  The
    component is the smallest key that links lead to, itself included.  Null and
    empty texts have fingerprint zero and link like any other.  Repeated rows
    are returned as often as they come; null keys get the smallest key of their
    component that is not null, if any.  Other input columns are left out.
    """
    prints = materialize(fingerprints(df, text, key, shingle_words, seed))
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("least_key"))
    keyed = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in band_masks(radius)])).alias("bands", "value"),
    ).select("bands", "value", "fingerprint")
    links = (
        keyed.repartition("bands", "value").sortWithinPartitions("bands", "value")
        .mapInArrow(_linked(radius), "node long, other long")
    )
    clusters = connected_components(links).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(clusters, "fingerprint", "left").withColumn("cluster", F.coalesce("component", "fingerprint"))
    least = labelled.groupBy("cluster").agg(F.min("least_key").alias("component"))
    by_print = labelled.select("fingerprint", "cluster").join(least, "cluster").select("fingerprint", "component")
    return prints.join(by_print, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")


def keep_one_of_each(df: DataFrame, text: str = "text", key: str = "doc_id", **how: int) -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each component the document with the smallest key stays.

    Takes the settings of ``near_duplicates``.  Rows that repeat a key are one document and share its fate.
    """
    kept = near_duplicates(df, text, key, **how).filter(named(key).eqNullSafe(F.col("component")))
    kept_key = unused(df, "kept_key")
    kept = kept.select(named(key).alias(kept_key)).distinct()
    return df.join(kept, named(key).eqNullSafe(F.col(kept_key)), "left_semi")
