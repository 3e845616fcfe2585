"""Find benchmark items in documents, also when their passages were reordered.

Greedy string tiling covers an item with the longest runs of words it shares
with a document, each word of either text used once.  Runs start from seeds,
short word windows that both texts hold.  Rolling hashes of the documents'
windows are looked up among those of the benchmark.
"""

from __future__ import annotations

import heapq
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import carried, named

#: Benchmark words that tasks hold at once; a larger benchmark is compared in several blocks.
BLOCK_WORDS = 4_000_000

_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
#: Bytes of text hashed together; a longer text is hashed by itself.
CHUNK_BYTES = 1 << 18
#: An odd multiplier, so that it has an inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


@lru_cache(1)
def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def normalized(text: str | None) -> bytes:
    """Lower-case text with spaces for ASCII punctuation."""
    return (text or "").lower().encode(errors="replace").translate(_PUNCTUATION)


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of the words of each text, all texts in one pass over their bytes."""
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    power, inverse = _tables(max(CHUNK_BYTES * 2, 1 << len(joined).bit_length()))
    edges = np.flatnonzero(np.diff(joined > 32, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(joined * power[: len(joined)], dtype=np.uint64)
    # A word ends before a separator; what the sums hold before its start is taken off.
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = (sums[ends - 1] - before) * inverse[starts]
    bounds = np.cumsum([len(t) + 1 for t in texts])[:-1]
    return np.split(hashes, np.searchsorted(starts, bounds))


def _rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``width`` words."""
    n = max(len(words) - width + 1, 0)
    h = np.zeros(n, np.uint64)
    for k in range(width if n else 0):
        h = h * np.uint64(_BASE) + words[k : k + n]
    return (h ^ (h >> np.uint64(31))) * np.uint64(_BASE)


def _common_run(a: np.ndarray, b: np.ndarray, i: int, j: int) -> int:
    """Number of words that agree from place i of a and place j of b on."""
    n = min(len(a) - i, len(b) - j)
    differ = a[i : i + n] != b[j : j + n]
    first = int(differ.argmax()) if n else 0
    return first if n and differ[first] else n


def greedy_tiles(a: np.ndarray, b: np.ndarray, starts: Iterable[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """Tile two word lists with their longest common runs: (place in a, place in b, length).

    ``starts`` has a pair of places for every common run of ``least`` or more words,
    that of its first words; pairs within a run do no harm.  The longest run comes
    first, of equal ones that earliest in b and then in a; what earlier tiles cover
    is cut out of later ones.
    """
    runs = [(-_common_run(a, b, i, j), j, i) for i, j in starts]
    runs = [run for run in runs if -run[0] >= least]
    heapq.heapify(runs)
    used_a, used_b, tiles, free = np.zeros(len(a), bool), np.zeros(len(b), bool), [], len(b)
    while runs and free >= least:
        length, j, i = heapq.heappop(runs)
        length = -length
        used = used_a[i : i + length] | used_b[j : j + length]
        if not used.any():
            tiles.append((i, j, length))
            used_a[i : i + length] = used_b[j : j + length] = True
            free -= length
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, used, True]))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= least:
                heapq.heappush(runs, (-int(end - start), j + int(start), i + int(start)))
    return tiles


def _previous(words: np.ndarray, n: int, none: int) -> np.ndarray:
    """The word before each of the first n windows; ``none`` for the first."""
    return np.r_[np.uint64(none), words[: n - 1]] if n else np.zeros(0, np.uint64)


class Seeds:
    """Windows of ``width`` words of numbered items, ready to be looked up."""

    def __init__(self, items: list[tuple[int, np.ndarray]], width: int):
        self.width = width
        hashes = [_rolling(words, width) for _, words in items]
        item = np.repeat([number for number, _ in items], [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        before = np.concatenate([_previous(words, len(h), 0) for (_, words), h in zip(items, hashes)])
        flat = np.concatenate(hashes)
        order = np.lexsort((before, flat))
        self.hashes, self.before, self.item, self.place = flat[order], before[order], item[order], place[order]
        bits = max(10, (16 * len(flat)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[(flat >> self.shift).astype(np.int64)] = True

    def places(self, words: np.ndarray) -> np.ndarray:
        """Where windows begin that some item has too."""
        windows = _rolling(words, self.width)
        maybe = np.flatnonzero(self.seen[(windows >> self.shift).astype(np.int64)])
        return maybe[np.isin(windows[maybe], self.hashes)]

    def run_starts(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, place in the text, place in the item) where a common run begins.

        Windows after the same word continue a run and are passed over, so that
        a text of repeated words has few starts.
        """
        windows = _rolling(text, self.width)
        before = _previous(text, len(windows), 1)
        low, high = (np.searchsorted(self.hashes, windows, side) for side in ("left", "right"))
        for i in np.flatnonzero(high > low).tolist():
            group = self.before[low[i] : high[i]]
            skip, resume = (low[i] + np.searchsorted(group, before[i], side) for side in ("left", "right"))
            for k in (*range(low[i], skip), *range(resume, high[i])):
                yield int(self.item[k]), i, int(self.place[k])


class Benchmark:
    """The items of one block, as word hashes."""

    def __init__(self, items: list[tuple[object, np.ndarray]], least: int):
        self.least = least
        self.names, self.items = [name for name, _ in items], [words for _, words in items]
        by_width = defaultdict(list)
        for number, words in enumerate(self.items):
            by_width[min(least, len(words))].append((number, words))
        self.seeds = [Seeds(some, width) for width, some in by_width.items()]

    def search(self, texts: Iterable[str | None], coverage: float) -> list[list[dict]]:
        """For each text the items of which tiles cover at least the given share, with that share."""
        found, chunk, size = [], [], 0
        for text in texts:
            chunk.append(normalized(text))
            size += len(chunk[-1])
            if size >= CHUNK_BYTES:
                found += self._search_chunk(chunk, coverage)
                chunk, size = [], 0
        return found + self._search_chunk(chunk, coverage)

    def _search_chunk(self, texts: list[bytes], coverage: float) -> list[list[dict]]:
        if not texts:
            return []
        words = word_hashes(texts)
        joined, ends = np.concatenate(words), np.cumsum([len(w) for w in words])
        # Windows across two texts are harmless here: each text is looked at by itself below.
        hit = {i for seeds in self.seeds for i in np.searchsorted(ends, seeds.places(joined), "right").tolist()}
        return [self._leaks(w, coverage) if i in hit else [] for i, w in enumerate(words)]

    def _leaks(self, text: np.ndarray, coverage: float) -> list[dict]:
        starts = defaultdict(list)
        for seeds in self.seeds:
            for item, i, j in seeds.run_starts(text):
                starts[item].append((i, j))
        leaks = []
        for item, pairs in starts.items():
            words = self.items[item]
            tiles = greedy_tiles(text, words, pairs, min(self.least, len(words)))
            share = sum(length for _, _, length in tiles) / len(words)
            if share >= coverage:
                leaks.append({"item": self.names[item], "coverage": share})
        return leaks


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[object, np.ndarray]]]:
    block, size = [], 0
    for name, body in benchmark.select(named(item), named(text)).toLocalIterator():
        words = word_hashes([normalized(body)])[0]
        if len(words):
            block.append((name, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def benchmark_leaks(
    df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    least_run: int = 5, coverage: float = 0.8,
) -> DataFrame:
    """Add ``leaks``: array<struct<item, coverage>>, the benchmark items that a document holds.

    A document holds an item when runs of at least ``least_run`` words, in any
    order, cover ``coverage`` of the item's words.  Case and ASCII punctuation don't
    count.  An item with fewer than ``least_run`` words must occur whole; one
    without words is never found.  Null and empty documents hold none.  Repeated
    items are all listed.  Texts of any length are searched whole.
    An input column called leaks is replaced.
    """
    item_type = benchmark.select(named(item)).schema[0].dataType.simpleString()
    kind = f"array<struct<item:{item_type},coverage:double>>"

    def searched(block: list[tuple[object, np.ndarray]]) -> Column:
        shared = df.sparkSession.sparkContext.broadcast(block)
        ready: list[Benchmark] = []

        @F.pandas_udf(kind)
        def leaks(texts: pd.Series) -> pd.Series:
            if not ready:
                ready.append(Benchmark(shared.value, least_run))
            return pd.Series(ready[0].search(texts, coverage))

        # Otherwise a later explode() or filter would search the texts a second time.
        return leaks.asNondeterministic()(named(text))

    found = [searched(block) for block in _blocks(benchmark, item, item_text)]
    return df.select(*[named(c) for c in carried(df, "leaks")], F.concat(*found).alias("leaks"))


def remove_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", **how: object) -> DataFrame:
    """The rows of ``df`` that hold no benchmark item; takes the settings of ``benchmark_leaks``."""
    return benchmark_leaks(df, benchmark, text, **how).filter(F.size("leaks") == 0).drop("leaks")
