"""Draws documents so that a corpus comes to resemble a target text.

A text's features are its words and runs of words, hashed into buckets.  A
bucket that the target uses more than the corpus does is a gain, and a document
weighs as much as its features gain.  A document is drawn by its weight plus
Gumbel noise, which draws without replacement in proportion to the weights.

Words are found and hashed together by an Aho-Corasick automaton.  It holds the
distinct words of a block of text, each between delimiters, with the word's CRC
and length.  One scan of the text yields these in order, and the CRC of a run
follows from those of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import carried, named, text_or_empty, unused
from cohortlens.operators.ordering import number_rows
from cohortlens.session import materialize

#: Characters of text for which one automaton is built; a longer text gets its own.
BLOCK = 1 << 22

#: Digits, letters (made lower-case) and all bytes above ASCII belong to words; other bytes become spaces.
_WORD_BYTES = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)
_CRC_POLYNOMIAL = 0xEDB88320


def _shift_tables() -> np.ndarray:
    """CRCs with 2 ** k zero bytes put after them: [k, byte place, byte value]."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(_CRC_POLYNOMIAL), one >> 1).astype(np.uint32)
    tables = np.zeros((32, 4, 256), np.uint32)
    values = np.arange(256, dtype=np.uint32)
    for place in range(4):
        crc = values << np.uint32(8 * place)
        tables[0, place] = (crc >> np.uint32(8)) ^ one[crc & np.uint32(255)]
    for k in range(1, 32):
        tables[k] = _after_zeros(_after_zeros(values << np.uint32([[0], [8], [16], [24]]), tables[k - 1]), tables[k - 1])
    return tables


def _after_zeros(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    byte = np.uint32(255)
    return table[0][crc & byte] ^ table[1][crc >> np.uint32(8) & byte] ^ table[2][crc >> np.uint32(16) & byte] ^ table[3][crc >> np.uint32(24)]


_TABLES = _shift_tables()
_SPACE = np.uint32(zlib.crc32(b" "))


def joined_crc(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from the CRCs of both parts and the bytes of the second."""
    out = first.copy()
    for k in range(int(second_length.max(initial=0)).bit_length()):
        out = np.where(second_length >> k & 1, _after_zeros(out, _TABLES[k]), out)
    return out ^ second


def word_payloads(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of every word of the texts, in order, and the number of words of each text."""
    # One character for each byte, so that the automaton reads the UTF-8 form.
    plain = [t.encode(errors="replace").translate(_WORD_BYTES).decode("latin-1") for t in texts]
    automaton = ahocorasick.Automaton()
    for word in set().union(*(p.split(" ") for p in plain)) - {""}:
        automaton.add_word(f" {word} ", zlib.crc32(word.encode("latin-1")) << 32 | len(word))
    if not len(automaton):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    automaton.make_automaton()
    found = [np.fromiter((payload for _, payload in automaton.iter(f" {p} ")), np.uint64) for p in plain]
    payloads = np.concatenate(found)
    return (
        (payloads >> np.uint64(32)).astype(np.uint32), (payloads & np.uint64(0xFFFFFFFF)).astype(np.int64),
        np.array([len(f) for f in found]),
    )


def feature_buckets(texts: list[str], longest: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every feature of the texts, and the number of words of each text."""
    crc, length, n_words = word_payloads(texts)
    owner = np.repeat(np.arange(len(texts)), n_words)
    runs, buckets, owners = crc, [crc % n_buckets], [owner]
    for n in range(2, longest + 1):
        # A run of n words is one of n - 1 words, a space and the word after it.
        runs, following, width = runs[:-1], crc[n - 1:], length[n - 1:]
        runs = joined_crc(joined_crc(runs, np.full(len(runs), _SPACE), np.ones(len(runs), np.int64)), following, width)
        within = owner[: len(runs)] == owner[n - 1:]
        buckets.append(runs[within] % n_buckets)
        owners.append(owner[: len(runs)][within])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners), n_words


def _blocks(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, in blocks of about BLOCK characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def scanned(df: DataFrame, text: str, longest: int, n_buckets: int, name: str = "found") -> DataFrame:
    """Checkpoint ``df`` without its text, but with its number of words and the buckets of its features, as bytes."""
    kind = _bucket_type(n_buckets)

    @F.pandas_udf("n_words long, buckets binary")
    def scan(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for block in _blocks(texts):
            buckets, owners, n_words = feature_buckets(block, longest, n_buckets)
            ordered = buckets[np.argsort(owners, kind="stable")].astype(kind)
            ends = np.cumsum(np.bincount(owners, minlength=len(block)))[:-1]
            parts.append(pd.DataFrame({"n_words": n_words, "buckets": [b.tobytes() for b in np.split(ordered, ends)]}))
        return pd.concat(parts)

    rest = [named(c) for c in df.columns if c != text]
    return materialize(df.select(*rest, scan(text_or_empty(text)).alias(name)))


def _bucket_type(n_buckets: int) -> type:
    return np.uint16 if n_buckets <= 1 << 16 else np.uint32


def count_buckets(buckets: DataFrame, n_buckets: int) -> np.ndarray:
    """How many features fall into each bucket, from a frame with the column ``buckets`` alone."""
    kind = _bucket_type(n_buckets)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["buckets"]), kind), minlength=n_buckets)
        (used,) = np.nonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = buckets.mapInPandas(count, "bucket int, n long")
    total = np.zeros(n_buckets, np.int64)
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r.bucket] = r.n
    return total


def bucket_gains(df: DataFrame, source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target to that in the source, rounded down."""
    n = len(source)
    ratio = (target + 1.0) * float(source.sum() + n) / ((source + 1.0) * float(target.sum() + n))
    # Spark takes this logarithm like that of the noise, so that a score does not depend on the machine's numpy.
    rows = df.sparkSession.createDataFrame(pd.DataFrame({"bucket": np.arange(n), "ratio": ratio}))
    gains = np.zeros(n, np.int64)
    for r in rows.select("bucket", F.floor(1000 * F.log("ratio")).alias("gain")).collect():
        gains[r.bucket] = r.gain
    return gains


def resample_towards(
    df: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 10, longest: int = 2,
    n_buckets: int = 10_000, least_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Every row of ``df`` with its number of features, weight, score and, if drawn, rank.

    Features are runs of up to ``longest`` words of the lower-case text.  Of the
    rows with at least ``least_words`` words, ``percent`` in a hundred are drawn,
    those with the highest scores; ``rank`` numbers them from 1, and is null for
    the others.  Rows with equal scores are ordered by key, nulls last.  The
    noise depends on the seed and the key alone, so equal keys share it.

    Null and empty texts have no features and weight 0.  Columns with the names
    of the results are replaced.  Only the ``n_buckets`` counts pass through the
    driver.
    """
    made = ("n_features", "weight", "score", "rank")
    rows = df.select(*[named(c) for c in carried(df, *made)])
    found, place = unused(rows, "found"), unused(rows, "place")
    texts, wanted = scanned(rows, text, longest, n_buckets, found), scanned(target.select(text), text, longest, n_buckets)
    gains = bucket_gains(
        df, count_buckets(texts.select(f"{found}.buckets"), n_buckets), count_buckets(wanted.select("found.buckets"), n_buckets)
    )
    kind = _bucket_type(n_buckets)

    @F.pandas_udf("long")
    def weigh(buckets: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(b, kind)].sum()) for b in buckets], dtype="int64")

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(named(key).cast("string"), F.lit("")))
    hashed = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 4294967296.0)))
    rest = [named(c) for c in rows.columns if c != text]
    weighed = texts.select(
        *rest,
        F.struct(
            (F.col(f"{found}.n_words") >= least_words).alias("long_enough"),
            (F.octet_length(f"{found}.buckets") / np.dtype(kind).itemsize).cast("long").alias("n_features"),
            weigh(f"{found}.buckets").alias("weight"),
        ).alias(found),
    ).withColumn("score", F.col(f"{found}.weight") + noise)
    ordered = number_rows(
        weighed, F.desc(f"{found}.long_enough"), F.desc("score"), named(key).asc_nulls_last(), name=place
    )
    drawn = ordered.filter(f"{found}.long_enough").count() * percent // 100
    return ordered.select(
        *rest, f"{found}.n_features", f"{found}.weight", "score", F.when(F.col(place) <= drawn, F.col(place)).alias("rank")
    )
