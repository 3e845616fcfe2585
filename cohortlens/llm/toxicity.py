"""Toxicity of documents by how well two dictionaries compress them.

A zstandard dictionary trained on ordinary text compresses all text alike.  A
second one is trained on what toxic documents say and ordinary ones don't, and
put before the first.  Both compress a text in short windows.  Where the second
saves bytes, the window repeats toxic wording; how much a document must save is
calibrated on labelled documents that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import carried, lower_a_z, named, text_or_empty, words_of
from cohortlens.session import materialize

#: Bytes of a window; it ends at the next white space.
WINDOW_BYTES = 80
#: Bytes of each trained dictionary, and windows of ordinary text that its training reads.
ORDINARY_BYTES, ORDINARY_WINDOWS = 16_384, 50_000
TOXIC_BYTES = 8_192
#: A word is toxic wording if toxic texts use it in so many contexts, and so many times as often as ordinary ones.
LEAST_CONTEXTS, LEAST_RATIO = 6, 5

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def windows(text: bytes) -> np.ndarray:
    """Offset and length of the windows of a text, one row each."""
    spaces = np.flatnonzero(_WHITE[np.frombuffer(text, np.uint8)])
    marks = np.arange(WINDOW_BYTES, len(text), WINDOW_BYTES)
    ends = np.append(spaces, len(text))[np.searchsorted(spaces, marks)]
    cuts = np.unique(np.concatenate([[0], ends, [len(text)]]))
    return np.column_stack([cuts[:-1], np.diff(cuts)]).astype(np.uint64)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes; samples too few to train on serve as they are."""
    try:
        return zstandard.train_dictionary(size, samples, k=20, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Compresses windows without frame headers, so that their lengths differ by content alone."""
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=1024, dict_size=len(content), strategy=zstandard.STRATEGY_LAZY2, min_match=5, window_log=17,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0,
    )
    dictionary.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=how)


@dataclass
class ToxicityModel:
    """Two dictionaries, and the weights that turn saved bytes into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights}

    def saved_bytes(self, text: str) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window of a text."""
        data = text.encode(errors="replace").lower()
        if not data:
            return np.zeros(0, int)
        cut = zstandard.BufferWithSegments(data, windows(data).tobytes())
        plain, toxic = (c.multi_compress_to_buffer(cut, threads=1) for c in self._compressors)
        return np.array([len(plain[i]) - len(toxic[i]) for i in range(len(cut))])

    def features(self, text: str) -> list[float]:
        """What is saved in the two best windows and by length, and the length."""
        saved = self.saved_bytes(text)
        first, second = np.sort(np.append(saved, [0, 0]))[:-3:-1]
        return [1.0, first, second, 100 * saved.sum() / (len(text) + 200), np.log1p(len(text))]

    def score(self, texts: pd.Series) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, 5)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def logistic_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty; both labels count alike in total."""
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (y - p)) - ridge * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def fit_toxicity(
    df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
    max_labels: int = 20_000, seed: int = 0,
) -> ToxicityModel:
    """Learn from the documents whose keys have a 0/1 label, at most ``max_labels`` of them, drawn by a hash.

    Two thirds train the dictionaries, the others calibrate.  Null labels are
    left out.  With labels of one kind only, every text gets that label.
    """
    drawn = (
        labels.filter(named(label).isin(0, 1)).select(named(key).alias("key"), named(label).alias("label"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "key")).orderBy("draw", "label").limit(max_labels)
    )
    sample = materialize(
        df.select(named(key).alias("key"), lower_a_z(text_or_empty(text)).alias("text")).join(F.broadcast(drawn), "key")
        .select("label", "text", (F.pmod("draw", F.lit(3)) == 0).alias("calibrates"))
    )
    kinds = {r.label for r in sample.select("label").distinct().collect()}
    if len(kinds) < 2:
        return ToxicityModel(b" ", b" ", np.array([20.0 if kinds == {1} else -20.0, 0, 0, 0, 0]))
    trains = sample.filter("NOT calibrates")

    # A word counts once for each word it follows, so that copies of a text add nothing.
    pairs = trains.select("label", words_of(F.col("text")).alias("w")).select(
        "label", F.explode(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("after"))).alias("pair")
    )
    contexts = pairs.filter("pair.word IS NOT NULL").distinct().groupBy("pair.word").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary")
    )
    contexts = materialize(contexts)
    all_toxic, all_ordinary = contexts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    ratio = F.col("toxic") / max(all_toxic or 0, 1) / ((F.col("ordinary") + 1) / max(all_ordinary or 0, 1))
    wording = contexts.filter((F.col("toxic") >= LEAST_CONTEXTS) & (ratio > LEAST_RATIO)).orderBy("word").collect()
    samples = [f" {r.word} ".encode() for r in wording for _ in range(r.toxic)]
    np.random.default_rng(seed).shuffle(samples)

    ordinary = (
        trains.filter("label = 0").select(F.explode(F.regexp_extract_all("text", F.lit(r"(?s).{1,200}"), 0)).alias("part"))
        .distinct().orderBy(F.xxhash64(F.lit(seed), "part"), "part").limit(ORDINARY_WINDOWS).collect()
    )
    model = ToxicityModel(
        train_dictionary([r.part.encode(errors="replace") for r in ordinary], ORDINARY_BYTES) or b" ",
        train_dictionary(samples, TOXIC_BYTES) or b" ",
    )

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"label": pdf["label"], "x": [model.features(t) for t in pdf["text"]]})

    known = sample.filter("calibrates").select("label", "text").mapInPandas(measured, "label int, x array<double>").toPandas()
    x = np.array(known["x"].tolist(), float).reshape(-1, 5)
    model.weights = logistic_weights(x, known["label"].to_numpy(float))
    return model


def score_toxicity(
    df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", **how: int
) -> DataFrame:
    """Every row of ``df`` with a ``score`` from 0 to 1; higher means that label 1 is likelier.

    Takes the settings of ``fit_toxicity``.  Only the text counts, all of it.
    Null and empty texts save nothing and are scored as such.  An input column
    called score is replaced.
    """
    model = fit_toxicity(df, labels, text, key, label, **how)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return df.select(*[named(c) for c in carried(df, "score")], score(text_or_empty(text)).alias("score"))
