"""Vector codes, toxicity and resampling against plain versions, through the queries that apply them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import queries, resampling, toxicity, vector_codes


def plain_codes(rows, n_parts, rounds):
    """Codes, errors and codebooks by comparing every part with every entry, in whole numbers."""
    whole = {k: [math.floor(256 * x) for x in v] for k, v in rows.items()}
    width = len(next(iter(whole.values()))) // n_parts
    part = {k: [tuple(v[i * width:(i + 1) * width]) for i in range(n_parts)] for k, v in whole.items()}
    books = [[part[k][i] for k in sorted(part)[:64]] for i in range(n_parts)]

    def nearest(p, book):
        return min((sum((a - b) ** 2 for a, b in zip(p, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for i, book in enumerate(books):
            of = {}
            for p in part.values():
                of.setdefault(nearest(p[i], book)[1], []).append(p[i])
            for j, members in of.items():
                book[j] = tuple(sum(c) // len(members) for c in zip(*members))
    found = {k: [nearest(x, book) for x, book in zip(p, books)] for k, p in part.items()}
    return {k: ([j for _, j in f], sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("n,spread", [(300, 1.0), (40, 1.0), (200, 0.01)])
def test_codes_equal_a_search_through_all_entries(spark, n, spread):
    # A small spread makes many equal parts and equal distances.
    rng = np.random.default_rng(n)
    vectors = {int(k): [float(np.float32(x)) for x in rng.normal(0, spread, 12)] for k in rng.permutation(n)}
    odd = [(n, None), (n + 1, [None] + [0.0] * 11), (n + 2, [float("nan")] * 12), (n + 3, [float("inf")] + [0.0] * 11)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumnRenamed("vec_id", "a.b")
    coded, books = vector_codes.compress_vectors(df, key="a.b", n_parts=3)
    expected, entries = plain_codes(vectors, 3, 2)
    assert {r[0]: (list(r.codes), r.error) for r in coded.collect()} == expected
    assert books.entries.tolist() == [[list(e) for e in book] for book in entries]


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, codes int"
    empty, _ = vector_codes.compress_vectors(spark.createDataFrame([], schema), n_parts=2)
    assert empty.collect() == [] and empty.columns == ["vec_id", "codes", "error"]
    twice = spark.createDataFrame([(None, [1.0, 2.0], 1), (None, [1.0, 2.0], 1)], schema)
    assert [(list(r.codes), r.error) for r in vector_codes.compress_vectors(twice, n_parts=2)[0].collect()] == [([0, 0], 0)] * 2
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0], 1)], schema), n_parts=1)


def test_vector_code_table(spark, tmp_path):
    rng = np.random.default_rng(7)
    rows = [(i, [float(np.float32(x)) for x in rng.random(16)], [None, 1, 2][i % 3]) for i in range(90)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, books = plain_codes({r[0]: r[1] for r in rows}, 16, 2)
    label = {r[0]: r[2] for r in rows}
    total = Counter()
    for k, (_, error) in expected.items():
        total[label[k]] += error
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    assert {tuple(r) for r in queries.vector_code_table(spark, str(tmp_path)).collect()} == {
        (k, "".join(f"{c:02x}" for c in codes), error, total[label[k]], digest) for k, (codes, error) in expected.items()
    }


def test_label_totals_without_broadcast(spark):
    df = spark.createDataFrame([(i, i % 5 or None) for i in range(40)], "value int, label int")
    small = {tuple(r) for r in vector_codes.with_total(df, "value", "label", "sum").collect()}
    spark.conf.set("cohortlens.broadcast.maxRows", "2")
    try:
        assert {tuple(r) for r in vector_codes.with_total(df, "value", "label", "sum").collect()} == small
    finally:
        spark.conf.unset("cohortlens.broadcast.maxRows")
    assert (5, None, 140) in small and (1, 1, 148) in small


WORDS = ["river", "stone", "Ähre", "été", "42nd", "x", "naïve", "lamp", "under", "über"]
#: Words made up for the test; they stand for insults.
INSULTS = ["grobnik", "fluzzard", "snerkwit", "drabmuck"]


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def some_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n", " -- ", "\x7f"]) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_draw_equals_a_plain_count_of_words(spark, tmp_path):
    texts = some_texts(80, 1) + [None, "", "?!", "Word" * 5000, "same text here " * 9, "same text here " * 9]
    target = [*some_texts(5, 2), "lamp lamp lamp", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    buckets = [[zlib.crc32(w.encode()) % 10000 for w in plain_words(t)] for t in texts]
    s, t = Counter(b for bs in buckets for b in bs), Counter(zlib.crc32(w.encode()) % 10000 for x in target for w in plain_words(x))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    weight = [sum(gain[b] for b in bs) for bs in buckets]
    h = [int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) for i in range(len(texts))]
    score = [w + math.floor(-1000 * math.log(-math.log((x + 0.5) / 4294967296))) for w, x in zip(weight, h)]
    long = sorted((i for i, b in enumerate(buckets) if len(b) >= 20), key=lambda i: (-score[i], i))
    rank = {i: r for r, i in enumerate(long[: 10 * len(long) // 100], 1)}
    assert rank
    found = queries.benchmark_like_documents(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(i, len(b), weight[i], score[i], rank.get(i)) for i, b in enumerate(buckets)}


def test_runs_of_words_have_the_hash_of_their_text():
    texts = ["one two  Three", "", "four", "a b c d über"]
    buckets, owners, n_words = resampling.feature_buckets(texts, 3, 1 << 20)
    expected = Counter()
    for i, text in enumerate(texts):
        words = plain_words(text)
        for n in (1, 2, 3):
            expected.update((i, zlib.crc32(" ".join(words[j:j + n]).encode()) % (1 << 20)) for j in range(len(words) - n + 1))
    assert Counter(zip(owners.tolist(), buckets.tolist())) == expected and n_words.tolist() == [3, 0, 1, 5]


def test_draw_from_odd_tables(spark):
    schema = "doc_id long, text string, found int, `a.b` int, score string"
    target = spark.createDataFrame([], "text string")
    assert resampling.resample_towards(spark.createDataFrame([], schema), target).collect() == []
    rows = spark.createDataFrame([(None, "one two " * 20, 1, 2, "x")] * 10 + [(1, None, 1, 2, "x")], schema)
    out = resampling.resample_towards(rows, target)
    assert out.columns == ["doc_id", "found", "a.b", "n_features", "weight", "score", "rank"]
    assert sorted(r["rank"] for r in out.collect() if r["rank"]) == [1]


def labelled(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(["ta", "ri", "mon", "sel", "du", "ke"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(20, 200))]
        toxic = int(i % 4 == 0)
        for _ in range(toxic * rng.randrange(2, 5)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_of_unseen_documents(spark, tmp_path):
    rows = labelled(900, 3)
    spark.createDataFrame([*[r[:2] for r in rows], (9001, None), (9002, ""), (9003, "ta ri " * 50000)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*[(i, y) for i, _, y in rows], (9001, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in queries.toxicity_scores(spark, str(tmp_path)).collect()}
    assert len(found) == 903 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in found.items())
    unseen = [(y, found[i].predicted) for i, _, y in rows if found[i].held_out]
    assert np.mean([p for y, p in unseen if y]) > 0.9 and np.mean([p for y, p in unseen if not y]) < 0.03
    assert not any(found[i].predicted for i in (9001, 9002, 9003))


def test_toxicity_with_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "one two", "x"), (2, None, "x")], "doc_id long, text string, score string")
    for labels, expected in (([(1, 1)], 1), ([(1, 0)], 0), ([], 0), ([(1, None)], 0)):
        scored = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [round(r.score) for r in scored.collect()] == [expected] * 2
    both = toxicity.score_toxicity(docs, spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int"))
    assert all(0 <= r.score <= 1 for r in both.collect())


def test_windows_hold_the_whole_text():
    text = ("word " * 100 + "x" * 500 + "\n\n end").encode()
    cut = toxicity.windows(text)
    assert b"".join(text[int(o):int(o + n)] for o, n in cut) == text and (cut[:, 1] > 0).all()
