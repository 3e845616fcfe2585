"""The corpus queries against plain Python over every document."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from cohortlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_shards_hold_every_document_once(spark, folder, texts):
    rows = queries.sharded_documents(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        d: (len(t.encode()) + 8, zlib.crc32(t.encode())) for d, t in texts.items()
    }
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(24)]
    assert sum(counts) == len(texts) and max(counts) - min(counts) <= 1


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, valid) in kinds.items() for m in re.finditer(p, text) if valid(m[0])]


def test_personal_data_of_the_base_kinds(spark, folder, texts):
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = base_spans(texts[r.doc_id])
        counts = Counter(kind for kind, _, _ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        listed = [f"{k}:{start}:{end}" for k, start, end in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}


def test_counts_behind_the_quality_rules(spark, folder, texts):
    rows = queries.document_rule_verdicts(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, words = texts[r.doc_id], WORD.findall(texts[r.doc_id])
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(repeated), failed,
        )
        assert not (failed and r.kept)


def test_mix_comes_near_its_targets(spark, folder, texts):
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sizes = {d: len(WORD.findall(t)) for d, t in texts.items()}
    held = Counter()
    for d, size in sizes.items():
        held[sources[d]] += size
    names = sorted(held, key=lambda s: (s is None, s or ""))
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    capped, targets = set(), {}
    while True:
        left = sum(held.values()) - sum(3 * held[s] for s in capped)
        open_weight = sum(weights[s] for s in names if s not in capped)
        targets = {s: 3 * held[s] if s in capped else left * weights[s] / open_weight for s in names}
        above = {s for s in names if s not in capped and targets[s] > 3 * held[s]}
        if not above:
            break
        capped |= above
    taken, rows = Counter(), queries.mixed_documents(spark, folder).collect()
    for r in rows:
        assert (r["size"], r.source_size) == (sizes[r.doc_id], held[sources[r.doc_id]])
        assert r.target == pytest.approx(targets[sources[r.doc_id]]) and 0 <= r.taken <= 3 * r["size"]
        taken[sources[r.doc_id]] += r.taken
    assert len(rows) == len(texts)
    assert all(abs(taken[s] - targets[s]) <= max([n for d, n in sizes.items() if sources[d] == s]) for s in names)


def test_a_third_of_the_labels_is_held_out(spark, folder, texts):
    rows = spark.createDataFrame([(d,) for d in texts], "doc_id long").select("doc_id", queries.held_out().alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
