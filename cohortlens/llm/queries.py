"""The text operators applied to the tables of a corpus folder.

Each function takes (spark, folder), where the folder holds ``documents``,
``pages``, ``conversations``, ``benchmark`` and ``labels`` as Parquet, and
returns one row for each document, page or conversation that it is about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    chat, classifier, decontamination, html_text, mixing, pii, quality_rules, resampling, sharding, simhash, toxicity,
    url_filter, vector_codes,
)
from cohortlens.llm.columns import text_or_empty
from cohortlens.session import materialize, small_frame

N_SHARDS = 24

#: Hosts and paths with their verdicts; an entry covers subdomains and everything below its path.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Kinds of personal data that are counted.
BASE_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of their id: no classifier learns from these."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 shuffled shards of equal row counts."""
    shards = sharding.shuffle_into_shards(_table(spark, folder, "documents"), N_SHARDS)
    text = text_or_empty("text")
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = small_frame(spark, URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(_table(spark, folder, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def training_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one begins with, rendered for training."""
    return chat.format_conversations(_table(spark, folder, "conversations"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the covered share of the item."""
    found = decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.coverage"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = html_text.extract_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, radius=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base kinds and all spans."""
    found = pii.find_personal_data(_table(spark, folder, "documents")).select("doc_id", "personal_data")
    of_kind = lambda kinds: F.filter("personal_data", lambda span: span["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kind([kind])).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(pii.span_list(of_kind(BASE_KINDS)), 256).alias("base_sha256"),
        pii.span_list(F.col("personal_data")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of sources weighted 1, 2, 3 takes from every document."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"), weights=(1, 2, 3), most_repeats=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    judged = quality_rules.apply_quality_rules(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), "kept",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by rules learned from the labels that are not held out."""
    labels = _table(spark, folder, "labels").filter(~held_out())
    scored = classifier.score_quality(_table(spark, folder, "documents"), labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding vector in 16 parts, with its error and that of its label."""
    coded, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"), n_parts=16, rounds=2)
    digits = F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0"))
    coded = materialize(coded.select("vec_id", "label", F.lower(F.array_join(digits, "")).alias("code"), "error"))
    return vector_codes.with_total(coded, "error", "label", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    labels = _table(spark, folder, "labels").filter(~held_out())
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents drawn for its likeness to the benchmark, by single words, and every document's score."""
    drawn = resampling.resample_towards(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), longest=1, percent=10, seed=2024
    )
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
