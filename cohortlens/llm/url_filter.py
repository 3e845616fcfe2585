"""Judge urls by a list of hosts and paths, through a blocked Bloom filter.

A listed entry is a canonical url: a host and the start of a path, such as
``example.com/en/``.  It covers its host, all subdomains and every path that
starts with its own.  A url is cut down to the few canonical urls that could
cover it.  A Bloom filter drops nearly all of those that are not listed; an
exact join with the list removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import carried, lower_a_z, named, text_or_empty, unused

#: Bits of the filter for each entry, and the most 64-bit blocks a filter gets (8 MiB).
BITS_PER_ENTRY = 16
MAX_BLOCKS = 2**20


def url_host_path(url: str) -> tuple[Column, Column]:
    """Host (lower-case) and path of a url column; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = text_or_empty(url)
    return lower_a_z(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def _block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit block, from a second hash of the key."""
    second = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for k in range(4):
        bit = F.shiftrightunsigned(second, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def bloom_filter(keys: DataFrame, n_keys: int) -> tuple[Column, int]:
    """Blocked Bloom filter of the ``entry`` column: an array of 64-bit blocks, and their number."""
    n_blocks = min(MAX_BLOCKS, max(1, n_keys * BITS_PER_ENTRY // 64))
    filled = keys.groupBy(_block(F.col("entry"), n_blocks).cast("long").alias("id")).agg(
        F.bit_or(_bits(F.col("entry"))).alias("bits")
    )
    blocks = keys.sparkSession.range(n_blocks).join(filled, "id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return blocks.agg(ordered.getField("bits").alias("blocks")).scalar(), n_blocks


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``listed`` has the columns host, path and verdict.  The longest entry that
    covers a url decides (of equally long ones that with the longer host, and
    block before allow); a url that none covers gets a null rule and the
    verdict ``unlisted``.  Null urls and urls without ``://`` have an empty host
    and path and are unlisted.  Input columns with the names of the results are
    replaced; repeated rows stay.
    """
    host, path = url_host_path(url)
    judged = pages.select(
        *[named(c) for c in carried(pages, "host", "path", "rule", "verdict")], host.alias("host"), path.alias("path")
    )
    entries = listed.select(
        F.concat("host", "path").alias("entry"),
        F.struct(F.length("host").alias("host_length"), F.col("verdict")).alias("says"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    ).filter("entry IS NOT NULL")
    exact = entries.groupBy("entry").agg(F.max("says").alias("says"))
    n_entries = exact.count()
    if not n_entries:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    blocks, n_blocks = bloom_filter(exact, n_entries)

    # Only cuts with as many labels and characters as some entry can be listed.
    shapes = entries.agg(F.collect_set(F.struct("labels", "path_length"))).scalar()
    fits = lambda shape: (shape["labels"] <= F.col("n_labels")) & (shape["path_length"] <= F.length("path"))
    cut = lambda shape: F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -shape["labels"]),
        F.substring(F.col("path"), F.lit(1), shape["path_length"]),
    )
    may_be_listed = lambda cut: F.get(F.col("blocks"), _block(cut, n_blocks)).bitwiseAND(_bits(cut)) == _bits(cut)
    possible = (
        judged.select("host", "path").filter("host <> ''").distinct()
        .select("host", "path", F.size(F.split("host", r"\.")).alias("n_labels"), shapes.alias("shapes"), blocks.alias("blocks"))
        .select("host", "path", "blocks", F.transform(F.filter("shapes", fits), cut).alias("cuts"))
        .select("host", "path", F.explode(F.filter("cuts", may_be_listed)).alias("entry"))
    )
    ruled = unused(judged, "ruled")
    longest = (
        possible.join(exact, "entry")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("entry").alias("length"), "says", "entry")).alias("best"))
        .select("host", "path", F.col("best.entry").alias("rule"), F.col("best.says.verdict").alias(ruled))
    )
    return judged.join(longest, ["host", "path"], "left").select(
        *[named(c) for c in judged.columns], "rule", F.coalesce(ruled, F.lit(unlisted)).alias("verdict")
    )
