"""Matching coded records against a code list.

A code list row ``(concept, source, match, code)`` says that a record of
``source`` belongs to ``concept`` when its code equals ``code`` (match
``exact``) or starts with it (match ``prefix``).  Matching is case-sensitive,
codes are never trimmed and dots are literal.

Instead of a nested-loop ``LIKE`` join, every record emits a handful of lookup
keys -- its whole code, and its leading ``k`` characters for each prefix length
``k`` used by the list -- and those keys meet the code list in an equi-join.
The code list is small; its size is checked once, and when it is within the
broadcast limit it is held as a local relation that Spark broadcasts, so the
join runs map-side with no shuffle of the (large) record tables.  A hot code
that holds a large share of all rows therefore costs nothing extra.  A code
list beyond the limit stays a distributed frame and is joined by shuffle.

Entries made redundant by a shorter prefix of the same concept are removed
first, so a record matches each concept through exactly one entry and no
deduplication (and no shuffle) is needed afterwards.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import broadcast_row_limit, small_frame, sql_literal

EXACT = "exact"
PREFIX = "prefix"
# most codes that a scan's filter names; more are shortened to common beginnings
MAX_FILTER_CODES = 200
_CODE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ("concept", "source", "match", "code")]
)


def effective_code_list(codes: DataFrame) -> DataFrame:
    """Drop entries implied by a shorter prefix entry of the same concept and source.

    An exact code, or a longer prefix, that starts with a prefix entry of the
    same (concept, source) can never match anything that prefix does not
    already match.  Keeping only the other entries means that, for any code,
    at most one entry per concept matches.
    """
    c = codes.select("concept", "source", "match", "code").dropDuplicates()
    p = c.filter(F.col("match") == PREFIX).select(
        "concept", "source", F.col("code").alias("shorter")
    )
    dominated = (
        c.join(p, ["concept", "source"], "inner")
        .filter(
            F.col("code").startswith(F.col("shorter"))
            & ((F.col("match") == EXACT) | (F.length("shorter") < F.length("code")))
        )
        .select("concept", "source", "match", "code")
    )
    return c.join(dominated, ["concept", "source", "match", "code"], "left_anti")


def local_frame(spark, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small frame of literal rows, planned as a local relation."""
    return small_frame(spark, rows, schema)


def _effective_rows(rows: list[tuple]) -> list[tuple]:
    """``effective_code_list`` over rows already held by the driver."""
    rows = sorted(set(rows), key=repr)
    prefixes: dict[tuple, list[str]] = {}
    for concept, source, match, code in rows:
        if match == PREFIX and code is not None:
            prefixes.setdefault((concept, source), []).append(code)
    out = []
    for concept, source, match, code in rows:
        dominated = code is not None and any(
            code.startswith(p) and (match == EXACT or len(p) < len(code))
            for p in prefixes.get((concept, source), [])
        )
        if not dominated:
            out.append((concept, source, match, code))
    return out


class CodeLookup:
    """The effective code list, checked for size once and reused by every match.

    A list within the limit (the usual case: a few hundred rows) is read once
    and reduced on the driver; a larger one stays distributed and is reduced
    with joins.
    """

    def __init__(self, codes: DataFrame, limit: int | None = None):
        self.spark = codes.sparkSession
        limit = broadcast_row_limit(self.spark) if limit is None else limit
        raw = codes.select("concept", "source", "match", "code")
        rows = raw.limit(limit + 1).collect()
        self.is_local = len(rows) <= limit
        self._frame = None if self.is_local else effective_code_list(codes)
        self._rows = _effective_rows([tuple(r) for r in rows]) if self.is_local else None

    def frame(self, sources: list[str] | None = None, concepts: list[str] | None = None) -> DataFrame:
        """Code-list rows for the given sources and concepts (local when small)."""
        if self.is_local:
            rows = [
                r for r in self._rows
                if (sources is None or r[1] in sources) and (concepts is None or r[0] in concepts)
            ]
            return local_frame(self.spark, rows, _CODE_SCHEMA)
        df = self._frame
        if sources is not None:
            df = df.filter(F.col("source").isin(list(sources)))
        if concepts is not None:
            df = df.filter(F.col("concept").isin(list(concepts)))
        return df

    def entries(self, sources: list[str], concepts: list[str] | None = None) -> list[tuple[str, str]] | None:
        """(match, code) of these sources and concepts, or None when the list is not held locally."""
        if not self.is_local:
            return None
        return [
            (r[2], r[3]) for r in self._rows if r[1] in sources and (concepts is None or r[0] in concepts)
        ]

    def prefix_lengths(self, sources: list[str], concepts: list[str] | None = None) -> list[int]:
        """Distinct lengths of the prefix codes of these sources (a handful of ints)."""
        if self.is_local:
            return sorted({
                len(r[3]) for r in self._rows
                if r[2] == PREFIX and r[1] in sources and (concepts is None or r[0] in concepts)
            })
        rows = (
            self.frame(sources, concepts).filter(F.col("match") == PREFIX)
            .select(F.length("code").alias("k")).distinct().collect()
        )
        return sorted(r.k for r in rows)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lookup_keys_sql(code_col: str, lengths: list[int], source: str | None = None) -> str:
    """SQL for the array of (match, key) structs under which a record code is looked up.

    The whole code is looked up as an ``exact`` key and, for every prefix
    length ``k`` in use, its first ``k`` characters as a ``prefix`` key (codes
    shorter than ``k`` have no such key).  With ``source`` each struct also
    carries that source.  Written as one SQL expression so that building it is
    a single call into Spark however many lengths there are.
    """
    c = _quoted(code_col)
    tag = f"'source', {sql_literal(source)}, " if source is not None else ""
    parts = [f"named_struct({tag}'match', '{EXACT}', 'key', {c})"]
    for k in lengths:
        parts.append(
            f"IF(length({c}) >= {int(k)}, named_struct({tag}'match', '{PREFIX}', 'key', substring({c}, 1, {int(k)})), NULL)"
        )
    return f"filter(array({', '.join(parts)}), s -> s IS NOT NULL AND s.key IS NOT NULL)"


def lookup_keys(code_col: str, lengths: list[int]) -> Column:
    """Array of (match, key) structs under which a record code is looked up."""
    return F.expr(lookup_keys_sql(code_col, lengths))


def may_match(code_col: str, entries: list[tuple[str, str]]) -> Column | None:
    """A filter that every matching record passes and that a Parquet scan can push down.

    ``entries`` are (match, code) pairs.  Of many codes only their first
    characters are tested, so that the filter stays short; the exact match
    follows in the join.  None if nothing can be ruled out.
    """
    starts = {code for match, code in entries if match == PREFIX and code is not None}
    exact = {code for match, code in entries if match == EXACT and code is not None}
    while len(starts) + len(exact) > MAX_FILTER_CODES:
        width = max(map(len, starts | exact)) - 1
        starts, exact = {code[:width] for code in starts | exact}, set()
    if "" in starts:
        return None
    # One SQL text, as building the tests one by one takes many calls into Spark.
    column = _quoted(code_col)
    tests = [
        f"startswith({column}, {sql_literal(p)})" for p in sorted(starts) if not any(p[:k] in starts for k in range(1, len(p)))
    ]
    if exact:
        tests.append(f"{column} IN ({', '.join(map(sql_literal, sorted(exact)))})")
    return F.expr(" OR ".join(tests) or "false")


def _hint(lookup: CodeLookup, df: DataFrame) -> DataFrame:
    return F.broadcast(df) if lookup.is_local else df


def match_codes(
    records: DataFrame,
    code_col: str,
    source: str,
    lookup: CodeLookup,
    concepts: list[str] | None = None,
) -> DataFrame:
    """Rows of ``records`` that match a concept of ``source``, plus a ``concept`` column.

    One output row per (input row, matching concept); repeated input rows give
    repeated output rows.  Null codes never match.
    """
    lengths = lookup.prefix_lengths([source], concepts)
    cl = lookup.frame([source], concepts).select(
        F.col("match").alias("_m"), F.col("code").alias("_k"), "concept"
    )
    known = lookup.entries([source], concepts)
    possible = may_match(code_col, known) if known is not None else None
    if possible is not None:
        records = records.filter(possible)
    keyed = records.withColumn("_key", F.explode(lookup_keys(code_col, lengths)))
    joined = keyed.join(
        _hint(lookup, cl),
        (F.col("_key.match") == F.col("_m")) & (F.col("_key.key") == F.col("_k")),
        "inner",
    )
    return joined.drop("_key", "_m", "_k")


def rows_matching_any_column(
    records: DataFrame,
    column_sources: dict[str, str],
    lookup: CodeLookup,
    concept: str,
) -> DataFrame:
    """Rows of ``records`` where at least one listed column matches ``concept``.

    ``column_sources`` maps each code column to the code-list source whose
    entries apply to it (different columns may use different lists).  The
    result holds one row per matching (row, column, entry), so callers reduce
    it to the grain they need -- for example ``distinct`` on person and date.
    """
    sources = sorted(set(column_sources.values()))
    per_column = [
        lookup_keys_sql(col, lookup.prefix_lengths([src], [concept]), src)
        for col, src in column_sources.items()
    ]
    keys = F.expr(f"concat({', '.join(per_column)})")
    cl = lookup.frame(sources, [concept]).select(
        F.col("source").alias("_s"), F.col("match").alias("_m"), F.col("code").alias("_k")
    )
    if lookup.is_local:
        possible = [may_match(col, lookup.entries([src], [concept])) for col, src in column_sources.items()]
        if all(p is not None for p in possible):
            records = records.filter(reduce(or_, possible))
    keyed = records.withColumn("_key", F.explode(keys))
    joined = keyed.join(
        _hint(lookup, cl),
        (F.col("_key.source") == F.col("_s"))
        & (F.col("_key.match") == F.col("_m"))
        & (F.col("_key.key") == F.col("_k")),
        "inner",
    )
    return joined.drop("_key", "_s", "_m", "_k")
