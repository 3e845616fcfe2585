"""Quality rules for documents, and verdicts on the hosts they come from.

Rules look at repetition and symbols in a document.  A host whose documents
fail too often is rejected as a whole.  Few documents say little about a host,
so its failure rates are drawn towards what hosts usually have: a beta prior
fitted to the rates of all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import WHITE_SPACE, carried, named, text_or_empty, unused, using, words_of
from cohortlens.session import materialize

SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Documents that the prior of a host's failure rate counts as.
LEAST_PRIOR, MOST_PRIOR = 5.0, 50.0

#: A document fails a rule when its expression is true.
RULES = {
    "short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "n_dup_lines > 0 AND 10 * n_dup_lines > 3 * n_lines",
    "symbols": "10 * n_symbols > n_words",
}


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of five which the text holds twice or more."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    )

    def repeated(h: Column) -> Column:
        # Sorted by hash and then by place, equal windows are neighbours.
        keys = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))

        def places(k: Column) -> Column:
            same = lambda x, i: F.coalesce(x["hash"] == F.get(k, i)["hash"], F.lit(False))
            twice = F.filter(k, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.sort_array(F.transform(twice, lambda x: x["place"]))

        def covered(p: Column) -> Column:
            steps = F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

        return using(using(keys, places), covered)

    none = F.lit(0).cast("long")
    counted = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(repeated(h))
    return F.when(F.size(words) > WINDOW, using(hashes, counted)).otherwise(none)


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words to every row.

    n_lines counts lines with a word, n_dup_lines those equal to an earlier one.
    A null text has none of anything.
    """
    rows = df.select(*[named(c) for c in carried(df, *STATISTICS, "n_lines")])
    body, of_words, of_lines = text_or_empty(text), unused(rows, "of_words"), unused(rows, "of_lines")
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    word_facts = lambda w: F.struct(
        F.when(F.get(w, F.lit(0)) == "", 0).otherwise(F.size(w)).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_window_words(w).alias("n_repeat_words"),
    )
    line_facts = lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
    )
    return (
        rows.select(
            "*",
            using(words_of(body), word_facts).alias(of_words),
            using(lines, line_facts).alias(of_lines),
            F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        )
        .select(*[named(c) for c in rows.columns], f"{of_words}.*", "n_symbols", f"{of_lines}.*")
    )


def host_verdicts(failures: DataFrame, host: str, rules: list[str], most_failing: float) -> DataFrame:
    """One row per host: its shrunk failure rate for each rule, and whether all are at most ``most_failing``.

    ``failures`` has a boolean column for each rule.  The prior of a rule is the
    beta distribution with the mean of the hosts' rates and the variance that is
    left without the chance of few documents.  It weighs as much as 5 to 50
    documents, so that neither one document nor the prior alone decides.
    """
    hosts = failures.groupBy(named(host).alias("host")).agg(
        F.count("*").alias("n"), *[F.count_if(named(r)).alias(r) for r in rules]
    )
    moments = hosts.agg(F.avg(1 / F.col("n")).alias("chance"), *[x for r in rules for x in (
        F.avg(named(r) / F.col("n")).alias(f"{r}_mean"), F.var_pop(named(r) / F.col("n")).alias(f"{r}_var"))]).first()
    rates = []
    for rule in rules:
        mean, var = (moments[f"{rule}_mean"] or 0.0), (moments[f"{rule}_var"] or 0.0)
        spread = var - mean * (1 - mean) * (moments["chance"] or 0.0)
        weight = min(max(mean * (1 - mean) / spread - 1, LEAST_PRIOR), MOST_PRIOR) if spread > 0 else MOST_PRIOR
        rates.append(((named(rule) + mean * weight) / (F.col("n") + weight)).alias(f"{rule}_rate"))
    judged = hosts.select("host", *rates)
    return judged.withColumn("host_kept", F.greatest(F.lit(0.0), *[F.col(f"{r}_rate") for r in rules]) <= most_failing)


def apply_quality_rules(
    df: DataFrame, text: str = "text", host: str = "source", must_pass: tuple[str, ...] = ("short", "repeated_words"),
    most_failing: float = 0.5,
) -> DataFrame:
    """Statistics of every document, ``failed`` (one of the rules in ``must_pass``) and ``kept``.

    A document is kept if it did not fail and its host is not rejected.  A host is
    rejected when its shrunk failure rate for some rule is above ``most_failing``.
    Documents without a host count as one host.  The text column is dropped, the
    other input columns are passed on, repeated rows included; columns with the
    names of the results are replaced.
    """
    rows = df.select(*[named(c) for c in carried(df, "failed", "kept")])
    stats = text_statistics(rows, text).drop(text)
    # The statistics serve both the hosts' rates and the verdicts.
    stats = materialize(stats)
    failures = stats.select(named(host), *[F.expr(rule).alias(name) for name, rule in RULES.items()])
    judged_host, host_kept = unused(stats, "judged_host"), unused(stats, "host_kept")
    verdicts = host_verdicts(failures, host, list(RULES), most_failing).select(
        F.col("host").alias(judged_host), F.col("host_kept").alias(host_kept)
    )
    failed = F.expr(" OR ".join(f"({RULES[name]})" for name in must_pass))
    return (
        stats.join(verdicts, named(host).eqNullSafe(F.col(judged_host)), "left")
        .withColumn("failed", failed)
        .withColumn("kept", ~F.col("failed") & F.col(host_kept))
        .drop(judged_host, host_kept)
    )
