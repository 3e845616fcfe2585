"""Render logged conversations as training text, without the snapshots of longer ones.

Chat systems often log a conversation again after every turn, so the log
holds each conversation many times, growing.  A rolling hash of the turns so
far gives every prefix of every conversation a fingerprint.  A conversation
whose own fingerprint is that of a shorter prefix of another one is a
snapshot; only conversations without a longer one are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import text_or_empty

#: Markers around a rendered turn, as the ChatML format has them.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _plain(text: str) -> Column:
    """A role or text in which no marker stands: a space breaks it up."""
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "< |")


def _turn_hash(salt: int, place: str | Column) -> Column:
    return F.xxhash64(F.lit(salt), place, "said").cast("decimal(38,0)")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, with the rolling hash up to each.

    A repeated row (same turn, role and text) counts once.  Null turns come last,
    turns with equal numbers in the order of their role and text.  Columns:
    conv_id, role, text, place (from 1), prefix_hash, is_last.
    """
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.lower(text_or_empty("role")).alias("role"), text_or_empty("text").alias("text")
    ).withColumn("said", F.struct(F.xxhash64("role", "text").alias("a"), F.hash("text", "role").alias("b")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    same = F.lag(F.struct("turn", "role", "said")).over(order).eqNullSafe(F.struct("turn", "role", "said"))
    # Each turn's hash covers its place, so that the running sum tells orders apart.
    return (
        rows.withColumn("repeated", same).filter("NOT repeated")
        .withColumn("place", F.row_number().over(order))
        .withColumn("is_last", F.lead("place").over(order).isNull())
        .withColumn(
            "prefix_hash",
            F.struct(*[F.sum(_turn_hash(salt, "place")).over(so_far).alias(f"h{salt}") for salt in (1, 2)]),
        )
        .select("conv_id", "role", "text", "place", "prefix_hash", "is_last")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``n_equal`` and the rendered ``text``.

    A conversation is dropped when another one begins with all its turns and
    goes on.  Of conversations that are equal throughout, the one with the
    smallest conv_id stays, and n_equal counts them.  ``turns`` has the columns
    conv_id, turn, role and text; further ones are ignored.  Null roles and texts
    are rendered empty.  Markers inside a role or text are broken up, so that a
    turn stays one turn however long or odd its text is.  Turns without a conv_id belong to no conversation and are left out.
    """
    numbered = numbered_turns(turns)
    prefixes = numbered.select("place", "prefix_hash", "is_last", "conv_id")
    longer = prefixes.filter("NOT is_last").select("place", "prefix_hash").distinct()
    maximal = (
        prefixes.filter("is_last")
        .groupBy("place", "prefix_hash").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
        .join(longer, ["place", "prefix_hash"], "left_anti")
        .select("conv_id", "n_equal")
    )
    turn = F.concat(F.lit(TURN_START), F.translate(_plain("role"), "\n", " "), F.lit("\n"), _plain("text"), F.lit(TURN_END))
    return (
        numbered.join(maximal, "conv_id")
        .groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            F.first("n_equal").alias("n_equal"),
            F.array_join(F.sort_array(F.collect_list(F.struct("place", turn.alias("line")))).getField("line"), "").alias("text"),
        )
    )
