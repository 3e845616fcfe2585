"""Follow-up begin, end and time to event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import date_lit


def follow_up(
    df: DataFrame,
    begin_col: str | Column,
    start: str = "2019-01-01",
    end: str = "2022-12-31",
    event_col: str = "outcome_var",
    event_date_col: str = "saa_event",
    censor_at_other_death: bool = False,
    death_flag_col: str = "dead",
    death_date_col: str = "death_date",
) -> DataFrame:
    """Add ``begin``, ``end`` and ``time_to_event`` (days, may be negative).

    begin: the ``begin_col`` date (a column name or expression) when the person has the event and that date
    is after ``start``, else ``start``.  end: the event date when the event
    happened before ``end``, else ``end``; NULL when the event is recorded
    without a date.  With ``censor_at_other_death`` a death from another cause
    before ``end`` also ends follow-up.
    """
    s, e = date_lit(start), date_lit(end)
    has_event = F.col(event_col) == 1
    b = F.col(begin_col) if isinstance(begin_col, str) else begin_col
    begin = F.when(has_event & (b > s), b).otherwise(s)
    ev_dt = F.col(event_date_col)
    end_expr = F.when(has_event & ev_dt.isNull(), F.lit(None).cast("date")).when(
        has_event & (ev_dt < e), ev_dt
    )
    if censor_at_other_death:
        d = F.col(death_date_col)
        end_expr = end_expr.when(
            (F.col(death_flag_col) == 1) & ~has_event & (d < e), d
        )
    end_expr = end_expr.otherwise(e)
    return (
        df.withColumn("begin", begin)
        .withColumn("end", end_expr)
        .withColumn("time_to_event", F.datediff(F.col("end"), F.col("begin")).cast("int"))
    )
