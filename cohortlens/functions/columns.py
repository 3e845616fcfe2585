"""Column expressions with the NULL rules cohort code needs.

All helpers return plain Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: str | _dt.date) -> Column:
    """A DATE literal from ``YYYY-MM-DD`` text or a ``datetime.date``."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def gender_binary(gndr_cd: str | Column) -> Column:
    """Gender code to 0/1: code 1 gives 0, any other known code gives 1, NULL stays NULL."""
    c = col_(gndr_cd)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c == 1, 0).otherwise(1).cast("int")


def year_difference(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-year difference ``year(later) - year(earlier)`` (not birthday exact)."""
    return (F.year(col_(later)) - F.year(col_(earlier))).cast("int")


def label(c: str | Column, mapping: dict, unknown: str | None = None) -> Column:
    """Recode values to display labels; NULL (and unmapped values) get ``unknown``."""
    c = col_(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(F.lit(unknown))
