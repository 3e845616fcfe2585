"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
#: A word, as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"

UPPER_A_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def named(column: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + column.replace("`", "``") + "`")


def carried(df: DataFrame, *made: str) -> list[str]:
    """The input columns an operator passes on: those whose names it does not give to its own results."""
    taken = {m.lower() for m in made}
    return [c for c in df.columns if c.lower() not in taken]


def unused(df: DataFrame, name: str) -> str:
    """A name for a passing column that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def text_or_empty(column: str) -> Column:
    return F.coalesce(named(column), F.lit(""))


def lower_a_z(text: Column) -> Column:
    """Lower-case the letters A-Z only."""
    return F.translate(text, UPPER_A_Z, UPPER_A_Z.lower())


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def using(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text as an array; one empty word if there is none."""
    return F.split(F.btrim(text, F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+")
