"""Column expressions over the words of a text, shared by the DataFrame operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; a null text and one of white space alone have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def free_name(df: DataFrame, name: str, *more: DataFrame) -> str:
    """`name`, or a longer form of it that no column of the given frames has."""
    taken = {c.lower() for frame in (df, *more) for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
