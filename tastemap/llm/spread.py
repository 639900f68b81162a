"""Joins in which one key may have any share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.words import free_name

#: Parts that the rows of one key are dealt to.
PARTS = 64


def part_of(*columns: str | Column) -> Column:
    """The part of a row, from columns that tell the rows of one key apart."""
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int")


def spread_join(rows: DataFrame, table: DataFrame, keys: list[str], by: str, how: str = "inner") -> DataFrame:
    """Join `rows`, of which a key may have any number, with `table`, which has few rows for each key.

    The rows of a key are dealt to parts by the column `by`, and the table's rows are copied to
    those parts that exist. So no task gets all rows of a frequent key, and rare keys are not copied.
    """
    part = free_name(rows, "part", table)
    dealt = rows.withColumn(part, part_of(by))
    copied = dealt.select(*keys, part).distinct().join(table, keys)
    return dealt.join(copied, [*keys, part], how).drop(part)
