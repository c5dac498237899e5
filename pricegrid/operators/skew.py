"""Joins that spread every key over several tasks.

A release may hold a large share of all rows (a consolidated workbook of locality series), so a
join keyed by release or sheet could send that share to one task.  ``spread_join`` gives each row of
the large side one of ``PARTS`` sub-keys and copies the small side to all of them.  The small side
has one row per sheet or release, so its copies cost little, and every key is treated alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16


def part_of(spread: Sequence[str | Column], parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(*spread), F.lit(parts)).cast("int")


def spread_join(
    big: DataFrame, small: DataFrame, keys: Sequence[str], spread: Sequence[str | Column], parts: int = PARTS
) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``keys``; rows of a key are spread by ``spread``.

    Rows that have their ``_part`` already keep it, so rows dealt by it before need not travel again.
    """
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    if "_part" in big.columns:
        return big.join(copies, [*keys, "_part"])
    return big.withColumn("_part", part_of(spread, parts)).join(copies, [*keys, "_part"]).drop("_part")
