"""Positions of all matches of patterns in whole texts, with built-in functions only.

Spark returns matched strings but not where they stand.  The lengths of the matches and of the texts
between them give the positions, counted in code points.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"


class Kind(NamedTuple):
    """A pattern, a text that every match contains ('' if there is none) and a check of each match."""

    pattern: str
    needs: str
    holds: Callable[[Column], Column]


def add_spans(df: DataFrame, text: str, kinds: Mapping[str, Kind]) -> DataFrame:
    """Add for each kind a column of its name with the spans of its matches, leftmost first.

    Matches that fail the kind's check are dropped without looking for others inside them.  ``rank`` is
    the kind's place in ``kinds``, so sorted spans are ordered by start, then kind.  A null text has no spans.
    """
    for rank, (name, kind) in enumerate(kinds.items()):
        there = F.col(text).contains(kind.needs) if kind.needs else F.col(text).isNotNull()
        found = F.when(there, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
        df = df.withColumn("_found", F.coalesce(found, F.expr("cast(array() as array<string>)")))
        gaps = F.when(F.size("_found") > 0, F.transform(F.split(text, kind.pattern, -1), F.char_length))
        df = df.withColumn("_gaps", F.coalesce(gaps, F.expr("cast(array() as array<int>)")))
        df = df.withColumn("_starts", F.aggregate(
            F.arrays_zip("_gaps", "_found"),
            F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("all")),
            lambda s, x: F.struct(
                (s["at"] + x["_gaps"] + F.coalesce(F.char_length(x["_found"]), F.lit(0))).alias("at"),
                F.concat(s["all"], F.array(s["at"] + x["_gaps"])).alias("all"),
            ),
            lambda s: s["all"],
        ))
        spans = F.zip_with("_found", F.slice("_starts", 1, F.size("_found")), lambda value, start: F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.char_length(value)).alias("end"),
            F.lit(name).alias("kind"), value.alias("value"),
        ))
        df = df.withColumn(name, F.filter(spans, lambda s: F.coalesce(kind.holds(s["value"]), F.lit(False))))
    return df.drop("_found", "_gaps", "_starts")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
