"""Phases of steady change: a series of numbers cut where its level shifts.

A cut is worth it if it lowers the squared deviations from the phases' means by more than what a further phase costs.
The best of all splits is found exactly: the best split of the values from some place on is the best
first phase there, followed by the best split of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.session import ship_package

#: Costs that differ by less than this share of the whole variation are equal; sums of fractions are no more exact.
ROUNDING = 1e-10


def best_split(values: Sequence[float]) -> list[int]:
    """Where the phases of ``values`` start.

    Each phase costs the squared deviations from its mean, and twice the variance of all values times the logarithm of their number.
    Of equally good splits the one with fewer phases counts, then the one whose first differing phase is longer.
    """
    x = np.asarray(values, float)
    n = len(x)
    # Counted from the first value, so that equal values leave no rounding errors; then from the mean, to keep sums small.
    x = x - x[0]
    x = x - x.mean() if x.any() else x
    whole = float(x @ x)
    price, slack = 2 * whole / n * np.log(n), ROUNDING * whole
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    cost, phases, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for start in range(n - 1, -1, -1):
        end = np.arange(start + 1, n + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = np.maximum(spread, 0) + price + cost[end]
        equal = end[total <= total.min() + slack]
        few = equal[phases[equal] == phases[equal].min()]
        ends[start] = few[-1]
        cost[start], phases[start] = total[few[-1] - start - 1], phases[few[-1]] + 1
    starts = [0]
    while ends[starts[-1]] < n:
        starts.append(int(ends[starts[-1]]))
    return starts


def phases(months: DataFrame, keys: Sequence[str], month: str, value: str) -> DataFrame:
    """One row per phase of each series: ``keys``, ``phase`` (from 1), ``first_month``, ``last_month``, ``n_months`` and ``mean_change``.

    ``months`` has one row per series and month; rows without a value are skipped and end no phase.  A series has one value
    a month, so each fits into a row.
    """
    own = months.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col(month).alias("month"), F.col(value).alias("value")))).alias("all"))
    own = own.select(*keys, F.col("all.month").alias("months"), F.col("all.value").alias("values"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = pa.array([best_split(v) for v in batch["values"].to_pylist()], pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns, starts], names=[*batch.schema.names, "starts"])

    ship_package(months.sparkSession)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in own.dtypes)
    found = own.mapInArrow(split, f"{schema}, starts array<int>")
    found = found.select("*", F.posexplode("starts").alias("at", "start"))
    size = F.coalesce(F.get("starts", F.col("at") + 1), F.size("values")) - F.col("start")
    found = found.withColumn("n", size).withColumn("part", F.slice("values", F.col("start") + 1, F.col("n")))
    return found.select(
        *keys, (F.col("at") + 1).alias("phase"), F.get("months", F.col("start")).alias("first_month"),
        F.get("months", F.col("start") + F.col("n") - 1).alias("last_month"), F.col("n").cast("long").alias("n_months"),
        (F.aggregate("part", F.lit(0.0), lambda a, b: a + b) / F.col("n")).alias("mean_change"),
    )
