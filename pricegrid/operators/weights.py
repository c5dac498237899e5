"""How much each group weighs in an all-items index, estimated from the printed figures alone.

The weights are not negative, sum to 1 and leave the least squared error between the all-items index and the
weighted groups.  With weights that sum to 1 the error of a month is the weighted sum of the gaps between the total
and each group, so the sums of products of these gaps hold all that is needed.  They are
gathered in one aggregation; what is left per office is a small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.session import ship_package


def lightest_mix(gaps: np.ndarray) -> np.ndarray:
    """Weights ``w`` (none negative, sum 1) with the least ``w @ gaps @ w``, for a matrix of sums of products.

    Groups enter one at a time, the one that lowers the error most; whenever the best mix of those present would
    give one a negative weight, that one leaves.
    """
    n = len(gaps)
    scale = max(np.trace(gaps) / n, 1e-300)
    # A trace of the identity keeps the solution unique when there are fewer months than groups.
    square = gaps / scale + 1e-9 * np.eye(n)
    weights = np.zeros(n)
    weights[np.argmin(np.diag(square))] = 1
    for _ in range(50 * n):
        slope = square @ weights
        entering = int(np.argmin(slope))
        if slope[entering] >= weights @ slope * (1 - 1e-9) - 1e-15:
            break
        inside = weights > 0
        inside[entering] = True
        while True:
            best = np.zeros(n)
            best[inside] = np.linalg.solve(square[np.ix_(inside, inside)], np.ones(inside.sum()))
            best /= best.sum()
            if (best[inside] > 0).all():
                weights = best
                break
            falling = inside & (best <= 0)
            step = (weights[falling] / (weights[falling] - best[falling])).min() if (weights[falling] > 0).all() else 0.0
            weights = np.where(inside, weights + step * (best - weights), 0)
            inside &= ~(falling & (weights <= 1e-12))
            weights = np.where(inside, np.maximum(weights, 0), 0)
    return weights / weights.sum()


def total_weights(months: DataFrame, keys: Sequence[str], total: str, groups: Sequence[str]) -> DataFrame:
    """``keys``, ``code``, ``weight``, ``n_months`` and ``rmse`` for each of ``groups`` in ``total``.

    ``months(*keys, code, date_month, cpi_index)`` has one row per code and month.  Only months in which the total and
    all groups have an index count; keys without such a month give no rows.
    """
    wanted = [total, *groups]
    index = months.where(F.col("code").isin(wanted) & F.col("cpi_index").isNotNull())
    columns = [F.max(F.when(F.col("code") == code, F.col("cpi_index"))).alias(f"x{i}") for i, code in enumerate(wanted)]
    wide = index.groupBy(*keys, "date_month").agg(*columns).dropna(subset=[f"x{i}" for i in range(len(wanted))])
    gap = [F.col("x0") - F.col(f"x{i}") for i in range(1, len(wanted))]
    products = F.array(*(a * b for i, a in enumerate(gap) for b in gap[i:]))
    flat = wide.select(*keys, F.posexplode(products).alias("at", "product")).groupBy(*keys, "at").agg(F.sum("product").alias("sum"), F.count("*").alias("n_months"))
    per_key = flat.groupBy(*keys, "n_months").agg(F.array_sort(F.collect_list(F.struct("at", "sum"))).alias("sums"))
    per_key = per_key.withColumn("sums", F.col("sums.sum"))
    upper = np.triu_indices(len(groups))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved, errors = [], []
            for n, sums in zip(batch["n_months"].to_pylist(), batch["sums"].to_pylist(), strict=True):
                gaps = np.zeros((len(groups), len(groups)))
                gaps[upper] = sums
                gaps = gaps + np.triu(gaps, 1).T
                weights = lightest_mix(gaps)
                solved.append(weights.tolist())
                errors.append(float(max(weights @ gaps @ weights, 0) / n) ** 0.5)
            kept = [batch[k] for k in (*keys, "n_months")]
            yield pa.record_batch([*kept, pa.array(errors, pa.float64()), pa.array(solved, pa.list_(pa.float64()))], names=[*keys, "n_months", "rmse", "weights"])

    ship_package(months.sparkSession)
    types = dict(per_key.dtypes)
    solved = per_key.mapInArrow(solve, ", ".join(f"{k} {types[k]}" for k in keys) + ", n_months long, rmse double, weights array<double>")
    pairs = F.arrays_zip(F.array(*map(F.lit, groups)).alias("code"), F.col("weights").alias("weight"))
    return solved.select(*keys, F.inline(pairs).alias("code", "weight"), "n_months", "rmse")
