"""Long-to-wide reports whose columns are ranked by their latest value.

A report is built per release (or per office): the latest month is the greatest month of that
release's long table; the series at that month, less the excluded codes, are ranked by index value
(descending, missing last, ties by code), and two pinned labels frame the ranking.  The pivot is
strict: a label repeated within a month makes the release's report impossible, and such releases
are listed with a reason instead of failing the whole run.

``ReportFrame`` computes the per-key facts once (latest month and pin presence in one
aggregation, the rows at the latest month in one join), and the rejects, ranking and pivot are
all derived from those.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.functions import label_column_name, month_label
from pricegrid.layouts import ReportSpec
from pricegrid.operators.series import Lookup
from pricegrid.operators.skew import spread_join


def report_labels(spec: ReportSpec, lookup: Lookup) -> list[str]:
    """Every label a report may show, in display order: first pin, lookup order, last pin."""
    middle = [r[2] for r in lookup.rows if r[0] not in spec.exclude and r[2] not in (spec.first, spec.last)]
    return [spec.first, *middle, spec.last]


def report_columns(spec: ReportSpec, lookup: Lookup) -> dict[str, str]:
    """Report label to wide column name, in display order."""
    return {lab: label_column_name(lab) for lab in report_labels(spec, lookup)}


class ReportFrame:
    """One wide report over a long table with columns ``key``, ``label``, ``code``, ``date_month``, ``cpi_index``."""

    def __init__(self, long: DataFrame, spec: ReportSpec, lookup: Lookup, key: str, label: str, code: str):
        self.long, self.spec, self.lookup = long, spec, lookup
        self.key, self.label, self.code = key, label, code

    @cached_property
    def per_key(self) -> DataFrame:
        """Latest month and presence of each pin, one aggregation over the long table."""
        lab = F.col(self.label)
        return self.long.groupBy(self.key).agg(
            F.max("date_month").alias("_latest"),
            F.coalesce(F.max(lab == self.spec.first), F.lit(False)).alias("_has_first"),
            F.coalesce(F.max(lab == self.spec.last), F.lit(False)).alias("_has_last"),
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Rows at the key's latest month whose code is not excluded."""
        latest = self.per_key.select(self.key, "_latest")
        spread = [self.code, "date_month"]
        at_latest = spread_join(self.long, latest, [self.key], spread).filter(F.col("date_month") == F.col("_latest"))
        return at_latest.filter(~F.col(self.code).isin(list(self.spec.exclude))).drop("_latest")

    @cached_property
    def rejects(self) -> DataFrame:
        """(report, key, reason): ``duplicate_label``, ``missing_pin`` or ``unlabelled_ranked``."""
        k = self.key
        dup = (
            self.long.filter(F.col(self.label).isNotNull())
            .groupBy(k, self.label, "date_month")
            .count()
            .filter(F.col("count") > 1)
            .select(k, F.lit("duplicate_label").alias("reason"))
        )
        missing = self.per_key.filter(~F.col("_has_first") | ~F.col("_has_last")).select(
            k, F.lit("missing_pin").alias("reason")
        )
        unlabelled = self.candidates.filter(F.col(self.label).isNull()).select(k, F.lit("unlabelled_ranked").alias("reason"))
        out = dup.unionByName(missing).unionByName(unlabelled).distinct()
        return out.select(F.lit(self.spec.name).alias("report"), k, "reason")

    @cached_property
    def rejected_keys(self) -> DataFrame:
        return self.rejects.select(self.key).distinct()

    @cached_property
    def rank(self) -> DataFrame:
        """(key, position, label, code): first pin, ranked series, last pin; rejected keys give no rows."""
        k = self.key
        w = Window.partitionBy(k).orderBy(F.col("cpi_index").desc_nulls_last(), F.col(self.code).asc())
        # Rejected keys go first: a key that survives has at most one candidate per label, so
        # no window partition is larger than the lookup, however many rows a release holds.
        accepted = self.per_key.select(k).join(self.rejected_keys, k, "left_anti")
        ranked = spread_join(self.candidates, accepted, [k], [self.code]).select(
            k, (F.row_number().over(w) + 1).cast("int").alias("position"),
            F.col(self.label).alias("label"), F.col(self.code).alias("code"),
        )
        counts = self.per_key.select(k).join(ranked.groupBy(k).agg(F.count(F.lit(1)).alias("_n")), k, "left")
        n = F.coalesce(F.col("_n"), F.lit(0))
        first_code = F.lit(self.lookup.code_of(self.spec.first)).cast("string")
        last_code = F.lit(self.lookup.code_of(self.spec.last)).cast("string")
        first = counts.select(k, F.lit(1).alias("position"), F.lit(self.spec.first).alias("label"), first_code.alias("code"))
        last = counts.select(k, (n + 2).cast("int").alias("position"), F.lit(self.spec.last).alias("label"), last_code.alias("code"))
        pins = first.unionByName(last).join(self.rejected_keys, k, "left_anti")
        return pins.unionByName(ranked)

    @cached_property
    def wide(self) -> DataFrame:
        """One row per (key, month) with a column per label; a label outside the key's ranking is null.

        The label list is known from the lookup, so the pivot has fixed columns and needs no extra pass.
        """
        k = self.key
        labels = report_labels(self.spec, self.lookup)
        listed = self.rank.select(k, F.col("label").alias(self.label), F.lit(True).alias("_listed"))
        # Every key has a status row, so an inner join keeps all rows of accepted keys; a key with
        # very many rows is spread over many tasks on the way.
        status = self.per_key.select(k).join(
            self.rejected_keys.withColumn("_rejected", F.lit(True)), k, "left"
        )
        rows = spread_join(
            self.long.select(k, "date_month", self.label, self.code, "cpi_index"), status, [k], [self.code, "date_month"]
        ).filter(F.col("_rejected").isNull()).drop("_rejected", self.code)
        rows = rows.join(listed, [k, self.label], "left")
        rows = rows.withColumn("_col", F.when(F.col("_listed"), F.col(self.label)))
        wide = rows.groupBy(k, "date_month").pivot("_col", labels).agg(F.first("cpi_index"))
        return wide.select(
            k,
            "date_month",
            month_label("date_month").alias("date_label"),
            *[F.col(f"`{lab}`").cast("double").alias(label_column_name(lab)) for lab in labels],
        )


def pivot_duplicates(long: DataFrame, key: str, label: str) -> DataFrame:
    """(key, label, month) groups holding more than one row; null labels are skipped."""
    return (
        long.filter(F.col(label).isNotNull())
        .groupBy(key, label, "date_month")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def last_months(wide: DataFrame, key: str, n: int = 12) -> DataFrame:
    """Rows of the ``n`` most recent months of each key."""
    w = Window.partitionBy(key).orderBy(F.col("date_month").desc())
    return wide.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
