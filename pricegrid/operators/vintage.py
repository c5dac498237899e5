"""Vintages of office feeds: every release repeats recent months and may revise them.

The current value of an observation (office, panel, code, name, month) comes from its newest
release; within a release the latest arrival wins, then the greater index and percent change
(nulls lowest).  Winning is a ``max`` over a struct, so it is combined map-side, indifferent to
arrival order and to repeated rows, and the same function merges new rows into an existing
current table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.functions import normalize_code

SERIES = ["office", "panel", "code", "name"]
OBS_KEY = [*SERIES, "date_month"]
VINTAGE_COLS = [*OBS_KEY, "release_month", "received_at", "cpi_index", "pct_change"]


def clean_obs(obs: DataFrame) -> DataFrame:
    """Feed rows with a code, the code losing one trailing ``.0``; names are kept exactly."""
    return obs.filter(F.col("code").isNotNull()).withColumn("code", normalize_code(F.col("code")))


def current_vintage(obs: DataFrame) -> DataFrame:
    """One current row per observation key from cleaned feed rows or an earlier current table."""
    win = F.max(F.struct("release_month", "received_at", "cpi_index", "pct_change")).alias("_w")
    return obs.groupBy(*OBS_KEY).agg(win).select(*OBS_KEY, "_w.*").select(*VINTAGE_COLS)


def merge_current(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert of raw feed rows into a current table: the winner of old and new per key."""
    fresh = clean_obs(new_rows).select(*VINTAGE_COLS)
    return current_vintage(fresh if current is None else current.select(*VINTAGE_COLS).unionByName(fresh))


def as_known(obs: DataFrame) -> DataFrame:
    """Every value that was ever current, with the time from which and until which it was (null: still is).

    A row that arrives replaces the current one only if it wins against all that arrived before.  Rows that change neither
    index nor percent change open no new span.
    """
    arrivals = Window.partitionBy(*OBS_KEY).orderBy("received_at")
    win = F.max(F.struct("release_month", "received_at", "cpi_index", "pct_change"))
    known = clean_obs(obs).groupBy(*OBS_KEY, "received_at").agg(win.alias("_w"))
    known = known.withColumn("_w", F.max("_w").over(arrivals)).withColumn("_value", F.struct("_w.cpi_index", "_w.pct_change"))
    before = F.lag("_value").over(arrivals)
    spans = known.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("_value"))).filter("_new")
    return spans.select(
        *OBS_KEY, F.col("received_at").alias("valid_from"), F.lead("received_at").over(arrivals).alias("valid_to"),
        "_w.release_month", "_w.cpi_index", "_w.pct_change",
    )


def known_at(spans: DataFrame, time: Column) -> DataFrame:
    """The rows of ``as_known`` that were current at ``time``."""
    return spans.filter((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def revisions(obs: DataFrame) -> DataFrame:
    """Observations seen in two or more releases, with first and latest value and the change.

    The rows are hashed once by observation key; both aggregations then run in that partitioning.
    """
    by_key = clean_obs(obs).repartition(*OBS_KEY)
    per_release = by_key.groupBy(*OBS_KEY, "release_month").agg(
        F.max(F.struct("received_at", "cpi_index", "pct_change")).alias("_w")
    )
    per_key = per_release.groupBy(*OBS_KEY).agg(
        F.count(F.lit(1)).alias("n_releases"),
        F.min(F.struct("release_month", F.col("_w.cpi_index").alias("v"))).alias("_first"),
        F.max(F.struct("release_month", F.col("_w.cpi_index").alias("v"))).alias("_last"),
    )
    return per_key.filter(F.col("n_releases") >= 2).select(
        *OBS_KEY,
        "n_releases",
        F.col("_first.release_month").alias("first_release"),
        F.col("_first.v").alias("first_value"),
        F.col("_last.release_month").alias("last_release"),
        F.col("_last.v").alias("last_value"),
        (F.col("_last.v") - F.col("_first.v")).alias("change"),
    )


def resend_conflicts(obs: DataFrame) -> DataFrame:
    """Observations sent more than once within one release with different (index, percent) pairs."""
    keys = ["office", "panel", "release_month", "code", "name", "date_month"]
    return (
        clean_obs(obs)
        .groupBy(*keys)
        .agg(
            F.countDistinct(F.struct("cpi_index", "pct_change")).alias("n_versions"),
            F.max(F.struct("received_at", "cpi_index")).alias("_kept"),
        )
        .filter(F.col("n_versions") > 1)
        .select(*keys, "n_versions", F.col("_kept.cpi_index").alias("kept_value"))
    )


def late_releases(obs: DataFrame) -> DataFrame:
    """Releases that began arriving after a newer release of the same office had arrived.

    An office has one release per month, so its list of releases is small and bounded by the
    calendar; each release is compared with that list inside one row, emitting no pairs.
    """
    releases = obs.groupBy("office", "release_month").agg(F.min("received_at").alias("first_received"))
    per_office = releases.groupBy("office").agg(
        F.collect_list(F.struct("release_month", "first_received")).alias("_all")
    )
    overtaking = F.size(
        F.filter(
            F.col("_all"),
            lambda r: (r["release_month"] > F.col("release_month")) & (r["first_received"] < F.col("first_received")),
        )
    )
    return (
        releases.join(per_office, "office")
        .select("office", "release_month", "first_received", overtaking.cast("long").alias("n_overtaking"))
        .filter(F.col("n_overtaking") > 0)
    )


def repeated_rows(obs: DataFrame) -> DataFrame:
    """Feed rows delivered more than once unchanged (all nine columns equal, null equal to null)."""
    cols = obs.columns
    return obs.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def release_coverage(obs: DataFrame) -> DataFrame:
    """Per release: rows, distinct series, months covered, missing values and arrival times."""
    return obs.groupBy("office", "release_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("panel", normalize_code(F.col("code")), "name").alias("n_series"),
        F.min("date_month").alias("first_month"),
        F.max("date_month").alias("last_month"),
        F.count_if(F.col("cpi_index").isNull()).alias("n_null_index"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def inflation(current: DataFrame) -> DataFrame:
    """Percent change of each current index value over one month, over twelve, and since the base (index 100).

    A change is null unless the series has an index other than 0 exactly that many months before.
    """
    month = F.year("date_month") * 12 + F.month("date_month")
    months = Window.partitionBy(*SERIES).orderBy(month)

    def change(months_back: int) -> Column:
        earlier = F.max("cpi_index").over(months.rangeBetween(-months_back, -months_back))
        return 100 * (F.col("cpi_index") / F.nullif(earlier, F.lit(0.0)) - 1)

    return current.filter(F.col("cpi_index").isNotNull()).select(
        *OBS_KEY, "cpi_index", change(1).alias("monthly_change"), change(12).alias("annual_change"),
        (F.col("cpi_index") - 100).alias("since_base"),
    )


def series_per_month(current: DataFrame) -> DataFrame:
    """Distinct series per month.  A current table has one row per series and month, so the
    count is exact, which is within any relative error an estimate would allow."""
    return current.groupBy("date_month").agg(F.count(F.lit(1)).cast("double").alias("approx_series"))
