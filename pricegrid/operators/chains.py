"""Histories of series whose code and name change from one release to the next.

Releases repeat recent months, so a series that was renamed still prints nearly the same figures.  A series that a release
drops and one that it adds are the same if their indexes agree in enough months, and in more than with any other candidate.

1. A run is a series that keeps code and name through consecutive releases.
2. Runs that end are joined with runs that begin in the next release on month and index.
3. Each run looks up the start of its chain through the runs before it, twice as far in every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.operators.vintage import SERIES, clean_obs
from pricegrid.sources.staging import stage

#: Two indexes agree if they differ by at most this much; series need this many such months.
AGREE, LEAST_MONTHS = 0.001, 6
_FEED = ["office", "panel"]


def release_values(obs: DataFrame) -> DataFrame:
    """``series``, ``release_month``, ``date_month``, ``value``: the row that counts of each release."""
    win = F.max(F.struct("received_at", "cpi_index", "pct_change"))
    rows = clean_obs(obs).groupBy(F.struct(*SERIES).alias("series"), "release_month", "date_month").agg(win.alias("_w"))
    return rows.select("series", "release_month", "date_month", F.struct("_w.cpi_index", "_w.pct_change").alias("value"))


def runs(values: DataFrame) -> DataFrame:
    """``run`` (series and number of its first release), ``first_release``, ``last_release`` and ``next_release``, the one after it.

    ``next_release`` is null where the feed ends; ``first_no`` counts the releases of an office and panel from 1.
    """
    feed = F.struct(*(F.col(f"series.{c}").alias(c) for c in _FEED)).alias("feed")
    series = values.select(feed, "series", "release_month").distinct()
    order = Window.partitionBy("feed").orderBy("release_month")
    releases = series.select("feed", "release_month").distinct()
    releases = releases.select(
        F.col("feed").alias("of"), F.col("release_month").alias("month"), F.row_number().over(order).alias("no"), F.lead("release_month").over(order).alias("next")
    )
    numbered = series.join(releases, (F.col("feed") == F.col("of")) & (F.col("release_month") == F.col("month")))
    island = F.col("no") - F.row_number().over(Window.partitionBy("series").orderBy("no"))
    return (
        numbered.withColumn("island", island).groupBy("series", "island")
        .agg(F.min("no").alias("first_no"), F.min("release_month").alias("first_release"), F.max(F.struct("release_month", "next")).alias("last"))
        .select(F.struct("series", "first_no").alias("run"), "first_release", F.col("last.release_month").alias("last_release"), F.col("last.next").alias("next_release"))
    )


def renamed(all_runs: DataFrame, values: DataFrame) -> DataFrame:
    """``(run, before)`` for each run that continues another one under a new code or name."""
    feed = lambda: F.struct(*(F.col(f"run.series.{c}").alias(c) for c in _FEED))

    def printed(some: DataFrame, release: str, run: str, at: Column) -> DataFrame:
        """The indexes that runs had in one release."""
        of = some.select("run", F.col(release).alias("release_month"), at.alias("at"), F.col("run.series").alias("series"))
        rows = of.join(values.where("value.cpi_index is not null"), ["series", "release_month"])
        return rows.select(feed().alias("feed"), "at", F.col("run").alias(run), "date_month", F.col("value.cpi_index").alias(f"{run}_index"))

    ended = printed(all_runs.where("next_release is not null"), "last_release", "before", F.col("next_release"))
    begun = printed(all_runs.where("run.first_no > 1"), "first_release", "after", F.col("first_release"))
    # Equal cells of ten times the allowed difference; an index near the edge of a cell is in two of them.
    cell = lambda x: F.floor(x / (10 * AGREE))
    ended = ended.withColumn("cell", cell(F.col("before_index")))
    near = F.array_distinct(F.array(cell(F.col("after_index") - 2 * AGREE), cell(F.col("after_index") + 2 * AGREE)))
    begun = begun.withColumn("cell", F.explode(near))
    agreeing = ended.join(begun, ["feed", "at", "date_month", "cell"]).where(F.abs(F.col("before_index") - F.col("after_index")) <= AGREE)
    pairs = agreeing.groupBy("before", "after").agg(F.count("*").alias("n"))
    for side in ("before", "after"):
        own = Window.partitionBy(side)
        pairs = pairs.withColumn(f"most_{side}", F.max("n").over(own)).withColumn(f"equal_{side}", F.count("*").over(Window.partitionBy(side, "n")))
    best = (F.col("n") >= LEAST_MONTHS) & (F.col("n") == F.col("most_before")) & (F.col("n") == F.col("most_after"))
    return pairs.where(best & (F.col("equal_before") == 1) & (F.col("equal_after") == 1)).select(F.col("after").alias("run"), "before")


def chain_starts(links: DataFrame) -> DataFrame:
    """``(run, before)`` with ``before`` replaced by the first run of the chain."""
    links = stage(links, "renamed-series")
    while True:
        further = links.select(F.col("run").alias("before"), F.col("before").alias("earlier"))
        links = stage(links.join(further, "before", "left").select("run", F.coalesce("earlier", "before").alias("before"), F.col("earlier").isNotNull().alias("moved")), "renamed-series")
        if links.where("moved").isEmpty():
            return links.select("run", "before")
        links = links.drop("moved")


def continued(obs: DataFrame) -> DataFrame:
    """Every month of every chain under the code and name of its newest release, with the value of the newest release that has the month.

    ``obs`` are raw feed rows.  Rows without a code are left out.  A series that disappears for a release and comes back starts a new chain, unless its
    figures link it with what the release before printed.
    """
    values = stage(release_values(obs), "release-values")
    all_runs = stage(runs(values), "series-runs")
    starts = chain_starts(renamed(all_runs, values))
    chained = stage(all_runs.join(starts, "run", "left").select("run", "first_release", "last_release", F.coalesce("before", "run").alias("chain")), "series-chains")
    name = F.struct("run.series.code", "run.series.name")
    chains = chained.groupBy("chain").agg(
        F.max_by(name, "last_release").alias("newest"), F.min("first_release").alias("first_release"), F.max("last_release").alias("last_release"),
        F.count_distinct(name).alias("n_names"),
    )
    spans = chained.select(F.col("run.series").alias("series"), "first_release", "last_release", "chain")
    rows = values.join(spans, "series").where(F.col("release_month").between(F.col("first_release"), F.col("last_release")))
    months = rows.groupBy("chain", "date_month").agg(F.max_by("value", "release_month").alias("value"))
    return months.join(chains, "chain").select(
        *(F.col(f"chain.series.{c}").alias(c) for c in _FEED), "newest.code", "newest.name", "first_release", "last_release", "n_names", "date_month", "value.*",
    )
