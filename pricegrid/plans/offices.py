"""Jobs over the office feeds (``index_obs``): current vintage, revisions, arrival checks and the
published long and wide panels of each office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.layouts import FOODS_REPORT, GROUPS_REPORT
from pricegrid.operators import chains, phases, series, sketches, vintage, wide
from pricegrid.session import new_work_path
from pricegrid.sources import tables
from pricegrid.sources.current_table import CurrentTable
from pricegrid.sources.sinks import write_csv, write_wide_reports
from pricegrid.sources.staging import stage


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current vintage of every observation, computed from all feed rows."""
    return vintage.current_vintage(vintage.clean_obs(tables.index_obs(spark, data_dir)))


def obs_long_groups_of(current_rows: DataFrame, group_lookup: series.Lookup) -> DataFrame:
    facts = current_rows.filter(F.col("panel") == "groups")
    return series.attach_labels(facts, group_lookup, order_as="label_order").select(
        "office", F.col("code").alias("code_good_service"), F.col("name").alias("name_good_service"),
        "short_name_good_service", "label_order", "date_month", "cpi_index", "pct_change",
    )


def obs_long_foods_of(current_rows: DataFrame, food_lookup: series.Lookup) -> DataFrame:
    foods = series.food_series(
        current_rows.filter(F.col("panel") == "groups"), current_rows.filter(F.col("panel") == "divisions")
    )
    return series.attach_labels(foods, food_lookup).select(
        "office", "panel", F.col("name").alias("name_food"), "short_name_food", F.col("code").alias("code_food"),
        "date_month", "cpi_index", "pct_change",
    )


def _group_lookup(spark: SparkSession, data_dir: str) -> series.Lookup:
    return series.load_lookup(
        tables.group_labels(spark, data_dir), "code_good_service", "name_good_service", "short_name_good_service"
    )


def _food_lookup(spark: SparkSession, data_dir: str) -> series.Lookup:
    return series.load_lookup(tables.food_labels(spark, data_dir), "code_food", "name_food", "short_name_food")


def group_report(long_groups: DataFrame, lookup: series.Lookup) -> wide.ReportFrame:
    cols = ["office", "short_name_good_service", "code_good_service", "date_month", "cpi_index"]
    return wide.ReportFrame(stage(long_groups.select(*cols), "obs_long_groups"), GROUPS_REPORT, lookup, "office",
                            "short_name_good_service", "code_good_service")


def food_report(long_foods: DataFrame, lookup: series.Lookup) -> wide.ReportFrame:
    cols = ["office", "short_name_food", "code_food", "date_month", "cpi_index"]
    return wide.ReportFrame(stage(long_foods.select(*cols), "obs_long_foods"), FOODS_REPORT, lookup, "office",
                            "short_name_food", "code_food")


# jobs ------------------------------------------------------------------------------------------
def obs_current_vintage(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert every feed row into a current table (a fresh one unless ``table`` names one) and return it."""
    store = CurrentTable(spark, table or new_work_path(spark, "current"))
    store.upsert(tables.index_obs(spark, data_dir), vintage.merge_current)
    return read_current(store)


def read_current(store: CurrentTable) -> DataFrame:
    """Rows of a current table; none before its first upsert."""
    rows = store.read()
    if rows is None:
        rows = vintage.merge_current(None, store.spark.createDataFrame([], tables.INDEX_OBS_SCHEMA))
    return rows.select(*vintage.VINTAGE_COLS)


def inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much dearer each series became over a month, over a year and since the base year."""
    return vintage.inflation(current(spark, data_dir))


def inflation_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """When prices of each series began to rise faster or slower: its history in phases of steady monthly change."""
    return phases.phases(inflation_report(spark, data_dir), vintage.SERIES, "date_month", "monthly_change")


def continued_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' whole history under its newest code and name, followed through renamings by its figures."""
    return chains.continued(tables.index_obs(spark, data_dir))


def first_change_quantiles(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Spread of month-on-month changes as first published, over all offices and months of a code.

    ``table`` keeps a summary of each release month, so later runs need to read only new releases.
    """
    table = table or new_work_path(spark, "first_changes")
    first = vintage.clean_obs(tables.index_obs(spark, data_dir).filter(F.col("date_month") == F.col("release_month")))
    sketches.add_deliveries(vintage.current_vintage(first), "release_month", ["panel", "code"], "pct_change", table)
    found = sketches.quantiles(spark, table, ["panel", "code"], [0.1, 0.5, 0.9])
    return found.select("panel", "code", "n_values", "least", "greatest", *(F.col("quantiles")[i].alias(p) for i, p in enumerate(("p10", "p50", "p90"))))


def obs_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that was ever current with the time span in which it was, so that any past report can be reproduced."""
    return vintage.as_known(tables.index_obs(spark, data_dir))


def obs_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.revisions(tables.index_obs(spark, data_dir))


def obs_resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.resend_conflicts(tables.index_obs(spark, data_dir))


def obs_late_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.late_releases(tables.index_obs(spark, data_dir))


def obs_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.repeated_rows(tables.index_obs(spark, data_dir))


def obs_release_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.release_coverage(tables.index_obs(spark, data_dir))


def obs_long_groups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current groups panel of every office, labelled; also written as CSV in display order."""
    path = out or new_work_path(spark, "obs_long_groups")
    long = obs_long_groups_of(current(spark, data_dir), _group_lookup(spark, data_dir))
    long = stage(long, "obs_long_groups")
    write_csv(long, path, ["office", F.col("label_order").asc_nulls_last(), "date_month", "code_good_service", "name_good_service"])
    return long


def obs_long_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_long_foods_of(current(spark, data_dir), _food_lookup(spark, data_dir))


def obs_wide_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = _group_lookup(spark, data_dir)
    return group_report(obs_long_groups_of(current(spark, data_dir), lookup), lookup).wide


def obs_wide_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = _food_lookup(spark, data_dir)
    return food_report(obs_long_foods_of(current(spark, data_dir), lookup), lookup).wide


def obs_pct_check(spark: SparkSession, data_dir: str, max_gap: float = 0.1) -> DataFrame:
    with_prev = series.previous_month_value(current(spark, data_dir), vintage.SERIES)
    return series.flag_pct_disagreement(with_prev, max_gap).select(
        *vintage.SERIES, "date_month", "prev_index", "cpi_index", "pct_change", "implied"
    )


def obs_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of month-on-month changes across offices: approximate deciles and median per code and month."""
    q = F.percentile_approx("pct_change", [0.1, 0.5, 0.9], 10000)
    return (
        current(spark, data_dir)
        .filter(F.col("pct_change").isNotNull())
        .groupBy("panel", "code", "date_month")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select("panel", "code", "date_month", "n_values", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )


def obs_series_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage.series_per_month(current(spark, data_dir))


def publish_office_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One run: upsert the current table, then write long groups, long foods and both wide reports.

    Returns one row per written table with its path and row count.
    """
    root = out or new_work_path(spark, "office_tables")
    store = CurrentTable(spark, f"{root}/current")
    store.upsert(tables.index_obs(spark, data_dir), vintage.merge_current)
    cur = read_current(store)
    groups_lookup, foods_lookup = _group_lookup(spark, data_dir), _food_lookup(spark, data_dir)
    long_g = stage(obs_long_groups_of(cur, groups_lookup), "obs_long_groups")
    long_f = stage(obs_long_foods_of(cur, foods_lookup), "obs_long_foods")
    write_csv(long_g, f"{root}/long_groups", ["office", F.col("label_order").asc_nulls_last(), "date_month", "code_good_service"])
    write_csv(long_f, f"{root}/long_foods", ["office", "code_food", "date_month", "panel", "name_food"])
    summary = [("current", f"{root}/current", cur), ("long_groups", f"{root}/long_groups", long_g),
               ("long_foods", f"{root}/long_foods", long_f)]
    for name, rep in (("groups", group_report(long_g, groups_lookup)), ("foods", food_report(long_f, foods_lookup))):
        table = stage(rep.wide, f"obs_wide_{name}")
        rank = stage(rep.rank, f"obs_rank_{name}")
        write_wide_reports(table, rank, "office", wide.report_columns(rep.spec, rep.lookup), f"{root}/wide_{name}")
        rep.rejects.write.mode("overwrite").parquet(f"{root}/wide_{name}_rejects")
        summary.append((f"wide_{name}", f"{root}/wide_{name}", table))
    parts = [df.groupBy().count().select(F.lit(n).alias("table"), F.lit(p).alias("path"), F.col("count").alias("rows"))
             for n, p, df in summary]
    out_df = parts[0]
    for part in parts[1:]:
        out_df = out_df.unionByName(part)
    return out_df
