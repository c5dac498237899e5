"""Jobs over decoded release sheets: the ``sheet_rows`` table plus the two label lookups.

Every job has the form ``job(spark, data_dir) -> DataFrame``.  Jobs that publish a table also write
it (CSV for long tables, one CSV per release for wide reports) under a fresh folder of the shared
work root, or under ``out`` when given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.layouts import DATA_SHEETS
from pricegrid.operators import grid, series, wide
from pricegrid.plans.panels import (
    ReleasePanels,
    lookup_check as _lookup_check,
)
from pricegrid.session import new_work_path
from pricegrid.sources import tables
from pricegrid.sources.lookups import read_lookup_csv
from pricegrid.sources.sinks import write_csv, write_wide_reports
from pricegrid.sources.staging import stage

DATA_SHEET_NAMES = [layout.sheet for layout in DATA_SHEETS]


def panels(spark: SparkSession, data_dir: str, group_csv: str | None = None, food_csv: str | None = None) -> ReleasePanels:
    """Release tables over the data folder; label lookups may come from CSV files instead."""
    groups = ["code_good_service", "name_good_service", "short_name_good_service"]
    foods = ["code_food", "name_food", "short_name_food"]
    return ReleasePanels(
        tables.sheet_rows(spark, data_dir, DATA_SHEET_NAMES),
        read_lookup_csv(spark, group_csv, groups) if group_csv else tables.group_labels(spark, data_dir),
        read_lookup_csv(spark, food_csv, foods) if food_csv else tables.food_labels(spark, data_dir),
    )


# grid and month map ----------------------------------------------------------------------------
def coded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.coded_rows(tables.sheet_rows(spark, data_dir, DATA_SHEET_NAMES))


def header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).headers


def month_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.month_tokens(panels(spark, data_dir).headers)


def month_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).months


def rejected_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).rejected_month_columns


def sheets_without_months(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panels(spark, data_dir)
    return grid.sheets_without_months(p.rows, p.months)


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.missing_months(panels(spark, data_dir).months)


def long_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).panel


def invalid_value_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).invalid_value_cells


def grid_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.grid_repeats(tables.sheet_rows(spark, data_dir))


# published long tables -------------------------------------------------------------------------
def _published(table: DataFrame, path: str, order: list) -> DataFrame:
    """Write a table as ordered CSV and return its rows as they were before they became text."""
    table = stage(table, "published")
    write_csv(table, path, order)
    return table


def publish_long_divisions(p: ReleasePanels, path: str) -> DataFrame:
    return _published(p.long_divisions, path, ["source", "code_good_service", "date_month", "index_col", "row_idx"])


def publish_long_groups(p: ReleasePanels, path: str) -> DataFrame:
    order = ["source", F.col("label_order").asc_nulls_last(), "date_month", "code_good_service", "row_idx", "index_col"]
    return _published(p.long_groups, path, order)


def publish_long_foods(p: ReleasePanels, path: str) -> DataFrame:
    return _published(p.long_foods, path, ["source", "code_food", "date_month", "sheet", "row_idx", "index_col"])


def publish_wide(p: ReleasePanels, report: str, path: str) -> DataFrame:
    """Write one report per release in its rank order; returns the wide table.

    The rejected releases, the rankings and the wide table are each written once to the work
    folder, so the pivot, the per-release writer and the caller all read finished tables.
    """
    frame = p.report(report)
    frame.rejected_keys = stage(frame.rejected_keys, f"{report}_rejected")
    frame.rank = stage(frame.rank, f"{report}_rank")
    table = stage(frame.wide, f"{report}_wide")
    write_wide_reports(table, frame.rank, "source", p.report_columns(report), path)
    return table


def long_divisions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The divisions sheet of every release as a long table, also written as CSV."""
    return publish_long_divisions(panels(spark, data_dir), out or new_work_path(spark, "long_divisions"))


def long_groups(spark: SparkSession, data_dir: str, out: str | None = None, labels: str | None = None) -> DataFrame:
    """The groups sheet of every release, labelled and in display order, also written as CSV."""
    return publish_long_groups(panels(spark, data_dir, group_csv=labels), out or new_work_path(spark, "long_groups"))


def long_foods(spark: SparkSession, data_dir: str, out: str | None = None, labels: str | None = None) -> DataFrame:
    """Food total plus four-character food series of every release, also written as CSV."""
    return publish_long_foods(panels(spark, data_dir, food_csv=labels), out or new_work_path(spark, "long_foods"))


def wide_groups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return publish_wide(panels(spark, data_dir), "groups", out or new_work_path(spark, "wide_groups"))


def wide_foods(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return publish_wide(panels(spark, data_dir), "foods", out or new_work_path(spark, "wide_foods"))


# previews --------------------------------------------------------------------------------------
def latest_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).latest_per_group


def latest_per_division_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).latest_per_division_name


def last_ten_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).last_ten_divisions


def latest_per_food(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).latest_per_food


def last_twelve_months_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.last_months(panels(spark, data_dir).wide("groups"), "source", 12)


def last_twelve_months_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.last_months(panels(spark, data_dir).wide("foods"), "source", 12)


# catalogs and checks ---------------------------------------------------------------------------
def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).latest_month


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).series_catalog


def unlabelled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).unlabelled_series


def label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For series that lost their label to a changed spelling: the label of the same code."""
    return panels(spark, data_dir).label_suggestions


def annual_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean index of every series row next to the average that its sheet prints."""
    return panels(spark, data_dir).annual_averages


def shifted_sheet_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of data sheets that the long panel lacks because their layout sits lower than stated."""
    return panels(spark, data_dir).shifted_panel


def moved_layout_panel(rows: DataFrame) -> DataFrame:
    """Series of data sheets whose rows and columns have moved, from ``rows(source, sheet, row_idx, cells)``."""
    panel = grid.panel_of_any_layout(stage(grid.data_sheet_rows(rows), "moved_sheets"))
    return panel.select("source", "sheet", "code", "name", "date_month", "cpi_index", "pct_change")


def code_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.code_levels(panels(spark, data_dir).division_codes)


def hierarchy_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hierarchy_orphans(panels(spark, data_dir).division_codes)


def pct_change_check(spark: SparkSession, data_dir: str, max_gap: float = 0.1) -> DataFrame:
    return panels(spark, data_dir).pct_change_check(max_gap)


def parent_index_check(spark: SparkSession, data_dir: str, max_gap: float = 0.105) -> DataFrame:
    """Published totals outside the range of the series that they are made of."""
    p = panels(spark, data_dir)
    p.panel = stage(p.panel, "release_panel")
    return p.parent_index_check(max_gap)


def label_csv_coverage(spark: SparkSession, data_dir: str, group_csv: str, food_csv: str) -> DataFrame:
    """How many releases each line of two label files serves; lines that serve none are misspelt or out of date."""
    return panels(spark, data_dir, group_csv, food_csv).label_coverage()


def division_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).division_index_quantiles


def rank_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).rank("groups")


def rank_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).rank("foods")


def wide_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).all_rejects


def pivot_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(spark, data_dir).pivot_duplicates


def sheet_agreement(spark: SparkSession, data_dir: str, max_gap: float = 0.01) -> DataFrame:
    """Codes published on both data sheets of a release (all items, the major groups) whose
    index differs between the sheets by more than ``max_gap`` points in some month."""
    return panels(spark, data_dir).sheet_agreement(max_gap)


def release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    p = ReleasePanels(
        tables.sheet_rows(spark, data_dir), tables.group_labels(spark, data_dir), tables.food_labels(spark, data_dir)
    )
    return p.release_health


def lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lookup_check(tables.group_labels(spark, data_dir), tables.food_labels(spark, data_dir))
