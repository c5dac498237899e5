"""The chain from positioned sheet rows to the published long and wide tables.

``ReleasePanels`` wires the operators once for a rows DataFrame, whether the rows come from the
``sheet_rows`` table or from workbooks decoded in the same job, so every table shares the same
plan fragments (Spark reuses identical exchanges inside one query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.layouts import ALL_ITEMS_CODE, DIVISIONS, FOODS_REPORT, GROUPS, GROUPS_REPORT
from pricegrid.operators import grid, series, wide
from pricegrid.operators.series import Lookup
from pricegrid.operators.skew import spread_join
from pricegrid.sources.lookups import lookup_problems
from pricegrid.sources.staging import stage

LONG_PANEL_COLS = ["source", "sheet", "row_idx", "index_col", "code", "name", "date_month", "cpi_index", "pct_change"]
LONG_DIVISIONS_COLS = [
    "source", "row_idx", "index_col", "code_good_service", "name_good_service", "date_month", "cpi_index", "pct_change",
]
LONG_GROUPS_COLS = [
    "source", "row_idx", "index_col", "code_good_service", "name_good_service", "short_name_good_service",
    "label_order", "date_month", "cpi_index", "pct_change",
]
LONG_FOODS_COLS = [
    "source", "sheet", "row_idx", "index_col", "name_food", "short_name_food", "code_food", "date_month",
    "cpi_index", "pct_change",
]
LONG_GROUPS_SCHEMA = (
    "source string, row_idx int, index_col int, code_good_service string, name_good_service string, "
    "short_name_good_service string, label_order int, date_month date, cpi_index double, pct_change double"
)


class ReleasePanels:
    """All tables derived from the rows of a set of release workbooks, keyed by ``source``."""

    def __init__(
        self,
        rows: DataFrame,
        group_labels: DataFrame | None = None,
        food_labels: DataFrame | None = None,
        staged: bool = True,
    ):
        """``staged`` writes the long table behind each wide report once, so the several
        aggregations of a report scan a table instead of re-running the unpivot."""
        self.rows = rows
        self.group_labels_df = group_labels
        self.food_labels_df = food_labels
        self.staged = staged
        self._reports: dict[str, wide.ReportFrame] = {}

    # lookups ---------------------------------------------------------------------------------
    @cached_property
    def group_lookup(self) -> Lookup:
        return series.load_lookup(self.group_labels_df, "code_good_service", "name_good_service", "short_name_good_service")

    @cached_property
    def food_lookup(self) -> Lookup:
        return series.load_lookup(self.food_labels_df, "code_food", "name_food", "short_name_food")

    # grid ------------------------------------------------------------------------------------
    @cached_property
    def headers(self) -> DataFrame:
        return grid.header_columns(self.rows)

    @cached_property
    def classified(self) -> DataFrame:
        return grid.classify_columns(self.headers)

    @cached_property
    def months(self) -> DataFrame:
        return grid.month_map(self.classified)

    @cached_property
    def coded(self) -> DataFrame:
        return grid.coded_rows(self.rows, keep_cells=True)

    @cached_property
    def cells(self) -> DataFrame:
        return grid.unpivot_cells(self.coded, self.months)

    @cached_property
    def panel(self) -> DataFrame:
        return grid.long_panel(self.cells).select(*LONG_PANEL_COLS)

    # long tables -----------------------------------------------------------------------------
    def _sheet_panel(self, sheet: str) -> DataFrame:
        return self.panel.filter(F.col("sheet") == sheet)

    @cached_property
    def long_divisions(self) -> DataFrame:
        return self._sheet_panel(DIVISIONS.sheet).select(
            "source", "row_idx", "index_col", F.col("code").alias("code_good_service"),
            F.col("name").alias("name_good_service"), "date_month", "cpi_index", "pct_change",
        )

    @cached_property
    def long_groups(self) -> DataFrame:
        facts = self._sheet_panel(GROUPS.sheet)
        labelled = series.attach_labels(facts, self.group_lookup, order_as="label_order")
        return labelled.select(
            "source", "row_idx", "index_col", F.col("code").alias("code_good_service"),
            F.col("name").alias("name_good_service"), "short_name_good_service", "label_order",
            "date_month", "cpi_index", "pct_change",
        )

    @cached_property
    def long_foods(self) -> DataFrame:
        foods = series.food_series(self._sheet_panel(GROUPS.sheet), self._sheet_panel(DIVISIONS.sheet))
        labelled = series.attach_labels(foods, self.food_lookup)
        return labelled.select(
            "source", "sheet", "row_idx", "index_col", F.col("name").alias("name_food"), "short_name_food",
            F.col("code").alias("code_food"), "date_month", "cpi_index", "pct_change",
        )

    # wide reports ----------------------------------------------------------------------------
    def report(self, name: str) -> wide.ReportFrame:
        """The groups or foods report, built over the staged long table when staging is on."""
        if name not in self._reports:
            if name == "groups":
                long, spec, lookup = self.long_groups, GROUPS_REPORT, self.group_lookup
                label, code = "short_name_good_service", "code_good_service"
            else:
                long, spec, lookup = self.long_foods, FOODS_REPORT, self.food_lookup
                label, code = "short_name_food", "code_food"
            cols = ["source", label, code, "date_month", "cpi_index"]
            long = long.select(*cols)
            if self.staged:
                long = stage(long, f"long_{name}")
            self._reports[name] = wide.ReportFrame(long, spec, lookup, "source", label, code)
        return self._reports[name]

    def rejects(self, report: str) -> DataFrame:
        return self.report(report).rejects

    def rank(self, report: str) -> DataFrame:
        return self.report(report).rank

    def wide(self, report: str) -> DataFrame:
        return self.report(report).wide

    def report_columns(self, report: str) -> dict[str, str]:
        r = self.report(report)
        return wide.report_columns(r.spec, r.lookup)

    @cached_property
    def all_rejects(self) -> DataFrame:
        return self.rejects("groups").unionByName(self.rejects("foods"))

    @cached_property
    def pivot_duplicates(self) -> DataFrame:
        g = wide.pivot_duplicates(self.long_groups, "source", "short_name_good_service").select(
            F.lit("groups").alias("report"), "source", F.col("short_name_good_service").alias("label"), "date_month", "n_rows"
        )
        f = wide.pivot_duplicates(self.long_foods, "source", "short_name_food").select(
            F.lit("foods").alias("report"), "source", F.col("short_name_food").alias("label"), "date_month", "n_rows"
        )
        return g.unionByName(f)

    # previews and checks ---------------------------------------------------------------------
    @cached_property
    def latest_per_group(self) -> DataFrame:
        return series.latest_per_key(
            self.long_groups, ["source", "code_good_service"], ["date_month", "index_col", "row_idx"]
        ).select(
            "source", "row_idx", "index_col", "code_good_service", "name_good_service", "short_name_good_service",
            "label_order", "date_month", "cpi_index", "pct_change",
        )

    @cached_property
    def latest_per_division_name(self) -> DataFrame:
        named = self.long_divisions.filter(F.col("name_good_service").isNotNull())
        return series.latest_per_key(
            named, ["source", "name_good_service"], ["code_good_service", "date_month", "index_col", "row_idx"]
        ).select(*LONG_DIVISIONS_COLS)

    @cached_property
    def last_ten_divisions(self) -> DataFrame:
        return series.top_per_group(
            self.latest_per_division_name, ["source"], ["code_good_service", "date_month", "index_col", "row_idx"], 10
        ).select(*LONG_DIVISIONS_COLS)

    @cached_property
    def latest_per_food(self) -> DataFrame:
        return series.latest_per_key(self.long_foods, ["source", "code_food"], ["date_month", "index_col", "row_idx"]).select(
            *LONG_FOODS_COLS
        )

    @cached_property
    def latest_month(self) -> DataFrame:
        """Latest month and month count of each sheet with at least one series row.

        A sheet's long rows cover every month of its month map, so both come from the small
        month map; the series rows only decide which sheets qualify.
        """
        with_rows = grid.series_rows(self.rows).select("source", "sheet").distinct()
        per_sheet = self.months.groupBy("source", "sheet").agg(
            F.max("date_month").alias("latest_month"), F.countDistinct("date_month").alias("n_months")
        )
        return per_sheet.join(with_rows, ["source", "sheet"], "left_semi")

    @cached_property
    def series_catalog(self) -> DataFrame:
        valued = F.when(F.col("cpi_index").isNotNull(), F.col("date_month"))
        return self.panel.groupBy("source", "sheet", "code", "name").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("cpi_index").alias("n_values"),
            F.min(valued).alias("first_month"),
            F.max(valued).alias("last_month"),
        )

    @cached_property
    def unlabelled_series(self) -> DataFrame:
        g = (
            self.long_groups.filter(F.col("short_name_good_service").isNull())
            .groupBy("source", F.col("code_good_service").alias("code"), F.col("name_good_service").alias("name"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("report", F.lit("groups"))
        )
        f = (
            self.long_foods.filter(F.col("short_name_food").isNull())
            .groupBy("source", F.col("code_food").alias("code"), F.col("name_food").alias("name"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("report", F.lit("foods"))
        )
        return g.unionByName(f).select("report", "source", "code", "name", "n_rows")

    @cached_property
    def label_suggestions(self) -> DataFrame:
        """Labels of the same code for unlabelled series, with the edits between both spellings of the name."""
        g = self.group_labels_df.select(
            F.lit("groups").alias("report"), F.col("code_good_service").alias("code"),
            F.col("name_good_service").alias("lookup_name"), F.col("short_name_good_service").alias("short_name"),
        )
        f = self.food_labels_df.select(
            F.lit("foods").alias("report"), F.col("code_food").alias("code"),
            F.col("name_food").alias("lookup_name"), F.col("short_name_food").alias("short_name"),
        )
        edits = F.levenshtein(grid.plain_text("name"), grid.plain_text("lookup_name")).alias("edits")
        return self.unlabelled_series.join(g.unionByName(f), ["report", "code"]).select(
            "report", "source", "code", "name", "lookup_name", "short_name", edits
        )

    @cached_property
    def annual_averages(self) -> DataFrame:
        return grid.annual_averages(self.coded, self.headers, self.months)

    @cached_property
    def shifted_panel(self) -> DataFrame:
        """The long panel of sheets whose whole layout sits lower than stated, with true row positions."""
        without = grid.sheets_without_months(self.rows, self.months).select("source", "sheet")
        rows = stage(spread_join(self.rows, without, ["source", "sheet"], ["row_idx"]), "shifted_sheets")
        moved = spread_join(rows, grid.layout_shifts(rows), ["source", "sheet"], ["row_idx"])
        # The shift travels with the source, which the panel only groups by.
        moved = moved.select(F.struct("source", "shift").alias("source"), "sheet", (F.col("row_idx") - F.col("shift")).alias("row_idx"), "cells")
        return ReleasePanels(moved).panel.select(
            "source.source", "sheet", "source.shift", (F.col("row_idx") + F.col("source.shift")).alias("row_idx"),
            *LONG_PANEL_COLS[3:],
        )

    @cached_property
    def division_codes(self) -> DataFrame:
        return grid.series_codes(self.rows).filter(F.col("sheet") == DIVISIONS.sheet).select("source", "code")

    @cached_property
    def invalid_value_cells(self) -> DataFrame:
        return grid.invalid_value_cells(self.cells)

    @cached_property
    def rejected_month_columns(self) -> DataFrame:
        return grid.rejected_month_columns(self.classified)

    def pct_change_check(self, max_gap: float = 0.1) -> DataFrame:
        """Percent changes that disagree with the index of the month before.

        The columns of that month are found per sheet and their cells picked inside the row, so rows per month need no grouping.
        """
        months = series.previous_month_value(self.months, grid.SHEET, "index_col", every=True)
        cells = grid.unpivot_cells(self.coded, months)
        with_prev = grid.long_panel(cells, grid.first_number(F.col("raw_prev")).alias("prev_index"))
        return series.flag_pct_disagreement(with_prev, max_gap).select(
            "source", "sheet", "row_idx", "index_col", "date_month", "prev_index", "cpi_index", "pct_change", "implied"
        )

    @cached_property
    def division_index_quantiles(self) -> DataFrame:
        return (
            self.long_divisions.filter(F.col("cpi_index").isNotNull())
            .groupBy("code_good_service", "date_month")
            .agg(
                F.count(F.lit(1)).alias("n_values"),
                F.min("cpi_index").alias("min_index"),
                F.max("cpi_index").alias("max_index"),
                F.percentile_approx("cpi_index", 0.5, 10000).alias("p50"),
            )
        )

    def sheet_agreement(self, max_gap: float = 0.01) -> DataFrame:
        """Codes printed on both data sheets of a release whose index differs between them.

        Per (source, sheet, code, month) the row of the greatest column and row is taken, the two
        sheets are joined on (source, code, month), and pairs with both values present and more
        than ``max_gap`` index points apart are listed.
        """
        last = series.latest_per_key(
            self.panel.filter(F.col("cpi_index").isNotNull()),
            ["source", "sheet", "code", "date_month"],
            ["index_col", "row_idx"],
        )
        g = last.filter(F.col("sheet") == GROUPS.sheet).select(
            "source", "code", "date_month", F.col("cpi_index").alias("groups_index")
        )
        d = last.filter(F.col("sheet") == DIVISIONS.sheet).select(
            "source", "code", "date_month", F.col("cpi_index").alias("divisions_index")
        )
        both = g.join(d, ["source", "code", "date_month"])
        return both.withColumn("gap", F.col("groups_index") - F.col("divisions_index")).filter(
            F.abs(F.col("gap")) > max_gap
        )

    def parent_index_check(self, max_gap: float = 0.105) -> DataFrame:
        """Rows whose index lies more than ``max_gap`` outside the range of the indexes one level below it.

        In the groups sheet the two-digit groups make up all items, and 12 and 13 also the combined group.
        """
        groups = F.when(F.col("code").rlike("^(0[1-9]|1[0-3])$"), F.array(F.lit(ALL_ITEMS_CODE), F.when(F.col("code") >= "12", "12+13")))
        parents = F.when(F.col("sheet") == GROUPS.sheet, groups).otherwise(F.array(series.code_parent(F.col("code"))))
        keys = ["source", "sheet", "date_month", "code"]
        children = self.panel.select("source", "sheet", "date_month", F.explode(parents).alias("code"), "cpi_index").groupBy(*keys).agg(
            F.min("cpi_index").alias("min_child"), F.max("cpi_index").alias("max_child"),
            F.count("cpi_index").alias("n_children"), F.count_if(F.col("cpi_index").isNull()).alias("n_missing"),
        )
        outside = (F.col("cpi_index") < F.col("min_child") - max_gap) | (F.col("cpi_index") > F.col("max_child") + max_gap)
        return self.panel.join(children, keys).filter(outside).select(
            "source", "sheet", "row_idx", "index_col", "code", "date_month", "cpi_index", "min_child", "max_child", "n_children", "n_missing"
        )

    def label_coverage(self) -> DataFrame:
        """Each label line of both lookups and in how many sources a series has exactly its code and name."""
        months = self.months.select("source", "sheet").distinct()
        printed = grid.coded_rows(self.rows).join(months, ["source", "sheet"], "left_semi").select("source", "sheet", "code", "name").distinct()
        on = lambda sheet: printed.filter(F.col("sheet") == sheet)

        def lines(lookup: str, labels: DataFrame, found: DataFrame) -> DataFrame:
            code, name, short_name = labels.drop("line_no").columns
            labels = labels.select(F.lit(lookup).alias("lookup"), F.col("line_no").alias("position"), F.col(code).alias("code"), F.col(name).alias("name"), F.col(short_name).alias("short_name"))
            counts = found.groupBy("code", "name").agg(F.countDistinct("source").alias("n_sources"))
            return labels.join(counts, ["code", "name"], "left")

        found = lines("groups", self.group_labels_df, on(GROUPS.sheet)).union(
            lines("foods", self.food_labels_df, series.food_series(on(GROUPS.sheet), on(DIVISIONS.sheet)))
        )
        return found.select("lookup", "position", "code", "name", "short_name", F.coalesce("n_sources", F.lit(0).cast("long")).alias("n_sources"))

    @cached_property
    def release_health(self) -> DataFrame:
        sources = self.rows.select("source").distinct()
        sheets = grid.data_sheet_rows(self.rows).groupBy("source").agg(
            F.max(F.col("sheet") == GROUPS.sheet).alias("has_groups"),
            F.max(F.col("sheet") == DIVISIONS.sheet).alias("has_divisions"),
        )
        latest = self.latest_month.groupBy("source").agg(
            F.max(F.when(F.col("sheet") == GROUPS.sheet, F.col("latest_month"))).alias("groups_latest"),
            F.max(F.when(F.col("sheet") == DIVISIONS.sheet, F.col("latest_month"))).alias("divisions_latest"),
        )

        def count_of(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("source").agg(F.count(F.lit(1)).alias(name))

        # Which series there are, which lack a label and which cells are faulty does not depend on the numbers.
        light = ReleasePanels(self.rows)
        light.months, light.group_lookup, light.food_lookup = self.months, self.group_lookup, self.food_lookup
        light.coded = grid.coded_rows(self.rows, keep_cells=True, numbers=False)
        out = sources
        for part in (
            sheets,
            latest,
            count_of(light.series_catalog, "n_series"),
            count_of(light.invalid_value_cells, "n_invalid_cells"),
            count_of(self.rejected_month_columns, "n_rejected_columns"),
            count_of(light.unlabelled_series, "n_unlabelled"),
            count_of(self.all_rejects, "rejected_wide"),
        ):
            out = out.join(part, "source", "left")
        zero = F.lit(0).cast("long")
        return out.select(
            "source",
            F.coalesce("has_groups", F.lit(False)).alias("has_groups"),
            F.coalesce("has_divisions", F.lit(False)).alias("has_divisions"),
            "groups_latest",
            "divisions_latest",
            *[
                F.coalesce(c, zero).alias(c)
                for c in ("n_series", "n_invalid_cells", "n_rejected_columns", "n_unlabelled", "rejected_wide")
            ],
        )


def lookup_check(group_labels: DataFrame, food_labels: DataFrame) -> DataFrame:
    """Problems of both lookups; clean lookups give no rows."""
    return lookup_problems(group_labels, "groups", "code_good_service", "short_name_good_service").unionByName(
        lookup_problems(food_labels, "foods", "code_food", "short_name_food")
    )
