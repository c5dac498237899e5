"""Tables derived from the release sheets and feeds, on small rows with results written by hand."""

import datetime as dt

import pytest

from pricegrid.layouts import DIVISIONS, GROUPS
from pricegrid.operators import vintage
from pricegrid.plans.panels import ReleasePanels
from pricegrid.sources.tables import FOOD_LABELS_SCHEMA, GROUP_LABELS_SCHEMA
from tests.grids import SCHEMA, divisions_sheet, groups_sheet

D = dt.date


def test_annual_averages_need_twelve_months_and_take_the_last_number(spark):
    header = [f"{m} 2023" for m in "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()] + ["Dec 2023", " AVE.2023 ", "Jan 2024"]
    months = [str(100 + i) for i in range(12)]
    rows = [
        ["01", None, "Repeated month", *months, "123", "105.5", "9"],
        ["02", None, "Repeated month without number", *months, "-", "n/a", "9"],
        ["03", None, "Month missing", *months[:5], None, *months[6:], None, "7"],
        ["04", None, "Nothing", "1"],
    ]
    data = groups_sheet(header=header, rows=rows)
    got = ReleasePanels(spark.createDataFrame(data + data[2:3], SCHEMA)).annual_averages.collect()
    got = {(r.code, r.year): (r.average, r.printed_average) for r in got}
    assert got == {("01", 2023): (pytest.approx(106.5), 105.5), ("02", 2023): (pytest.approx(105.5), None), ("03", 2023): (None, 7.0)}


def test_shifted_sheets_are_read_at_their_own_positions(spark):
    lower = [(s, sheet, i + 2, cells) for s, sheet, i, cells in divisions_sheet("low") + groups_sheet("low")]
    bare = [("bare", DIVISIONS.sheet, i, ["0111", None, "Grain", "5"]) for i in range(9)]
    rows = spark.createDataFrame(lower + lower[-1:] + bare + divisions_sheet("stated"), SCHEMA)
    got = ReleasePanels(rows).shifted_panel.collect()
    assert {(r.source, r.shift) for r in got} == {("low", 2)}
    stated = ReleasePanels(spark.createDataFrame(divisions_sheet("low") + groups_sheet("low"), SCHEMA)).panel.collect()
    assert sorted((r.sheet, r.row_idx - 2, *map(str, r[4:])) for r in got) == sorted((r.sheet, r.row_idx, *map(str, r[3:])) for r in stated)
    assert {r.sheet for r in got} == {DIVISIONS.sheet, GROUPS.sheet}


def test_suggested_labels_ignore_case_and_outer_space(spark):
    rows = [["01", None, " FOOD ", "1"], ["02", None, "Tobaco", "1"], ["03", None, None, "1"], ["99", None, "Unknown", "1"], ["04", None, "Housing", "1"]]
    groups = [("01", "Food", "Food", 1), ("02", "Tobacco", "Smoke", 2), ("03", "Clothes", "Clothes", 3), ("04", "Housing", "Home", 4)]
    panels = ReleasePanels(
        spark.createDataFrame(groups_sheet(header=("Jan 2023",), rows=rows), SCHEMA),
        spark.createDataFrame(groups, GROUP_LABELS_SCHEMA), spark.createDataFrame([("01", " FOOD ", "Food", 1)], FOOD_LABELS_SCHEMA),
    )
    got = {(r.report, r.code, r.short_name, r.edits) for r in panels.label_suggestions.collect()}
    assert got == {("groups", "01", "Food", 0), ("groups", "02", "Smoke", 1), ("groups", "03", "Clothes", None)}


def test_inflation_never_bridges_gaps(spark):
    values = {D(2023, 1, 1): 80.0, D(2023, 12, 1): 0.0, D(2024, 1, 1): 100.0, D(2024, 2, 1): 110.0, D(2024, 3, 1): None, D(2024, 4, 1): 121.0}
    rows = [("A", "groups", "01", None, month, value) for month, value in values.items()]
    rows.append(("A", "groups", "01", "Food", D(2024, 3, 1), 5.0))
    current = spark.createDataFrame(rows, "office string, panel string, code string, name string, date_month date, cpi_index double")
    got = {r.date_month: (r.monthly_change, r.annual_change, r.since_base) for r in vintage.inflation(current).collect() if r.name is None}
    assert got == {
        D(2023, 1, 1): (None, None, -20.0), D(2023, 12, 1): (None, None, -100.0), D(2024, 1, 1): (None, pytest.approx(25.0), 0.0),
        D(2024, 2, 1): (pytest.approx(10.0), None, 10.0), D(2024, 4, 1): (None, None, 21.0),
    }
