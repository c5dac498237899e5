import pytest

from pricegrid.layouts import DIVISIONS
from pricegrid.operators import grid
from tests.grids import SCHEMA, divisions_sheet, groups_sheet

COLUMNS = ["source", "sheet", "code", "name", "date_month", "cpi_index", "pct_change"]


def moved(rows, down, left, between, right, swap):
    """The rows further down, with blank columns around the code and name columns, which may be swapped."""
    out = []
    for source, sheet, row, cells in rows:
        code, _, name, *values = [*cells, None, None, None][: max(len(cells), 3)]
        code, name = (name, code) if swap else (code, name)
        out.append((source, sheet, row + down, [None] * left + [code] + [None] * between + [name] + [None] * right + values))
    return out


@pytest.mark.parametrize("place", [(0, 0, 1, 0, False), (7, 2, 0, 3, True), (1, 0, 0, 0, True), (9, 5, 5, 5, False)])
def test_moved_sheets_give_the_same_panel(spark, place):
    late = divisions_sheet("book-b", header=("Index", "Index", "%", "Average"), dates=("Jan 23", "Feb 2023", None, "Ave.2023"))
    rows = groups_sheet() + divisions_sheet() + late
    months = grid.month_map(grid.classify_columns(grid.header_columns(spark.createDataFrame(rows, SCHEMA))))
    want = grid.long_panel(grid.unpivot_cells(grid.coded_rows(spark.createDataFrame(rows, SCHEMA), keep_cells=True), months))
    blank = [("book-c", DIVISIONS.sheet, 4, ["0111", None, "Grain", "50.0"])]
    found = grid.panel_of_any_layout(spark.createDataFrame(moved(rows + blank, *place), SCHEMA))
    assert sorted(map(str, found.select(COLUMNS).collect())) == sorted(map(str, want.select(COLUMNS).collect()))
    assert want.count() == 10
