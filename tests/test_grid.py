import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from pricegrid.operators import grid
from pricegrid.plans.panels import ReleasePanels
from tests.grids import SCHEMA, divisions_sheet, groups_sheet


def _panels(spark, rows):
    return ReleasePanels(spark.createDataFrame(rows, SCHEMA), staged=False)


def _month_map(spark, rows):
    return sorted((r.sheet[:10], r.index_col, r.date_month, r.pct_col) for r in _panels(spark, rows).months.collect())


def test_groups_layout_month_map_and_panel(spark):
    p = _panels(spark, groups_sheet())
    assert sorted((r.index_col, r.date_month, r.pct_col) for r in p.months.collect()) == [
        (3, dt.date(2022, 12, 1), None),
        (4, dt.date(2023, 1, 1), 5),
    ]
    panel = sorted((r.code, r.date_month.month, r.cpi_index, r.pct_change) for r in p.panel.collect())
    assert panel == [("0999", 1, 102.0, 2.0), ("0999", 12, 100.0, None), ("12+13", 1, None, None), ("12+13", 12, 80.0, None)]


def test_divisions_layout_drops_rows_without_code(spark):
    p = _panels(spark, divisions_sheet())
    assert sorted((r.index_col, r.date_month, r.pct_col) for r in p.months.collect()) == [
        (3, dt.date(2022, 12, 1), None),
        (4, dt.date(2023, 1, 1), 5),
    ]
    assert sorted({r.code for r in p.panel.collect()}) == ["0111", "0999"]
    assert p.panel.count() == 4


def test_dated_pct_is_consumed_then_read_as_index(spark):
    rows = divisions_sheet(header=("Index", "%", "%"), dates=("2022-12-01", "2023-01-01", "2023-02-01"))
    assert [(c, m.month) for _, c, m, _ in _month_map(spark, rows)] == [(3, 12), (5, 2)]
    one = divisions_sheet(header=("Index", "%"), dates=("2022-12-01", "2023-01-01"))
    assert [(c, p) for _, c, _, p in _month_map(spark, one)] == [(3, 4)]


def test_undated_index_skipped_and_last_column_kept(spark):
    rows = divisions_sheet(header=("Index", "Index"), dates=(None, "2023-01-01"))
    assert [(c, p) for _, c, _, p in _month_map(spark, rows)] == [(4, None)]
    rejected = [(r.col, r.token) for r in grid.rejected_month_columns(_panels(spark, rows).classified).collect()]
    assert rejected == [(3, "Index")]


def test_short_rows_and_footnote_code(spark):
    rows = groups_sheet(rows=[["0999", None, "Total", "100.0"], ["* provisional", None, None]])
    panel = _panels(spark, rows).panel.collect()
    assert sorted((r.code, r.date_month.month, r.cpi_index) for r in panel) == [
        ("* provisional", 1, None), ("* provisional", 12, None), ("0999", 1, None), ("0999", 12, 100.0),
    ]


def test_repeated_positions_count_once(spark):
    rows = groups_sheet()
    p = _panels(spark, rows + rows[2:3])
    assert p.panel.count() == 4
    repeats = grid.grid_repeats(spark.createDataFrame(rows + rows[2:3], SCHEMA)).collect()
    assert [(r.row_idx, r.copies, r.conflicting) for r in repeats] == [(6, 2, False)]


def test_conflicting_copies_are_flagged(spark):
    rows = [("s", "x", 1, ["a", None]), ("s", "x", 1, ["a", None, "b"]), ("s", "x", 2, ["a", None]), ("s", "x", 2, ["a", None])]
    out = sorted((r.row_idx, r.conflicting) for r in grid.grid_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert out == [(1, True), (2, False)]


def test_missing_months_and_sheets_without_months(spark):
    rows = groups_sheet(header=("Jan 2023", "Apr 2023")) + groups_sheet(source="book-b", header=("Ave.2023",))
    p = _panels(spark, rows)
    assert sorted(r.date_month.month for r in grid.missing_months(p.months).collect()) == [2, 3]
    assert [r.source for r in grid.sheets_without_months(p.rows, p.months).collect()] == ["book-b"]


def test_invalid_cells(spark):
    rows = groups_sheet(header=("Jan 2023", "% Change"), rows=[["01", None, "Food", " 101.2 ", "1,5"], ["02", None, "Drink", "n/a", "5%"]])
    got = sorted((r.row_idx, r.col, r.raw) for r in _panels(spark, rows).invalid_value_cells.collect())
    assert got == [(6, 4, "1,5"), (7, 3, "n/a"), (7, 4, "5%")]


def _recurrence(candidate, is_pct):
    accepted = []
    for c in range(len(candidate)):
        prev = accepted[c - 1] if c else False
        accepted.append(candidate[c] and not (prev and is_pct[c]))
    return accepted


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["Jan 2023", "%", "% Feb 2023", "Ave.2023", None, "Mar 2023"]), min_size=1, max_size=8))
def test_month_scan_matches_left_to_right_recurrence(spark, header):
    rows = groups_sheet(header=tuple(header), rows=[["01", None, "Food"]])
    classified = sorted(_panels(spark, rows).classified.collect(), key=lambda r: r.col)
    candidate = [bool(r.candidate) for r in classified]
    is_pct = [bool(r.is_pct) for r in classified]
    assert [bool(r.accepted) for r in classified] == _recurrence(candidate, is_pct)


def test_panel_does_not_depend_on_input_partitioning(spark, data_root):
    from pricegrid.sources import tables

    data_dir = str(data_root / "sf0.001")
    rows = tables.sheet_rows(spark, data_dir)
    base = sorted(map(tuple, ReleasePanels(rows, staged=False).panel.collect()))
    shuffled = rows.repartition(7).sortWithinPartitions("cells")
    again = sorted(map(tuple, ReleasePanels(shuffled, staged=False).panel.collect()))
    assert base and base == again
