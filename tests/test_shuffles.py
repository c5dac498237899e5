"""Wide sheet rows travel once, whatever is made of them, since a row per month or a second journey costs many times the input."""

import pytest

from pricegrid.operators import grid
from pricegrid.plans.panels import ReleasePanels
from tests.grids import SCHEMA, groups_sheet

ROWS = "source string, sheet string, row_idx int, cells array<string>"


@pytest.fixture
def plan(spark, capsys):
    """The exchanges between tasks that a table's plan has when nothing is small enough to be broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(name)
    spark.conf.set(name, "-1")

    def exchanges(df):
        df.explain()
        return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]

    yield exchanges
    spark.conf.set(name, old)


def by_row(exchanges):
    return [line for line in exchanges if "row_idx" in line]


def test_long_divisions_deals_rows_once(spark, plan):
    found = plan(ReleasePanels(spark.createDataFrame([], ROWS)).long_divisions)
    assert len(found) == 3 and not by_row(found)


def test_pct_change_check_compares_months_inside_the_row(spark, plan):
    found = plan(ReleasePanels(spark.createDataFrame([], ROWS)).pct_change_check())
    assert len(found) == 3 and not by_row(found)


def test_series_catalog_of_release_health_deals_rows_once(spark, plan):
    assert not by_row(plan(ReleasePanels(spark.createDataFrame([], ROWS)).series_catalog))


def test_moved_layouts_deal_rows_once(spark, plan):
    assert not by_row(plan(grid.panel_of_any_layout(spark.createDataFrame([], ROWS))))


def test_release_health_sends_no_numbers(spark, capsys):
    group_labels = [("0999", "Total", "All items", 1), ("12+13", "Other", "Miscellaneous", 2)]
    food_labels = [("01", "Food", "All food and drink", 1), ("0119", "Meals", "Other food products", 2)]
    labels = lambda rows, kind: spark.createDataFrame(rows, f"code_{kind} string, name_{kind} string, short_name_{kind} string, line_no int")
    rows = groups_sheet(rows=[["0999", None, "Total", "100.0", "102.0", "2,0"], ["12+13", None, "7", "n/a", " 80 "], ["12+13", None, "8", None]])
    rows = spark.createDataFrame(rows + rows[2:3], SCHEMA)
    panels = ReleasePanels(rows, labels(group_labels, "good_service"), labels(food_labels, "food"))
    health = panels.release_health
    assert [(r.n_series, r.n_invalid_cells) for r in health.collect()] == [(3, 2)]
    health.explain()
    assert "evaluate(cells" not in capsys.readouterr().out
    panels.panel.explain()
    assert "evaluate(cells" in capsys.readouterr().out
    texts = grid.coded_rows(rows, keep_cells=True, numbers=False)
    assert sorted(r.cells[3:] for r in texts.collect() if r.code == "0999") == [[None, None, "2,0"]]
