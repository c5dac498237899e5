import datetime as dt

import pytest

from pricegrid.layouts import ReportSpec
from pricegrid.operators.series import load_lookup
from pricegrid.operators.wide import ReportFrame
from pricegrid.session import new_work_path
from pricegrid.sources.sinks import write_wide_reports

SPEC = ReportSpec("groups", "All", "Other", ("00", "99", "99x"))
LOOKUP = [("00", "n00", "All", 1), ("10", "n10", "Ten", 2), ("20", "n20", "Twenty.2", 3),
          ("30", "n30", "Thirty", 4), ("99", "n99", "Other", 5), ("99x", "n99x", "Dropped", 6)]
LONG = "source string, label string, code string, date_month date, cpi_index double"
M1, M2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def _frame(spark, rows):
    lookup = load_lookup(spark.createDataFrame(LOOKUP, "code string, name string, label string, line_no int"), "code", "name", "label")
    return ReportFrame(spark.createDataFrame(rows, LONG), SPEC, lookup, "source", "label", "code")


def _base(source="s"):
    return [
        (source, "All", "00", M1, 100.0), (source, "All", "00", M2, 101.0),
        (source, "Other", "99", M2, 90.0),
        (source, "Ten", "10", M2, 110.0), (source, "Twenty.2", "20", M2, 110.0),
        (source, "Thirty", "30", M1, 120.0),
        (source, "Dropped", "99x", M2, 500.0),
    ]


def test_rank_ties_by_code_and_missing_latest_row_omitted(spark):
    rank = sorted((r.position, r.label, r.code) for r in _frame(spark, _base()).rank.collect())
    assert rank == [(1, "All", "00"), (2, "Ten", "10"), (3, "Twenty.2", "20"), (4, "Other", "99")]


def test_null_latest_value_ranks_last(spark):
    rows = _base() + [("s", "Thirty", "30", M2, None)]
    rank = sorted((r.position, r.label) for r in _frame(spark, rows).rank.collect())
    assert rank == [(1, "All"), (2, "Ten"), (3, "Twenty.2"), (4, "Thirty"), (5, "Other")]


def test_wide_columns_and_label_with_dot(spark):
    wide = sorted(_frame(spark, _base()).wide.collect(), key=lambda r: r.date_month)
    assert [w.date_label for w in wide] == ["January 2024", "February 2024"]
    assert wide[1]["twenty.2"] == 110.0 and wide[0]["thirty"] is None and wide[1]["all"] == 101.0
    assert "dropped" not in wide[0].asDict()


@pytest.mark.parametrize(
    "extra, drop, reason",
    [
        ([("s", "Ten", "10", M2, 111.0)], None, "duplicate_label"),
        ([("s", "Dropped", "99x", M2, 1.0)], None, "duplicate_label"),
        ([], "Other", "missing_pin"),
        ([("s", None, "40", M2, 1.0)], None, "unlabelled_ranked"),
    ],
)
def test_rejects(spark, extra, drop, reason):
    rows = [r for r in _base() if r[1] != drop] + extra + _base("t")
    frame = _frame(spark, rows)
    assert [(r.source, r.reason) for r in frame.rejects.collect()] == [("s", reason)]
    assert {r.source for r in frame.wide.collect()} == {"t"}
    assert {r.source for r in frame.rank.collect()} == {"t"}


def test_reports_written_per_source_in_rank_order(spark):
    frame = _frame(spark, _base() + [(r[0].replace("s", "u"), *r[1:]) for r in _base()])
    path = new_work_path(spark, "test_wide")
    cols = {"All": "all", "Ten": "ten", "Twenty.2": "twenty.2", "Thirty": "thirty", "Other": "other"}
    write_wide_reports(frame.wide, frame.rank, "source", cols, path)
    lines = [r.value for r in spark.read.text(f"{path}/source=s").collect()]
    assert lines[0] == "date_month,date_label,All,Ten,Twenty.2,Other"
    assert lines[1:] == ["2024-01-01,January 2024,100.0,,,", "2024-02-01,February 2024,101.0,110.0,110.0,90.0"]
