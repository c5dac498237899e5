"""Workbook archives read as a folder tree; all figures are invented."""

import datetime as dt
import os

from pricegrid.layouts import GROUPS
from pricegrid.plans import workbooks
from pricegrid.sources.workbooks import read_archive
from tests.xlsx_maker import make_workbook


def book(values):
    """A groups sheet with one series; ``values`` maps month tokens to index cells."""
    text = lambda v: ("inline", v)
    header = {3 + i: text(m) for i, m in enumerate(values)}
    cells = {3 + i: ("n", v) if isinstance(v, float) else text(v) for i, v in enumerate(values.values())}
    return make_workbook({GROUPS.sheet: {5: header, 6: {0: text("01"), 2: text("Food"), **cells}}})


def test_older_months_and_values_stay(spark, tmp_path):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()
    files = {
        ("A b", "2023-01-01", "x.xlsx"): (0, {"Dec 2022": 100.0, "Jan 2023": 101.0}),
        ("A b", "2023-02-01", "first.xlsx"): (5, {"Jan 2023": 1.0, "Feb 2023": 2.0}),
        ("A b", "2023-02-01", "second (1).xlsx"): (9.5, {"Jan 2023": "n/a", "Feb 2023": 103.5}),
        ("B", "2023-02-01", "x.xlsx"): (0, {"Feb 2023": 50.0}),
        ("B", "2023-03-01", "broken.xlsx"): (0, None),
    }
    for (office, month, name), (age, values) in files.items():
        folder = tmp_path / "top" / f"office={office}" / f"release_month={month}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(book(values) if values else b"PK damaged")
        os.utime(folder / name, (base + age, base + age))
    listing = {(r.office, str(r.release_month), r.path.rsplit("/", 1)[1]): r for r in read_archive(spark, str(tmp_path)).drop("content").collect()}
    assert set(listing) == set(files)
    one = listing["A b", "2023-02-01", "second (1).xlsx"]
    assert one.path == "/top/office=A b/release_month=2023-02-01/second (1).xlsx" and one.modification_time == dt.datetime(2024, 1, 1, 0, 0, 9, 500000)
    found = workbooks.archive_history(spark, str(tmp_path), out=str(tmp_path / "out"))
    assert sorted((r.office, str(r.date_month), r.cpi_index, str(r.release_month)) for r in found.collect()) == [
        ("A b", "2022-12-01", 100.0, "2023-01-01"), ("A b", "2023-01-01", 101.0, "2023-01-01"), ("A b", "2023-02-01", 103.5, "2023-02-01"),
        ("B", "2023-02-01", 50.0, "2023-02-01"),
    ]
    reasons = {(r.path.rsplit("/", 1)[1], r.reason) for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert ("broken.xlsx", "unreadable") in reasons
