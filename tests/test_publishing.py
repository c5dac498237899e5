"""Publishing jobs end to end on small hand-made inputs; all names and values are invented."""

import datetime as dt

from pricegrid.functions.labels import label_column_name
from pricegrid.layouts import DIVISIONS, FOODS_REPORT, GROUPS, GROUPS_REPORT
from pricegrid.operators import vintage
from pricegrid.plans import offices, releases, workbooks
from pricegrid.session import new_work_path
from pricegrid.sources import tables
from pricegrid.sources.current_table import CurrentTable
from pricegrid.streaming import jobs
from tests.grids import SCHEMA, divisions_sheet, groups_sheet
from tests.xlsx_maker import make_workbook

GROUP_ROWS = [("0999", "Total", GROUPS_REPORT.first, 1), ("04", "Drinks", "Drinks", 2), ("12+13", "Other", GROUPS_REPORT.last, 3)]
FOOD_ROWS = [("01", "Food", FOODS_REPORT.first, 1), ("0111", "Grain", "Grain", 2), ("0119", "Other food", FOODS_REPORT.last, 3)]


def folder(spark, **frames):
    """A data folder with the label lookups and the given tables."""
    path = new_work_path(spark, "test_folder")
    frames["group_labels"] = spark.createDataFrame(GROUP_ROWS, tables.GROUP_LABELS_SCHEMA)
    frames["food_labels"] = spark.createDataFrame(FOOD_ROWS, tables.FOOD_LABELS_SCHEMA)
    for name, df in frames.items():
        df.write.parquet(tables.table_path(path, name))
    return path


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_names_survive_publishing(spark):
    name = 'Bread and\ncereals, "fresh" '
    sheets = divisions_sheet(rows=[["0111", None, name, "50", "55", "10"]]) + groups_sheet(rows=[["01", None, name, "1", "2", "3"]])
    data = folder(spark, sheet_rows=spark.createDataFrame(sheets, SCHEMA))
    assert rows_of(releases.long_divisions(spark, data), "name_good_service", "cpi_index") == [(name, 50.0), (name, 55.0)]
    assert rows_of(releases.long_groups(spark, data), "name_good_service", "cpi_index") == [(name, 1.0), (name, 2.0)]
    assert {r.name_food for r in releases.long_foods(spark, data).collect()} == {name}


def test_header_with_no_break_space_counts_as_index(spark):
    sheet = divisions_sheet(header=("Index ",), dates=(None,), rows=[])
    data = folder(spark, sheet_rows=spark.createDataFrame(sheet, SCHEMA))
    assert rows_of(releases.header_columns(spark, data), "index_like") == [(True,)]


def test_labels_from_a_csv_file(spark, tmp_path):
    data = folder(spark, sheet_rows=spark.createDataFrame(groups_sheet(), SCHEMA))
    file = tmp_path / "labels.csv"
    lines = ["code_good_service,name_good_service,short_name_good_service", *(",".join(r[:3]) for r in GROUP_ROWS)]
    file.write_text("\r\n".join(lines))
    plain = releases.long_groups(spark, data)
    assert rows_of(releases.long_groups(spark, data, labels=str(file)), *plain.columns) == rows_of(plain, *plain.columns)
    assert {r.short_name_good_service for r in plain.collect()} == {GROUPS_REPORT.first, GROUPS_REPORT.last}


def book(groups, divisions=None):
    """A workbook with one month and the given ``code: (name, index)`` rows on each sheet."""
    sheets = {}
    for layout, rows in ((GROUPS, groups), (DIVISIONS, divisions or {})):
        cells = {layout.header_row: {3: ("inline", "Index")}}
        cells.setdefault(layout.date_row, {}).update({3: ("inline", "2024-01-01")})
        for i, (code, (name, value)) in enumerate(rows.items()):
            cells[layout.data_row + i] = {0: ("inline", code), 2: ("inline", name), 3: ("n", str(value))}
        sheets[layout.sheet] = cells
    return make_workbook(sheets)


def upload(path, content, hour=0):
    return path, dt.datetime(2024, 2, 1, hour), len(content), bytearray(content)


GROUPS_PRINTED = {"0999": ("Total", 100), "04": ("Drinks", 105), "12+13": ("Other", 98), "01": ("Food", 102)}
FOODS_PRINTED = {"0111": ("Grain", 103), "0119": ("Other food", 99)}


def test_publishing_uploads_and_publishing_again(spark):
    out = new_work_path(spark, "test_published")
    good = upload("a.xlsx", book({k: v for k, v in GROUPS_PRINTED.items() if k != "01"}, FOODS_PRINTED))
    bad = upload("b.xlsx", book({"0999": ("Total", 100)}))
    counts = {}
    for files in ([good, upload("b.xlsx", bytes(good[3])), upload("c.xlsx", b"no zip")], [good, bad]):
        data = folder(spark, workbook_files=spark.createDataFrame(files, tables.WORKBOOK_FILES_SCHEMA))
        counts = {r.table: r.rows for r in workbooks.publish_release_tables(spark, data, out).collect()}
    assert counts == {"long_divisions": 2, "long_groups": 4, "long_foods": 2, "wide_groups": 1, "wide_foods": 0, "quarantine": 0}
    written = spark.read.option("basePath", f"{out}/wide_groups").text(f"{out}/wide_groups")
    assert {r.source for r in written.collect()} == {"a.xlsx"}
    labels = f"date_month,date_label,{GROUPS_REPORT.first},Drinks,{GROUPS_REPORT.last}"
    assert labels in {r.value for r in written.collect()}


def obs(office, code, name, value, month=1, panel="groups", release=3):
    return office, panel, dt.date(2024, release, 1), code, name, dt.date(2024, month, 1), value, None, dt.datetime(2024, release, 5)


def test_publishing_office_feeds(spark):
    feed = [obs("A", code, name, float(v)) for code, (name, v) in GROUPS_PRINTED.items() if code != "01"]
    for rows, wide in ((feed, 1), ([], 0)):
        data = folder(spark, index_obs=spark.createDataFrame(rows, tables.INDEX_OBS_SCHEMA))
        out = new_work_path(spark, "test_offices")
        counts = {r.table: r.rows for r in offices.publish_office_tables(spark, data, out).collect()}
        assert counts == {"current": len(rows), "long_groups": len(rows), "long_foods": 0, "wide_groups": wide, "wide_foods": 0}
        assert offices.obs_current_vintage(spark, data).count() == len(rows)
        if rows:
            column = label_column_name("Drinks")
            assert rows_of(offices.obs_wide_groups(spark, data), "office", column) == [("A", 105.0)]


def test_an_upsert_that_stops_midway_changes_nothing(spark):
    store = CurrentTable(spark, new_work_path(spark, "test_interrupted"))
    frame = lambda *rows: spark.createDataFrame(list(rows), tables.INDEX_OBS_SCHEMA)
    store.upsert(frame(obs("A", "01", "Food", 1.0), obs("B", "01", "Food", 2.0)), vintage.merge_current)
    batch = frame(obs("A", "01", "Food", 9.0, release=4))
    store.write_years(vintage.merge_current(store.read([2024]), batch))  # stopped before the switch
    assert rows_of(store.read(), "office", "cpi_index") == [("A", 1.0), ("B", 2.0)]
    for _ in range(2):
        store.upsert(batch, vintage.merge_current)
        assert rows_of(store.read(), "office", "cpi_index") == [("A", 9.0), ("B", 2.0)]


def test_stream_without_any_readable_workbook(spark):
    root = new_work_path(spark, "test_unreadable_stream")
    spark.createDataFrame([upload("x.xlsx", b"no zip")], tables.WORKBOOK_FILES_SCHEMA).write.parquet(f"{root}/landing")
    files = jobs.workbook_file_stream(spark, f"{root}/landing")
    jobs.ingest_workbooks(files, f"{root}/rows", f"{root}/bad", f"{root}/checkpoint").awaitTermination()
    assert jobs.read_sink(spark, f"{root}/rows", tables.SHEET_ROWS_SCHEMA).count() == 0
    assert rows_of(jobs.read_sink(spark, f"{root}/bad", "path string, reason string"), "path", "reason") == [("x.xlsx", "unreadable")]


def test_changes_between_releases(spark):
    files = [
        (*upload("a1", book({"02": ("Drinks", 100), "03": ("Cloth", 50)})), "A", dt.date(2024, 1, 1)),
        (*upload("a2", b"no zip", 9), "A", dt.date(2024, 2, 1)),
        (*upload("a3-old", book({"02": ("Drinks", 999)}), 1), "A", dt.date(2024, 3, 1)),
        (*upload("a3", book({"02": ("Drinks", 101.5)}), 2), "A", dt.date(2024, 3, 1)),
        (*upload("a4", book({"02": ("Drinks", 101.5), "03": ("Cloth", 49)})), "A", dt.date(2024, 4, 1)),
        (*upload("b1", book({"02": ("Drinks", 7)})), "B", dt.date(2024, 4, 1)),
    ]
    schema = f"{tables.WORKBOOK_FILES_SCHEMA}, office string, release_month date"
    data = folder(spark, office_workbooks=spark.createDataFrame(files, schema))
    found = workbooks.release_diff(spark, data)
    month = lambda m: dt.date(2024, m, 1)
    assert rows_of(found, "office", "code", "release_month", "prev_release", "prev_index", "cpi_index", "change") == sorted([
        ("A", "02", month(3), month(1), 100.0, 101.5, 1.5), ("A", "02", month(4), month(3), 101.5, 101.5, 0.0),
        ("A", "03", month(4), month(1), 50.0, 49.0, -1.0),
    ], key=str)
