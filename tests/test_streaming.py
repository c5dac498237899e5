"""Streaming jobs stopped and restarted between arrivals end with exactly the batch result."""

import datetime as dt

from pricegrid.layouts import GROUPS
from pricegrid.operators import vintage
from pricegrid.plans.panels import LONG_GROUPS_SCHEMA, ReleasePanels
from pricegrid.session import new_work_path
from pricegrid.sources import workbooks
from pricegrid.sources.current_table import CurrentTable
from pricegrid.sources.tables import INDEX_OBS_SCHEMA, WORKBOOK_FILES_SCHEMA
from pricegrid.streaming import jobs
from tests.test_vintage import ROWS
from tests.xlsx_maker import make_workbook


def _book(value: str) -> bytes:
    rows = {5: {3: ("inline", "Jan 2024"), 4: ("inline", "%")}, 6: {0: ("inline", "0999"), 2: ("inline", "Total"), 3: ("n", value), 4: ("n", "1.5")}}
    return make_workbook({GROUPS.sheet: rows})


def test_vintage_stream_restarts(spark):
    root = new_work_path(spark, "test_vintage_stream")
    for wave in (ROWS[:3], ROWS[3:6], ROWS[6:]):
        spark.createDataFrame(wave, INDEX_OBS_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        jobs.maintain_current(jobs.obs_stream(spark, f"{root}/landing", 1), f"{root}/current", f"{root}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in CurrentTable(spark, f"{root}/current").read().select(*vintage.VINTAGE_COLS).collect())
    want = sorted(tuple(r) for r in vintage.merge_current(None, spark.createDataFrame(ROWS, INDEX_OBS_SCHEMA)).collect())
    assert got == want


def test_workbook_stream_each_file_once(spark):
    root = new_work_path(spark, "test_book_stream")
    t = dt.datetime(2024, 2, 1)
    waves = [[("a.xlsx", t, 1, bytearray(_book("101.5")))], [("b.xlsx", t, 1, bytearray(_book("99"))), ("bad.xlsx", t, 1, bytearray(b"no zip"))]]
    labels = spark.createDataFrame([("0999", "Total", "All items", 1)], "code_good_service string, name_good_service string, short_name_good_service string, line_no int")
    for wave in waves:
        spark.createDataFrame(wave, WORKBOOK_FILES_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        for _ in range(2):
            files = jobs.workbook_file_stream(spark, f"{root}/landing", 1)
            jobs.grow_long_groups(files, labels, f"{root}/rows", f"{root}/bad", f"{root}/ckpt").awaitTermination()
    got = sorted((r.source, r.cpi_index, r.short_name_good_service) for r in jobs.read_sink(spark, f"{root}/rows", LONG_GROUPS_SCHEMA).collect())
    assert got == [("a.xlsx", 101.5, "All items"), ("b.xlsx", 99.0, "All items")]
    bad = sorted((r.path, r.reason) for r in jobs.read_sink(spark, f"{root}/bad", "path string, reason string").collect())
    missing = "missing_sheet:cpi - data by major division "
    assert bad == [("a.xlsx", missing), ("b.xlsx", missing), ("bad.xlsx", "unreadable")]
    all_files = spark.createDataFrame(waves[0] + waves[1], WORKBOOK_FILES_SCHEMA)
    batch = ReleasePanels(workbooks.sheet_rows(workbooks.decode_workbooks(all_files)), labels, staged=False).long_groups
    assert batch.count() == 2
