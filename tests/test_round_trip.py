"""Sheet rows written out as workbooks and decoded again give the same rows and the same panel."""

import datetime as dt
import re

from pyspark.sql import functions as F

from pricegrid.layouts import DATA_SHEETS
from pricegrid.plans.panels import ReleasePanels
from pricegrid.sources import tables, workbooks
from tests.xlsx_maker import make_workbook

NUMBER = re.compile(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$")


def _cell(value: str) -> tuple:
    return ("n", value) if NUMBER.match(value) else ("inline", value)


def test_sheet_rows_survive_a_workbook_round_trip(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    names = [layout.sheet for layout in DATA_SHEETS]
    rows = tables.sheet_rows(spark, data_dir, names).dropDuplicates(["source", "sheet", "row_idx"])
    by_source: dict[str, dict[str, dict[int, dict[int, tuple]]]] = {}
    for r in rows.collect():
        cells = {i: _cell(v) for i, v in enumerate(r.cells) if v is not None}
        if cells:
            by_source.setdefault(r.source, {n: {} for n in names})[r.sheet][r.row_idx] = cells
    now = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame(
        [(src, now, 0, bytearray(make_workbook(sheets))) for src, sheets in by_source.items()],
        tables.WORKBOOK_FILES_SCHEMA,
    )
    decoded = workbooks.sheet_rows(workbooks.decode_workbooks(files))
    original = rows.filter(F.exists("cells", lambda c: c.isNotNull()))
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, original.collect()))
    again = ReleasePanels(decoded, staged=False).panel.collect()
    first = ReleasePanels(rows, staged=False).panel.collect()
    assert len(first) > 0 and sorted(map(tuple, again)) == sorted(map(tuple, first))
