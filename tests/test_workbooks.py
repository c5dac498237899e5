import datetime as dt
import io
import zipfile

from pricegrid.layouts import DIVISIONS, GROUPS
from pricegrid.sources import workbooks
from tests.xlsx_maker import make_workbook

FILES_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


def _book(date1904=False, divisions_name=DIVISIONS.sheet):
    return make_workbook(
        {
            "Contents": {0: {0: ("inline", "Contents")}},
            GROUPS.sheet: {
                2: {0: ("s", 0), 2: ("s", 1), 3: ("n", "101.6"), 5: ("e", "#N/A"), 6: ("str", "x ")},
                4: {1: ("n", "7")},
            },
            divisions_name: {3: {3: ("d", "44927"), 4: ("d", "44927.5")}},
        },
        date1904=date1904,
        shared=["0999", "Transport "],
    )


def _files(spark, items):
    now = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in items], FILES_SCHEMA)


def test_ingest_quarantine_and_catalog(spark):
    good = _book()
    files = _files(spark, [
        ("a.xlsx", good),
        ("a (1).xlsx", good),
        ("cut.xlsx", good[: len(good) // 2]),
        ("nospace.xlsx", _book(divisions_name=DIVISIONS.sheet.rstrip())),
    ])
    decoded = workbooks.decode_workbooks(files)
    rows = workbooks.sheet_rows(decoded).collect()
    assert {r.source for r in rows} == {"a.xlsx", "a (1).xlsx", "nospace.xlsx"}
    assert not any(r.sheet == "Contents" for r in rows)
    reasons = sorted((r.path, r.reason) for r in workbooks.quarantine(decoded).collect())
    assert reasons == [("cut.xlsx", "unreadable"), ("nospace.xlsx", "missing_sheet:" + DIVISIONS.sheet)]
    catalog = sorted((r.path, r.sheet_no, r.n_rows, r.n_cols) for r in workbooks.sheet_catalog(decoded).collect())
    assert ("a.xlsx", 1, 1, 1) in catalog and ("a.xlsx", 2, 2, 7) in catalog
    dups = sorted(tuple(r) for r in workbooks.duplicates(workbooks.content_digests(files)).collect())
    assert dups == [("a (1).xlsx", "a (1).xlsx", 2), ("a.xlsx", "a (1).xlsx", 2)]


def damaged(content, part):
    """The workbook with one byte changed inside a compressed part."""
    info = zipfile.ZipFile(io.BytesIO(content)).getinfo(part)
    at = info.header_offset + 30 + len(info.filename) + info.compress_size // 2
    return content[:at] + bytes([content[at] ^ 0xFF]) + content[at + 1 :]


def repacked(content):
    """The workbook with its parts compressed by LZMA."""
    new = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(new, "w", zipfile.ZIP_LZMA) as out:
        for name in old.namelist():
            out.writestr(name, old.read(name))
    return new.getvalue()


def encrypted(content):
    """The workbook with every part marked as encrypted."""
    marked = bytearray(content)
    for sign, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = marked.find(sign)
        while at >= 0:
            marked[at + flags] |= 1
            at = marked.find(sign, at + 4)
    return bytes(marked)


def test_every_kind_of_damage_is_quarantined(spark):
    good = _book()
    files = _files(spark, [
        ("good.xlsx", good), ("cut.xlsx", good[:-200]), ("locked.xlsx", encrypted(good)), ("empty.xlsx", b""),
        ("damaged.xlsx", damaged(good, "xl/worksheets/sheet2.xml")), ("lzma.xlsx", damaged(repacked(good), "xl/worksheets/sheet2.xml")),
    ])
    decoded = workbooks.decode_workbooks(files)
    assert {r.source for r in workbooks.sheet_rows(decoded).collect()} == {"good.xlsx"}
    bad = {r.path for r in workbooks.quarantine(decoded).collect() if r.reason == "unreadable"}
    assert bad == {"cut.xlsx", "locked.xlsx", "empty.xlsx", "damaged.xlsx", "lzma.xlsx"}
