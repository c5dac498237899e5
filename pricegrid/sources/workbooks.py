"""Distributed ingestion of uploaded XLSX workbooks.

Files arrive as rows of a binary-file listing (``path, modification_time, length, content``), as
``spark.read.format("binaryFile")`` or ``readStream`` yields them.  A zip cannot be split, so each
file is decoded whole inside one task by ``mapInArrow``; parallelism comes from the number of
files, and no file ever passes through the driver.  The decoder emits one record stream:

- ``row``: a worksheet row of a requested sheet, with its cells;
- ``sheet``: one summary per sheet (position, name, rows with content, greatest column);
- ``book``: one per readable file, with its date system;
- ``unreadable``: one per file that cannot be decoded, with the error.

Everything after decoding (sheet selection, quarantine, catalogs, duplicates) is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.layouts import DATA_SHEETS
from pricegrid.operators.skew import spread_join
from pricegrid.session import ship_package
from pricegrid.sources import xlsx

DATA_SHEET_NAMES = tuple(layout.sheet for layout in DATA_SHEETS)

DECODED_SCHEMA = (
    "kind string, path string, sheet_no int, sheet string, row_idx int, cells array<string>, "
    "n_rows bigint, n_cols int, date1904 boolean, reason string"
)
_ARROW_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("path", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet", pa.string()),
        ("row_idx", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("n_rows", pa.int64()),
        ("n_cols", pa.int32()),
        ("date1904", pa.bool_()),
        ("reason", pa.string()),
    ]
)
_EMPTY = dict.fromkeys(_ARROW_SCHEMA.names)
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Output batches back to the JVM hold at most this many decoded rows, even for a huge workbook.
_ROWS_PER_BATCH = 10_000


def _batches(path: str, content: bytes | None, row_sheets: Sequence[str] | None) -> list[pa.RecordBatch]:
    """A file's records, held as Arrow batches until the whole file has proved readable."""
    held: list[pa.RecordBatch] = []
    records: list[dict] = []
    try:
        if content is None:
            raise xlsx.UnreadableWorkbook("no content")
        for record in xlsx.decode(content, row_sheets):
            records.append({**_EMPTY, **record, "path": path})
            if len(records) == _ROWS_PER_BATCH:
                held.append(pa.RecordBatch.from_pylist(records, schema=_ARROW_SCHEMA))
                records = []
    except xlsx.UnreadableWorkbook as exc:
        held, records = [], [{**_EMPTY, "kind": "unreadable", "path": path, "reason": str(exc)}]
    return [*held, pa.RecordBatch.from_pylist(records, schema=_ARROW_SCHEMA)]


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All workbooks under ``root``, whose folders name the office and month: ``.../office=X/release_month=2023-01-01/...``.

    Returns a binary-file listing with ``office`` and ``release_month``.  ``path`` is the path below ``root``, with a slash in front;
    ``modification_time`` has no zone and means UTC.  Any store that Spark reads will do.
    """
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.xlsx").load(root)
    since = F.expr("make_dt_interval(0, 0, 0, unix_micros(modificationTime) / 1000000)")
    top = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    path = F.concat(F.lit("/"), F.substring_index("path", f"{top}/", -1))
    key = lambda name: F.regexp_extract("path", f"/{name}=([^/]*)/", 1)
    return files.select(
        path.alias("path"), (F.lit("1970-01-01").cast("timestamp_ntz") + since).alias("modification_time"), "length", "content",
        key("office").alias("office"), key("release_month").cast("date").alias("release_month"),
    )


def decode_workbooks(files: DataFrame, row_sheets: Sequence[str] | None = DATA_SHEET_NAMES) -> DataFrame:
    """Decoded record stream (``DECODED_SCHEMA``) of every file; rows only for ``row_sheets``."""
    sheets = None if row_sheets is None else tuple(row_sheets)
    spark = files.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(64 * 1024 * 1024))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                yield from _batches(path, content, sheets)

    return files.select("path", "content").mapInArrow(run, DECODED_SCHEMA)


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """Positioned rows ``(source, sheet, row_idx, cells)``, source being the upload path."""
    return decoded.filter(F.col("kind") == "row").select(
        F.col("path").alias("source"), "sheet", "row_idx", "cells"
    )


def quarantine(decoded: DataFrame, required: Sequence[str] = DATA_SHEET_NAMES) -> DataFrame:
    """(path, reason): ``unreadable``, or ``missing_sheet:<name>`` for each required sheet absent by exact name."""
    unreadable = decoded.filter(F.col("kind") == "unreadable").select("path", F.lit("unreadable").alias("reason"))
    wanted = decoded.filter(F.col("kind") == "book").select(
        "path", F.explode(F.array(*[F.lit(s) for s in required])).alias("sheet")
    )
    present = decoded.filter(F.col("kind") == "sheet").select("path", "sheet")
    missing = wanted.join(present, ["path", "sheet"], "left_anti").select(
        "path", F.concat(F.lit("missing_sheet:"), F.col("sheet")).alias("reason")
    )
    return unreadable.unionByName(missing)


def sheet_catalog(decoded: DataFrame) -> DataFrame:
    """Every sheet of every readable file with its size and date system."""
    return decoded.filter(F.col("kind") == "sheet").select("path", "sheet_no", "sheet", "n_rows", "n_cols", "date1904")


def duplicates(hashes: DataFrame) -> DataFrame:
    """Paths whose bytes equal another upload's, from ``(path, length, digest)`` rows.

    Only digests travel through the shuffle, never the file bytes.
    """
    groups = (
        hashes.groupBy("length", "digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("group_path"))
        .filter(F.col("copies") > 1)
    )
    # One content may be uploaded very many times; such a group is spread over many tasks.
    return spread_join(hashes, groups, ["length", "digest"], spread=["path"]).select("path", "group_path", "copies")


def content_digests(files: DataFrame) -> DataFrame:
    """(path, length, SHA-256 of the content) per file."""
    return files.select("path", F.length("content").cast("long").alias("length"), F.sha2(F.col("content"), 256).alias("digest"))
