"""Readers for the tables a data folder holds, one Parquet file or folder per table.

``sheet_rows`` holds decoded worksheet rows ``(source, sheet, row_idx, cells)``; ``workbook_files``
holds uploaded workbooks in the shape of a binary-file listing; ``index_obs`` holds long series
feeds; ``group_labels`` and ``food_labels`` are the label lookups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_ROWS_SCHEMA = "source string, sheet string, row_idx int, cells array<string>"
WORKBOOK_FILES_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
INDEX_OBS_SCHEMA = (
    "office string, panel string, release_month date, code string, name string, date_month date, "
    "cpi_index double, pct_change double, received_at timestamp_ntz"
)
GROUP_LABELS_SCHEMA = "code_good_service string, name_good_service string, short_name_good_service string, line_no int"
FOOD_LABELS_SCHEMA = "code_food string, name_food string, short_name_food string, line_no int"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sheet_rows(spark: SparkSession, data_dir: str, sheets: Iterable[str] | None = None) -> DataFrame:
    """Decoded sheet rows, optionally only the named sheets (the filter reaches the Parquet scan)."""
    df = read_table(spark, data_dir, "sheet_rows").select("source", "sheet", "row_idx", "cells")
    if sheets is not None:
        df = df.filter(F.col("sheet").isin(list(sheets)))
    return df


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files").select("path", "modification_time", "length", "content")


def index_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_obs").select(
        "office", "panel", "release_month", "code", "name", "date_month", "cpi_index", "pct_change", "received_at"
    )


def group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "group_labels").select(
        "code_good_service", "name_good_service", "short_name_good_service", "line_no"
    )


def food_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "food_labels").select("code_food", "name_food", "short_name_food", "line_no")
