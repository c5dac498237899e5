"""Jobs over uploaded workbooks (``workbook_files``): decoding, quarantine, catalogs and the
published tables computed straight from the decoded sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegrid.layouts import ALL_ITEMS_CODE, GROUPS, MAJOR_GROUPS
from pricegrid.operators.series import latest_per_key
from pricegrid.operators.weights import total_weights
from pricegrid.plans import releases
from pricegrid.plans.panels import ReleasePanels
from pricegrid.session import new_work_path
from pricegrid.sources import tables, workbooks
from pricegrid.sources.staging import stage


def decoded_panels(spark: SparkSession, data_dir: str, decoded: DataFrame | None = None) -> ReleasePanels:
    """Release tables over the rows decoded from the uploaded workbooks."""
    decoded = decoded if decoded is not None else workbooks.decode_workbooks(tables.workbook_files(spark, data_dir))
    return ReleasePanels(
        workbooks.sheet_rows(decoded), tables.group_labels(spark, data_dir), tables.food_labels(spark, data_dir)
    )


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned rows of the two data sheets of every readable upload."""
    return workbooks.sheet_rows(workbooks.decode_workbooks(tables.workbook_files(spark, data_dir)))


def workbook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.quarantine(workbooks.decode_workbooks(tables.workbook_files(spark, data_dir), row_sheets=()))


def workbook_sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.sheet_catalog(workbooks.decode_workbooks(tables.workbook_files(spark, data_dir), row_sheets=()))


def workbook_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    digests = stage(workbooks.content_digests(tables.workbook_files(spark, data_dir)), "workbook_digests")
    return workbooks.duplicates(digests)


def release_long_divisions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    path = out or new_work_path(spark, "release_long_divisions")
    return releases.publish_long_divisions(decoded_panels(spark, data_dir), path)


def release_long_groups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    path = out or new_work_path(spark, "release_long_groups")
    return releases.publish_long_groups(decoded_panels(spark, data_dir), path)


def release_long_foods(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    path = out or new_work_path(spark, "release_long_foods")
    return releases.publish_long_foods(decoded_panels(spark, data_dir), path)


def _release_wide(spark: SparkSession, data_dir: str, report: str, out: str | None) -> DataFrame:
    root = out or new_work_path(spark, f"release_wide_{report}")
    p = decoded_panels(spark, data_dir)
    p.rejects(report).write.mode("overwrite").parquet(f"{root}/rejects")
    return releases.publish_wide(p, report, f"{root}/reports")


def release_wide_groups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ranked wide groups report of every decoded release; rejected releases are recorded beside it."""
    return _release_wide(spark, data_dir, "groups", out)


def release_wide_foods(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ranked wide foods report of every decoded release; rejected releases are recorded beside it."""
    return _release_wide(spark, data_dir, "foods", out)


def publish_release_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One run from uploaded workbooks to the five published tables.

    The workbooks are decoded once and the decoded records written to the work folder; all five
    tables, the quarantine and the report rejects are computed from that table.  Returns one row
    per written table with its path and row count.
    """
    root = out or new_work_path(spark, "release_tables")
    decoded = stage(workbooks.decode_workbooks(tables.workbook_files(spark, data_dir)), "decoded_workbooks")
    workbooks.quarantine(decoded).write.mode("overwrite").parquet(f"{root}/quarantine")
    p = decoded_panels(spark, data_dir, decoded)
    p.panel = stage(p.panel, "release_panel")
    long_divisions = releases.publish_long_divisions(p, f"{root}/long_divisions")
    long_groups = releases.publish_long_groups(p, f"{root}/long_groups")
    long_foods = releases.publish_long_foods(p, f"{root}/long_foods")
    p.all_rejects.write.mode("overwrite").parquet(f"{root}/wide_rejects")
    wide_g = stage(releases.publish_wide(p, "groups", f"{root}/wide_groups"), "release_wide_groups")
    wide_f = stage(releases.publish_wide(p, "foods", f"{root}/wide_foods"), "release_wide_foods")
    parts = [
        ("long_divisions", long_divisions),
        ("long_groups", long_groups),
        ("long_foods", long_foods),
        ("wide_groups", wide_g),
        ("wide_foods", wide_f),
        ("quarantine", spark.read.parquet(f"{root}/quarantine")),
    ]
    out_df = None
    for name, df in parts:
        part = df.groupBy().count().select(F.lit(name).alias("table"), F.lit(root).alias("path"), F.col("count").alias("rows"))
        out_df = part if out_df is None else out_df.unionByName(part)
    return out_df


def counted_panel(files: DataFrame, out: str) -> DataFrame:
    """Long rows of the sheets of office files, with ``office`` and ``release_month``; one file counts per release.

    Of several files for a release that is the newest readable one.  Unreadable files and missing sheets are recorded
    under ``out``.
    """
    decoded = stage(workbooks.decode_workbooks(files), "decoded_workbooks")
    workbooks.quarantine(decoded).write.parquet(f"{out}/quarantine")
    readable = decoded.filter(F.col("kind") == "book").select("path")
    newest = F.max_by("path", F.struct("modification_time", "path")).alias("source")
    newest_files = files.select("path", "modification_time", "office", "release_month").join(readable, "path", "left_semi")
    newest_files = newest_files.groupBy("office", "release_month").agg(newest)
    return ReleasePanels(workbooks.sheet_rows(decoded)).panel.join(newest_files, "source")


def release_diff(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How each series' index for a month changed from one release of an office to the next that prints it."""
    panel = counted_panel(tables.read_table(spark, data_dir, "office_workbooks"), out or new_work_path(spark, "release_diff"))
    series = ["office", "sheet", "code", "name", "date_month"]
    index = F.max_by("cpi_index", F.struct("index_col", "row_idx")).alias("cpi_index")
    printed = panel.groupBy(*series, "release_month").agg(index)
    earlier = Window.partitionBy(*series).orderBy("release_month")
    printed = printed.withColumn("prev_release", F.lag("release_month").over(earlier)).withColumn(
        "prev_index", F.lag("cpi_index").over(earlier)
    )
    return printed.filter(F.col("prev_release").isNotNull()).select(
        *series, "release_month", "prev_release", "prev_index", "cpi_index", (F.col("cpi_index") - F.col("prev_index")).alias("change")
    )


def archive_history(spark: SparkSession, archive: str, out: str | None = None) -> DataFrame:
    """Every month that any workbook of an archive prints, for each office, sheet and code.

    ``archive`` is a folder tree as ``workbooks.read_archive`` reads it.  A value comes from the newest release that has a number there,
    so an empty or damaged cell never hides an older value.
    """
    panel = counted_panel(workbooks.read_archive(spark, archive), out or new_work_path(spark, "archive_history"))
    latest = latest_per_key(
        panel.filter("cpi_index is not null"), ["office", "sheet", "code", "date_month"], ["release_month", "index_col", "row_idx"]
    )
    return latest.select("office", "sheet", "code", "date_month", "name", "release_month", "cpi_index", "pct_change")


def group_weights(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How much each group weighs in the all-items index of each office's newest release with a groups sheet."""
    panel = counted_panel(tables.read_table(spark, data_dir, "office_workbooks"), out or new_work_path(spark, "group_weights"))
    groups = stage(panel.filter(F.col("sheet") == GROUPS.sheet), "groups_sheets")
    newest = groups.groupBy("office").agg(F.max("release_month").alias("release_month"))
    index = F.max_by("cpi_index", F.struct("index_col", "row_idx")).alias("cpi_index")
    months = groups.join(newest, ["office", "release_month"]).groupBy("office", "release_month", "code", "date_month").agg(index)
    found = total_weights(months, ["office", "release_month"], ALL_ITEMS_CODE, MAJOR_GROUPS)
    return found.select("office", "release_month", "code", "weight", "n_months", "rmse")
