"""Streaming ingestion of workbooks and streaming upkeep of the current vintage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricegrid.operators import vintage
from pricegrid.plans.panels import LONG_GROUPS_COLS, ReleasePanels
from pricegrid.sources import tables, workbooks
from pricegrid.sources.current_table import CurrentTable


def workbook_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """Arriving workbook files as a stream.

    ``landing`` holds Parquet files of binary-file rows (``path, modification_time, length,
    content``); a folder of raw ``.xlsx`` files can be read the same way with
    ``spark.readStream.format("binaryFile")``.
    """
    return (
        spark.readStream.schema(tables.WORKBOOK_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def obs_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """Arriving office feed rows (``index_obs`` shape) as a stream."""
    return spark.readStream.schema(tables.INDEX_OBS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the batch's rows as partition ``batch_id=<id>``, replacing only that partition."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def ingest_workbooks(
    files: DataFrame, sink: str, quarantine: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Decode each arriving workbook once: data-sheet rows to ``sink``, failures to ``quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = workbooks.decode_workbooks(batch).persist()
        write_batch(workbooks.sheet_rows(decoded), sink, batch_id)
        write_batch(workbooks.quarantine(decoded), quarantine, batch_id)
        decoded.unpersist()

    return start(files, handle, checkpoint, available_now, processing_time)


def grow_long_groups(
    files: DataFrame,
    group_labels: DataFrame,
    sink: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append the labelled long groups rows of each arriving release to ``sink``, exactly once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = workbooks.decode_workbooks(batch, row_sheets=workbooks.DATA_SHEET_NAMES).persist()
        panels = ReleasePanels(workbooks.sheet_rows(decoded), group_labels, staged=False)
        write_batch(panels.long_groups.select(*LONG_GROUPS_COLS), sink, batch_id)
        write_batch(workbooks.quarantine(decoded), quarantine, batch_id)
        decoded.unpersist()

    return start(files, handle, checkpoint, available_now, processing_time)


def maintain_current(
    rows: DataFrame, table: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Upsert each batch of feed rows into the current table at ``table``.

    A replayed batch merges the same rows again, which changes nothing, so the table ends equal
    to the batch result however often the query is stopped and restarted.
    """
    store = CurrentTable(rows.sparkSession, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, vintage.merge_current)

    return start(rows, handle, checkpoint, available_now, processing_time)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows appended by a streaming job, without the batch id; none if no batch had rows."""
    return spark.read.schema(schema).parquet(path).drop("batch_id")
