"""Alerts for monthly releases that do not arrive in time, from the stream of arriving workbooks.

The clock is the newest arrival from any office, so an office that falls silent is noticed as soon as others go on sending.
Each office keeps its releases as state and sets a timer for its next deadline.  An alert is raised when a deadline
passes, filled in when the release comes late, and withdrawn if files that were read out of order show that it came in time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricegrid.session import ship_package
from pricegrid.sources import tables, xlsx
from pricegrid.streaming.jobs import start, write_batch

ARRIVALS_SCHEMA = f"{tables.WORKBOOK_FILES_SCHEMA}, office string, release_month date"
_CHANGES = "office string, month int, arrived long, overdue boolean"
_MILLISECONDS_A_DAY = 86_400_000


def _due(month: int) -> int:
    """Milliseconds since 1970 at which the release of a month, counted from January 1970, is due."""
    after = month + 2
    return (pd.Timestamp(1970 + after // 12, after % 12 + 1, 1) - pd.Timestamp(1970, 1, 1)).days * _MILLISECONDS_A_DAY


def _readable(content: bytes | None) -> bool:
    try:
        return content is not None and all(True for _ in xlsx.decode(content, ()))
    except xlsx.UnreadableWorkbook:
        return False


def arrivals(files: DataFrame) -> DataFrame:
    """``office``, ``month`` (from January 1970), ``arrived`` (microseconds), ``readable`` and ``clock`` of each arriving file.

    Every file is listed twice: with a clock, which it moves, and without, since a row with a clock is dropped when it is late.
    Files without an office or month only move the clock.
    """
    ship_package(files.sparkSession)
    seconds = F.unix_date(F.col("modification_time").cast("date")) * F.lit(86_400) + F.hour("modification_time") * 3600 + F.minute("modification_time") * 60
    micros = ((seconds + F.expr("extract(SECOND FROM modification_time)")) * 1_000_000).cast("long")
    month = (F.year("release_month") - 1970) * 12 + F.month("release_month") - 1
    named = files.select("office", F.when(F.col("office").isNotNull(), month).alias("month"), micros.alias("arrived"), "content")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readable = pa.array([_readable(c.as_py()) for c in batch["content"]], pa.bool_())
            yield pa.record_batch([batch["office"], batch["month"], batch["arrived"], readable], names=["office", "month", "arrived", "readable"])

    checked = named.mapInArrow(check, "office string, month int, arrived long, readable boolean")
    clock = F.explode(F.array(F.timestamp_micros("arrived"), F.lit(None).cast("timestamp")))
    return checked.select("*", clock.alias("clock")).withWatermark("clock", "0 seconds")


def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of an office's alerts after new files or a passed deadline."""
    known = json.loads(state.get[0]) if state.exists else {"months": [], "arrived": {}, "alerts": {}}
    months, arrived, alerts = known["months"], known["arrived"], known["alerts"]
    for rows in batches:
        rows = rows.dropna(subset=["month"]).astype({"month": int})
        if len(rows):
            seen = [*months, int(rows["month"].min()), int(rows["month"].max())]
            months = [min(seen), max(seen)]
            for month, first in rows[rows["readable"]].groupby("month")["arrived"].min().dropna().items():
                arrived[str(month)] = min(int(first), arrived.get(str(month), int(first)))
    clock, changes, waiting = state.getCurrentWatermarkMs(), [], []
    # The month after the newest one is expected as well.
    for month in range(months[0], months[1] + 2) if months else ():
        at, due = arrived.get(str(month)), _due(month)
        if due > clock:
            waiting.append(due)
            continue
        overdue = at is None or at >= 1000 * due
        if alerts.get(str(month), [False, at]) != [overdue, at]:
            changes.append((key[0], month, at, overdue))
        if overdue or str(month) in alerts:
            alerts[str(month)] = [overdue, at]
    state.update((json.dumps({"months": months, "arrived": arrived, "alerts": alerts}),))
    if waiting:
        # A timer goes off once the clock is past it.
        state.setTimeoutTimestamp(min(waiting) - 1)
    names = ["office", "month", "arrived", "overdue"]
    if changes:
        yield pd.DataFrame(changes, columns=names).astype({"month": "int32", "arrived": "Int64", "overdue": bool})


def watch_releases(files: DataFrame, sink: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Write every change of an alert to ``sink``, once, however often the query is stopped and restarted.

    ``files`` is a stream of ``ARRIVALS_SCHEMA``.
    """
    changes = arrivals(files).groupBy("office").applyInPandasWithState(follow, _CHANGES, "known string", "append", GroupStateTimeout.EventTimeTimeout)
    return start(changes, lambda batch, batch_id: write_batch(batch, sink, batch_id), checkpoint, available_now, processing_time)


def _month_start(months: Column) -> Column:
    return F.make_date(1970 + F.floor(months / 12).cast("int"), F.pmod(months, F.lit(12)) + 1, F.lit(1))


def open_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that stand: ``office``, ``release_month``, ``due`` and ``arrived_at``, null while nothing readable has come."""
    last = changes.groupBy("office", "month").agg(F.max_by(F.struct("arrived", "overdue"), "batch_id").alias("last")).where("last.overdue")
    arrived = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, last.arrived / 1000000)")
    return last.select("office", _month_start(F.col("month")).alias("release_month"), _month_start(F.col("month") + 2).alias("due"), arrived.alias("arrived_at"))


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that stand after all changes in a sink."""
    return open_alerts(spark.read.schema(f"{_CHANGES}, batch_id long").parquet(sink))
