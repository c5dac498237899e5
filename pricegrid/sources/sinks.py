"""Writers for published tables.

Long tables go to CSV with a header, ordered by their sort keys.  Spark's CSV defaults trim
white space and escape quotes with a backslash; both are switched off here so that names keep
every byte, trailing spaces included.  Wide reports are written one table per release, each with
its own column order, in a single distributed job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, order_by: Sequence[str | Column]) -> None:
    """Write ``df`` as CSV part files that, read in name order, follow ``order_by``."""
    df.orderBy(*order_by).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a table written by ``write_csv``, line breaks inside names included."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"}
    return spark.read.options(**options, multiLine="true").schema(schema).csv(path)


def _csv_field(c: Column) -> Column:
    """A value as one CSV field: quoted when it holds a comma, quote or line break."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))


def write_wide_reports(wide: DataFrame, rank: DataFrame, key: str, columns: dict[str, str], path: str) -> None:
    """One CSV table per ``key`` value under ``path/<key>=<value>/``, columns in that key's rank order.

    ``columns`` maps each report label to its column in ``wide``.  Each line is assembled in Spark
    from the key's ordered label list, so the whole set of reports is a single job.
    """
    order = rank.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("position", "label"))).alias("_order"))
    labels = F.transform(F.col("_order"), lambda o: o["label"])
    values = F.create_map(*[x for lab, col in columns.items() for x in (F.lit(lab), F.col(f"`{col}`"))])
    header = order.select(
        key,
        F.lit(0).alias("_line_no"),
        F.lit(None).cast("date").alias("date_month"),
        F.concat_ws(",", F.lit("date_month"), F.lit("date_label"), F.transform(labels, _csv_field)).alias("value"),
    )
    body = wide.join(order, key).select(
        key,
        F.lit(1).alias("_line_no"),
        "date_month",
        F.concat_ws(
            ",",
            F.col("date_month").cast("string"),
            _csv_field(F.col("date_label")),
            F.transform(labels, lambda lab: _csv_field(F.element_at(values, lab))),
        ).alias("value"),
    )
    lines = header.unionByName(body).repartition(key).sortWithinPartitions(key, "_line_no", "date_month")
    writer = lines.select(key, "value").write.mode("overwrite")
    # The folder holds this run's reports only, whatever the session says about overwriting.
    writer.option("partitionOverwriteMode", "static").partitionBy(key).text(path)
