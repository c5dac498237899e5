"""Label lookups kept as CSV files: code, name as printed in the sheets, short display label.

Codes are text with leading zeros, so every value is a string; the line position in the file is kept as ``line_no``
because for groups it is also the display order.  Lookups are small (their labels become columns of reports), so one is
read as a whole, which keeps every byte of its values, line breaks included.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lookup_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A lookup CSV with a header (a UTF-8 byte order mark and any line ends are fine) plus its ``line_no``, from 1.

    Columns are taken by position.  An empty value is null, a quoted empty one is an empty text.
    """
    content = spark.read.text(path, wholetext=True).first()[0].removeprefix("\ufeff")
    lines = [line for line in csv.reader(io.StringIO(content, newline=""), quoting=csv.QUOTE_NOTNULL) if line][1:]
    rows = [(*(line + [None] * len(columns))[: len(columns)], i) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns) + ", line_no int")


def write_lookup_csv(df: DataFrame, path: str, columns: list[str], byte_order_mark: bool = False) -> None:
    """Write a lookup as one CSV file, as spreadsheet programs save it: UTF-8, CRLF between lines, none after the last.

    Lines follow ``line_no``, ties by the first column.  Values with a comma, quote or line break are quoted, and so are empty ones,
    which would read as null.  A lookup fits the driver: its labels become columns of reports.
    """

    def field(value: str) -> str:
        return '"' + value.replace('"', '""') + '"' if not value or any(c in value for c in ',"\r\n') else value

    rows = df.orderBy("line_no", columns[0]).select(*columns).collect()
    lines = [",".join("" if v is None else field(v) for v in row) for row in (columns, *rows)]
    content = ("\ufeff" if byte_order_mark else "") + "\r\n".join(lines)
    context = df.sparkSession.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(content.encode()))
    finally:
        out.close()


def lookup_problems(df: DataFrame, lookup: str, code: str, label: str, line: str = "line_no") -> DataFrame:
    """Problems that make a lookup unusable: repeated codes, labels or lines, and null labels."""

    def repeated(col: str, problem: str) -> DataFrame:
        return (
            df.filter(F.col(col).isNotNull())
            .groupBy(col)
            .count()
            .filter(F.col("count") > 1)
            .select(F.col(col).cast("string").alias("value"), F.lit(problem).alias("problem"))
        )

    nulls = df.filter(F.col(label).isNull()).select(F.lit(None).cast("string").alias("value"), F.lit("null_label").alias("problem")).distinct()
    out = repeated(code, "duplicate_code").unionByName(repeated(label, "duplicate_label")).unionByName(
        repeated(line, "duplicate_line")
    ).unionByName(nulls)
    return out.select(F.lit(lookup).alias("lookup"), "value", "problem")
