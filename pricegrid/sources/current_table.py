"""A current table kept as one folder of Parquet files per year of the observation month.

An upsert reads only the years that the new rows touch and writes the merged years to a new folder.  A
manifest, written last, then names the folder of every year.  Readers follow the newest complete manifest, so an upsert that stops
midway changes nothing, and repeating it (a replayed streaming batch) gives the same table.
Work per upsert follows the years a batch touches (a feed release repeats 13 months, so one or two).
Folders of replaced years stay until the owner of the table deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "obs_year"
MONTH = "date_month"
# Files per year: enough for a year that holds most rows to be written by many tasks.
BUCKETS = 16


class CurrentTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifests(self) -> list[int]:
        """Numbers of the complete manifests."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifests")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        done = lambda folder: fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
        return sorted(int(st.getPath().getName()) for st in fs.listStatus(path) if done(st.getPath()))

    def folders(self) -> dict[int, str]:
        """The folder of each year; a set of years is bounded by the calendar."""
        numbers = self._manifests()
        if not numbers:
            return {}
        rows = self.spark.read.schema("year int, folder string").json(f"{self.root}/manifests/{numbers[-1]}")
        return {r.year: r.folder for r in rows.collect()}

    def read(self, years: list[int] | None = None) -> DataFrame | None:
        """The table or some of its years, or None if it holds none of them."""
        found = [f"{self.root}/{folder}" for year, folder in self.folders().items() if years is None or year in years]
        return self.spark.read.parquet(*found) if found else None

    def write_years(self, rows: DataFrame) -> dict[int, str]:
        """Write rows to a new folder and return the folder of each year; readers do not see them yet."""
        folder = f"data/{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(*(c for c in rows.columns if c != MONTH)), F.lit(BUCKETS))
        rows = rows.withColumn(PARTITION, F.year(MONTH)).repartition(PARTITION, bucket)
        rows.write.partitionBy(PARTITION).parquet(f"{self.root}/{folder}")
        years = self.spark.read.parquet(f"{self.root}/{folder}").select(PARTITION).distinct().collect()
        return {r[0]: f"{folder}/{PARTITION}={r[0]}" for r in years}

    def switch(self, folders: dict[int, str]) -> None:
        """Make the given years' folders current, together and at once."""
        number = max(self._manifests(), default=0) + 1
        rows = sorted((self.folders() | folders).items())
        manifest = self.spark.createDataFrame(rows, "year int, folder string").coalesce(1)
        manifest.write.mode("overwrite").json(f"{self.root}/manifests/{number}")

    def upsert(self, new_rows: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the years that ``new_rows`` touch by ``merge(current rows of those years, new_rows)``."""
        years = [r[0] for r in new_rows.select(F.year(MONTH)).distinct().collect()]
        if years:
            self.switch(self.write_years(merge(self.read(years), new_rows)))
