"""Intermediate tables written to the shared work folder.

Writing a table and reading it back cuts the lineage: later stages start from files that survive
the loss of any executor, and the planner sees their real size when choosing join strategies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricegrid.session import new_work_path


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the work root and return the table read back."""
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def free_exchanges(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of tables that nothing refers to any more.

    It does so whenever the driver collects its garbage, which a job of few large steps may not bring about before its end.
    """
    spark.sparkContext._jvm.System.gc()
