"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from runtime sizes
# (broadcasting a side only when it measures under the threshold), splits skewed join partitions
# and coalesces small shuffle partitions; timestamps carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Rows handed to the workbook decoder are whole files; bound each Arrow batch by bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def build_session(
    master: str | None = None, app_name: str = "pricegrid", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus any overrides given in ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Python workers get at most ``rows`` rows at once in queries that run meanwhile, so that long texts take less memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), rows) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


_local_roots: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables that jobs write: the session's ``spark.checkpoint.dir``.

    On a cluster it must be set, since executors on other hosts read what is written there.  A
    local session without it gets a fresh temporary folder, which is also made its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="pricegrid-")
        spark.sparkContext.setCheckpointDir(_local_roots[app])
    return _local_roots[app]


def new_work_path(spark: SparkSession, name: str) -> str:
    """A folder under the work root that no earlier run used."""
    return f"{work_root(spark)}/pricegrid/{name}-{uuid.uuid4().hex[:16]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    A deployment that installs the package on
    every host does not need this; otherwise a zip of the package is added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = new_work_path(spark, "pyfiles")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in local:
        local = tempfile.mkdtemp(prefix="pricegrid-pyfiles-")
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "pricegrid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
