"""Session settings and the shared working folder.

Jobs that write intermediate tables (attempt logs, registries, stream
checkpoints) put them under the cluster's shared checkpoint folder, read
from ``spark.checkpoint.dir``. On a cluster that setting must name shared
storage; only a local session without it gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution re-plans joins and
# skewed partitions at runtime, Arrow batches stay small because one row of a
# page table is a whole HTML page, and streaming state (one entry per listing
# for first sightings) lives in RocksDB on local disk rather than on the heap.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "coverlens", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for ``DataFrame.checkpoint``.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session gets a new local folder; any other
    session fails, since executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="coverlens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder path under the shared checkpoint folder, unique per call."""
    return f"{checkpoint_root(spark)}/coverlens/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Operators that run Python on executors call this before planning. The
    package is zipped once per application and added with ``addPyFile``,
    the same mechanism as ``spark-submit --py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="coverlens-pyfiles-")
    archive = os.path.join(out_dir, "coverlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(root, name)
                    rel = os.path.relpath(path, os.path.dirname(package_dir))
                    zf.write(path, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(app)
