"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming state or write intermediate tables use the folder
named by spark.checkpoint.dir, which on a cluster must be shared storage. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared work folder: spark.checkpoint.dir, or a fresh local folder in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = id(sc)
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="cinecat-")
    root = _LOCAL_ROOT[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Jobs with Python stages (HTML extraction, frequent-item summaries) need it on the
    executors; the package is zipped into the work folder and added with addPyFile.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="cinecat-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "cinecat"), "zip", root_dir=os.path.dirname(package_dir), base_dir="cinecat"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


#: Upper bounds of one Arrow batch sent to a Python stage.
BATCH_ROWS = 2_000
BATCH_BYTES = 16 << 20


def python_stages(spark: SparkSession) -> None:
    """Prepare a session for Python stages over whole texts or pages.

    The package reaches the executors, and Arrow batches are bounded in rows and bytes, so
    a run of long texts never has to fit a worker's memory at once.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def build_session(master: str = "local[*]", app: str = "cinecat", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: adaptive execution with partition
    coalescing and skew-join splitting, UTC session time, Arrow transfer and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
