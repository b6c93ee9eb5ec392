"""Session settings and the shared folder used for checkpoints and written tables.

Every job in the library runs on the SparkSession it is handed. The helpers
here only fill in what a job needs and the session does not provide yet.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job of this library is tuned for: adaptive execution (runtime
# re-planning, skew splitting of sort-merge joins, partition coalescing to
# about 128 MiB per reduce task) and UTC so that DATE arithmetic never
# depends on the cluster's time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

_local_scratch: dict[str, str] = {}


def build_session(app_name: str = "patronlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder of its own; a cluster
    session without it is an error, since a machine-local folder is not
    visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        key = sc.applicationId
        if key not in _local_scratch:
            _local_scratch[key] = tempfile.mkdtemp(prefix="patronlens-")
        return _local_scratch[key]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder all executors share")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable on this session."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, for one written table."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Write partitioned tables inside this block without sorting the rows first.

    Spark sorts all rows of a task by partition, to have one file open at a
    time. Here a task has a file open for each partition, up to ``most``; only
    rows of further partitions are sorted. The files' buffers hold encoded and
    compressed columns, far less than the rows laid out for a sort. The
    session's own setting is back afterwards.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    own = spark.conf.get(key)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, own)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Jobs that run pandas UDFs call this once per application; the package is
    zipped on the driver and distributed with ``addPyFile``. A cluster that
    already installs the package on its executors loses nothing by it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="patronlens-pkg-"), "patronlens.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(root)))
    sc.addPyFile(target)
    _shipped.add(sc.applicationId)
