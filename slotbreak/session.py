"""Session helpers: a configured SparkSession and shared work folders.

Jobs that must cut lineage or write intermediate tables do so below the folder named
by ``spark.checkpoint.dir``.  On a cluster that setting must point to shared storage;
only a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "slotbreak", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Prune the large side of a shuffle join by a bloom filter of the selective side
        # (tracking joined to the few slot receivers of a play).
        .config("spark.sql.optimizer.runtime.bloomFilter.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a temporary one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="slotbreak-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return sc.getCheckpointDir() or root


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


_shipped: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, as ``--py-files`` would.

    Functions defined at module level in the package (for example the state function
    of a streaming aggregation) are sent to workers by reference, so the workers must
    be able to import the package.  The package is zipped once per application and
    added with ``addPyFile``; Spark copies the archive to every executor.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped:
            return
        pkg = os.path.dirname(os.path.abspath(__file__))
        archive = shutil.make_archive(
            os.path.join(tempfile.mkdtemp(prefix="slotbreak-pyfiles-"), "slotbreak"), "zip",
            root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg))
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (local, HDFS, object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def content_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes and number of the files below ``path``, which change when data arrives."""
    fs, p = _fs_path(spark, path)
    summary = fs.getContentSummary(p)
    return int(summary.getLength()), int(summary.getFileCount())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]
