"""Session and workspace helpers.

The library never picks a storage location on its own on a cluster: state
that must survive executor loss (round state, fitted models, lineage cuts)
goes below the checkpoint folder the cluster names in
``spark.checkpoint.dir``.  Only in local mode, where one machine is the whole
cluster, a fresh folder below the system temp dir is taken when none is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "chunkclust",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the library is tuned for.

    AQE coalesces the many small post-shuffle partitions of summary
    aggregates and splits skewed join partitions; the UI stays off.
    """
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", "16g"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The configured ``spark.checkpoint.dir`` comes first: it is the same for
    every session, so a stopped job finds its state again, while the
    context's own folder is new each time.  When neither is set and the
    master is local, a new folder below the temp dir is created and
    registered; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    d = sc.getCheckpointDir()
    if conf_dir and not d:
        sc.setCheckpointDir(conf_dir)
    if conf_dir or d:
        return (conf_dir or d).rstrip("/")
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="chunkclust-")
        sc.setCheckpointDir(d)
        return d
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def side_by_side(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Results of independent jobs that run at the same time, so that one uses the cores that another leaves idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [found.result() for found in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder}/{name}.parquet"


def ship_package(spark: SparkSession) -> None:
    """Makes ``chunkclust`` importable in Python workers (once per context).

    Arrow-batched pandas functions of the library run in Python workers;
    this adds a zip of the package with ``addPyFile`` -- the programmatic
    form of ``spark-submit --py-files``.  The zip is written to a new
    folder below the session's checkpoint root.
    """
    sc = spark.sparkContext
    if getattr(sc, "_chunkclust_shipped", False):
        return
    import chunkclust
    import shutil
    pkg = os.path.dirname(os.path.abspath(chunkclust.__file__))
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        # A remote checkpoint store: stage the zip next to the driver process.
        local = tempfile.mkdtemp(prefix="chunkclust-pkg-")
    out = os.path.join(local, f"pkg-{uuid.uuid4().hex[:8]}")
    os.makedirs(out, exist_ok=True)
    zipped = shutil.make_archive(os.path.join(out, "chunkclust"), "zip", os.path.dirname(pkg), "chunkclust")
    sc.addPyFile(zipped)
    sc._chunkclust_shipped = True
