"""Session settings and the shared work folder.

Crawl rounds, saved tables and checkpoints live below the folder the
cluster names in ``spark.checkpoint.dir``.  A session without one (a local
run or a test) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "sitegraph", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs (tests, examples)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sitegraph.scanPartitions", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
        .config("spark.sql.execution.pythonUDF.arrow.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a local-mode session (a test or an example on one machine) without
    that setting gets a fresh folder of its own; on a cluster a machine-local
    folder would be invisible to the other executors, so the setting is
    required there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is not None:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: crawl state and checkpoints need a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="sitegraph-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's state."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:") :]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors (as ``--py-files``
    would), once per application."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="sitegraph-pkg-")
    archive = shutil.make_archive(
        os.path.join(out_dir, "sitegraph"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="sitegraph"
    )
    sc.addPyFile(archive)
