"""Session helpers: a local session for command-line runs and tests, and the
shared scratch folder that jobs use for checkpoints and written tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "givelens") -> SparkSession:
    """A local session sized for small runs: few shuffle partitions, adaptive
    execution on, UI off, UTC session time zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("GIVELENS_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write checkpoints, restart markers and intermediate tables below it,
    so they survive the loss of any executor. On a local master with no
    setting, a fresh local folder is taken and registered; on a real cluster
    the setting is required, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="givelens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_code() -> None:
    """Pickle this package by value, so executors need not have it installed."""
    import givelens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(givelens)


#: Applications whose executors have this package as a file.
HAVE_PACKAGE: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to every executor as a file, for tasks that keep state in its modules."""
    sc = spark.sparkContext
    if sc.applicationId not in HAVE_PACKAGE:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        folder = tempfile.mkdtemp(prefix="givelens-package-")
        sc.addPyFile(shutil.make_archive(f"{folder}/givelens", "zip", root, "givelens"))
        HAVE_PACKAGE.add(sc.applicationId)
