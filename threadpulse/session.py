"""Session helpers: a local session for tests and tools, and scratch folders.

Shared scratch space comes from the session's ``spark.checkpoint.dir``, the
folder a cluster names for checkpoints.  A local folder is created only when the
setting is absent, which is the case for local runs and tests.
"""

from __future__ import annotations

import os
import re
import sys
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "threadpulse") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ensure_worker_python(spark)
    return spark


def ensure_worker_python(spark: SparkSession) -> None:
    """In local mode, run Python workers with this interpreter unless one is configured.

    Grouped pandas kernels need workers with the same Python and libraries as
    the calling process; on a cluster the deployment names the interpreter.
    """
    _ship_package_by_value()
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    if os.environ.get("PYSPARK_PYTHON") or spark.conf.get("spark.pyspark.python", None):
        return
    sc.pythonExec = sys.executable


def _ship_package_by_value() -> None:
    """Pickle this package's kernels by value, so workers need not have it installed."""
    from pyspark import cloudpickle

    import threadpulse

    try:
        cloudpickle.register_pickle_by_value(threadpulse)
    except ValueError:
        pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, or None when it is unset."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only if none is set."""
    sc = spark.sparkContext
    active = sc._jsc.sc().getCheckpointDir()
    if active.isDefined():
        return active.get()
    current = checkpoint_dir(spark)
    if not current:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="threadpulse-ckpt-")
    sc.setCheckpointDir(current)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
