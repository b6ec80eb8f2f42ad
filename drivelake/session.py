"""Session helpers: a tuned builder and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every drivelake job relies on. Adaptive execution re-plans joins and
#: coalesces or splits skewed shuffle partitions at runtime.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "drivelake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from the session (``SparkContext.getCheckpointDir`` or ``spark.checkpoint.dir``).
    Raises when unset: staging data on a machine-local folder would not survive the loss
    of an executor on a cluster.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique path under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that lack it (``addPyFile`` of a zip).

    Clusters usually install the package or pass it with ``--py-files``; this covers
    sessions started without either. Python UDFs, pandas UDFs and ``applyInPandas``
    functions defined here are then importable on every worker.
    """
    import os
    import tempfile
    import zipfile

    if spark.conf.get("spark.drivelake.shipped", "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="drivelake-"), "drivelake.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set("spark.drivelake.shipped", "true")
