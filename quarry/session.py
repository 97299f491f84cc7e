"""Session construction and the shared folder where jobs keep their tables.

Jobs write their tables (raw loads, marts, quarantines, ledgers, model runs,
stream checkpoints) under a shared root folder. On a cluster that root is the
folder named by ``spark.checkpoint.dir``, which must be shared storage; it is
read from the running session and never replaced. Only when it is unset (a
bare local session) does the root fall back to the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "quarry", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Timestamps are wall-clock values (TIMESTAMP_NTZ) throughout, and the session
    time zone is pinned to UTC so that text parsing never shifts a wall clock.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for job tables: the session's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_quarry"
    return root.rstrip("/")


def new_run_id() -> str:
    return uuid.uuid4().hex


def new_run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{state_root(spark)}/{job}/{run_id or new_run_id()}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Operators that run Python on executors (pandas UDFs, grouped maps) call
    this once per Spark application; the zipped package is distributed by
    Spark itself.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="quarry-pyfiles-")
    archive = os.path.join(out_dir, "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
