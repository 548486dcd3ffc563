"""Session settings the warehouse jobs rely on.

Every job works in UTC: a payment's date is the UTC calendar date of its instant, and
timestamps without a zone are UTC wall-clock times. Jobs that cut lineage or store
intermediate tables use the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which all date and wall-time logic assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh private folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of the executor that wrote it.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstar-checkpoints-"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder for stored warehouse tables when a job is not given one explicitly.

    ``reelstar.warehouse.dir`` wins when set; otherwise a ``reelstar`` folder inside the
    shared checkpoint folder.
    """
    configured = spark.conf.get("reelstar.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark).rstrip("/") + "/reelstar-warehouse"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect; used by tests and the CLI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("reelstar")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
