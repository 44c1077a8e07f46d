"""Session settings the library relies on.

All business dates are UTC dates, so every job runs with a UTC session time zone.
Shuffle width is left to the cluster; adaptive execution coalesces small
partitions and splits skewed ones at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "storeledger",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Dates are derived in UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.sources.partitionOverwriteMode", None) != "dynamic":
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder for job outputs on the storage the cluster shares.

    The warehouse directory of the session is the shared location; ``name`` is a
    sub-folder under it.
    """
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/" + name


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    When the session names none (a test or a laptop), the session's warehouse
    folder is used instead and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = shared_dir(spark, "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df):
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used inside iterative jobs so that a lost executor recomputes from the
    checkpoint rather than from the start of a long lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
