"""Spark session settings and the shared folder for materialised intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the ledger jobs are tuned for.  Adaptive execution re-plans joins
# from runtime sizes (turning small sides into broadcasts and splitting skewed
# partitions), which is how dimension-sized tables derived from the data are
# broadcast only when they are actually small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[8]", app: str = "stake-ledger", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf.update(
        {
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false",
            # A local driver also runs the tasks; the ledger's plans are deep, so
            # keep few finished query descriptions in the status store.
            "spark.driver.memory": "6g",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.retainedJobs": "100",
            "spark.ui.retainedStages": "200",
        }
    )
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written intermediate tables.

    Uses the session's checkpoint directory.  Only a local session may leave it
    unset; it then gets one under its warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf = os.path.join(warehouse.removeprefix("file:"), "stake-ledger-checkpoints")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's tables."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute a table once, write it as Parquet in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the rows in
    one job (an RDD checkpoint of an uncached plan computes it twice), and
    later readers get column pruning, pushed filters and file statistics for
    adaptive planning.  An executor lost afterwards costs nothing: the rows
    are already in shared storage.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)
