"""Session settings and the shared folder that jobs write to.

Jobs that materialise intermediate results or write tables use the cluster's
shared checkpoint folder, named by ``spark.checkpoint.dir``.  A folder of our
own is chosen only when the setting is missing and Spark runs in local mode;
on a cluster a missing setting is an error, because a machine-local folder
would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="zoneflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder and cut its lineage.

    Later reads see exactly these rows, and a lost executor re-reads them
    instead of recomputing the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block every action removes its shuffle files as soon as it ends.

    A job of many steps that stages each one needs them no longer; otherwise
    they stay until the driver happens to collect garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/zoneflow-{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
