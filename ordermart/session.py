"""Session settings and shared-storage helpers.

The library never chooses where a cluster keeps intermediate data: it reads
``spark.checkpoint.dir`` from the session. Only a local-mode session without
that setting (a laptop or a unit test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# SQL settings the jobs are designed around. AQE re-plans joins at runtime:
# it turns a join into a broadcast only when the measured shuffle size of a
# side is under the threshold, and splits skewed partitions (a reseller
# account holding a large share of all orders) into several tasks.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "ordermart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.scheduler.mode", "FAIR")
    for key, value in RECOMMENDED_SQL_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session may fall back to a new temporary folder; on a
    cluster a machine-local folder would be invisible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can reach")
        root = tempfile.mkdtemp(prefix="ordermart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, never-used folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ordermart/{label}-{uuid.uuid4().hex}"


def settle(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to shared storage and read it back.

    Later steps start from the stored rows, so a lost executor costs a reread
    and never a different answer.
    """
    path = scratch_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_together(spark: SparkSession, tasks: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs at the same time and return their results by name.

    Each runs in a thread and a scheduler pool of its own, so that small jobs fill the
    cores that the last tasks of a large one leave idle. A failure stops no other task;
    the first one is raised after all have ended.
    """
    def run(name: str, task: Callable[[], object]) -> object:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return task()

    with ThreadPoolExecutor(max(1, len(tasks))) as threads:
        started = {name: threads.submit(run, name, task) for name, task in tasks.items()}
    return {name: future.result() for name, future in started.items()}
