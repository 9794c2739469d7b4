"""Session construction and the shared locations jobs write to.

Jobs never pick machine-local folders.  Outputs go below ``cairn.output.dir``
(or the warehouse directory when it is unset) and lineage is cut with
``DataFrame.checkpoint`` into ``spark.checkpoint.dir``, both of which name
shared storage on a cluster.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "cairn.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "cairn",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and skew joins on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All event times in the data are UTC; pin the session zone to match."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")


def output_root(spark: SparkSession) -> str:
    """Root folder for file outputs (text, CSV, JSON, partitioned tables)."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = _warehouse(spark).rstrip("/") + "/cairn_outputs"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; set one under the outputs only if none is named."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = output_path(spark, "_checkpoints")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_checkpoint_location(spark: SparkSession, name: str) -> str:
    """A new streaming checkpoint location for one run of a named query."""
    return "/".join([checkpoint_root(spark), "streams", name, uuid.uuid4().hex])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the shared checkpoint folder and reads it back.

    Cuts the lineage like ``checkpoint()``; besides, the planner then knows the
    table's true size, so it broadcasts a side only if that is small.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def share_package(spark: SparkSession) -> None:
    """Lets Python workers import this package from where the driver has it, if it isn't installed for them."""
    root, paths = str(Path(__file__).parents[1]), spark.sparkContext.environment
    if root not in paths.get("PYTHONPATH", "").split(os.pathsep):
        paths["PYTHONPATH"] = os.pathsep.join(filter(None, [root, paths.get("PYTHONPATH")]))


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name))


def spread(df):
    """Round-robin the rows over all cores when the scan yields fewer splits than cores.

    For CPU-heavy row work (JSON parsing, regular expressions over long text)
    on a table stored in a few large row groups.  A large table already scans
    into at least as many splits as there are cores, and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
