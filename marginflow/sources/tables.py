"""Table access and durable scratch locations.

Every table of the service is one Parquet dataset under a data folder, so a
reader only needs the folder and the table name.  Results that must outlive
a job, or that cut a long lineage, go below the session's checkpoint folder,
which on a cluster is shared storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet dataset ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; a session without it cannot keep
    durable intermediate results, so this raises instead of guessing a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for durable job output")
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "marginflow", f"{purpose}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a table of this run below the checkpoint root and read it back: computed once, kept for others."""
    path = scratch_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_payload_lines(payloads: DataFrame, folder: str, order: str) -> None:
    """Write each ``value`` as a line of UTF-8 text, one folder per feed, whose files and lines follow ``order``."""
    (payloads.repartitionByRange("feed_id", order).sortWithinPartitions("feed_id", order)
     .select("feed_id", "value").write.partitionBy("feed_id").text(folder))
