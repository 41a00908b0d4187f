"""Intermediate tables in the cluster's shared folder.

Storing an intermediate cuts its lineage: a lost executor costs a reread, not
a recomputation.  Tables go under ``spark.checkpoint.dir``; where that is
unset, a local session gets a temporary folder of its own and a cluster is
refused, since its machines share no temporary folder.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="ledgerloom-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


class Scratch:
    """Tables of one operator's run, by name."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"

    def write(self, df: DataFrame, name: str, **options: int) -> DataFrame:
        """Store ``df``, with these options of Spark's writer, and return a reader of the stored rows.

        Its shuffle files go as soon as the rows are stored; Spark would keep
        them until the driver collects its garbage.
        """
        conf = self.spark.conf
        before = conf.get(_DROP_SHUFFLES, None)
        conf.set(_DROP_SHUFFLES, "true")
        try:
            df.write.options(compression="zstd", **options).parquet(f"{self.folder}/{name}")
        finally:
            conf.set(_DROP_SHUFFLES, before) if before else conf.unset(_DROP_SHUFFLES)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no longer reads."""
        jvm = self.spark._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def join_sized(left: DataFrame, right: DataFrame, on: list[str], how: str, row_bytes: Column | int = 64) -> DataFrame:
    """Join with a stored right side; it is broadcast only if its rows add up to less than ``BROADCAST_BYTES``."""
    size = right.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return left.join(F.broadcast(right) if size < BROADCAST_BYTES else right, on, how)
