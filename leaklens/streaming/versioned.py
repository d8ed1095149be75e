"""A keyed table maintained from a stream's update-mode output, exactly once.

Each micro-batch writes the rows it changed to ``<table>/_batch=<id>`` with overwrite, so a batch
replayed after a failure replaces its own output instead of duplicating it; the stream checkpoint
records which batches are committed.  The current table is the newest version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "_batch"


def batch_writer(table: str):
    """A ``foreachBatch`` function writing each batch's rows as its own version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COL}={batch_id}")
    return write


def current(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest version of every key."""
    versions = spark.read.parquet(table)
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return versions.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1) \
        .drop("_rank", BATCH_COL)
