"""Append-only run log of asset partitions.

Each event is one row: asset, partition key, status (running, success, failed or skipped), the
time, rows written and the first 1,000 characters of an error.  Nothing is updated in place; the
latest state of a partition is the status of its newest event, which makes the log safe to append
from retried or concurrent jobs and lets a backfill resume from it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATUSES = ("running", "success", "failed", "skipped")
MAX_ERROR_CHARS = 1000

LOG_SCHEMA = (
    "event_id STRING, asset_name STRING, partition_key STRING, status STRING, "
    "event_ts TIMESTAMP_NTZ, event_seq BIGINT, rows_written BIGINT, error_message STRING"
)


def append_events(spark: SparkSession, log_path: str, asset: str, events: list[tuple[str, str, int | None, str | None]]) -> None:
    """Append (partition_key, status, rows_written, error) events for one asset in a single write."""
    if not events:
        return
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)
    seq = time.time_ns()
    rows = []
    for i, (key, status, n, err) in enumerate(events):
        if status not in STATUSES:
            raise ValueError(f"unknown status {status!r}")
        rows.append((uuid.uuid4().hex, asset, key, status, now, seq + i, n,
                     err[:MAX_ERROR_CHARS] if err else None))
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    except Exception as exc:  # no log written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def latest_status(spark: SparkSession, log_path: str) -> DataFrame:
    """Latest status per (asset, partition), with the rows of its newest success."""
    log = read_log(spark, log_path)
    ok = F.col("status") == "success"
    return log.groupBy("asset_name", "partition_key").agg(
        F.max_by("status", "event_seq").alias("final_status"),
        F.max_by(F.when(ok, F.col("rows_written")), F.when(ok, F.col("event_seq"))).alias("rows_written"),
    )
