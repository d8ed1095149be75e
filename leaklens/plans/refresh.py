"""Idempotent refresh of day partitions, and resumable backfills driven by the run log.

A refresh replaces exactly the requested days of a partitioned Parquet table: one job computes the
mart for the whole request and writes it with dynamic partition overwrite, so days outside the
request are never touched.  A requested day that produced no rows but holds old data is cleared
with a static ``INSERT OVERWRITE ... PARTITION``, matching delete-then-insert semantics.  Each day
is logged as running before the write and as success (with its row count) or failed afterwards.

A backfill splits the pending days (latest status not success) into chunks and refreshes every
asset per chunk; after a stop or a failure, running it again redoes only the pending days.  The chunks
of one run are computed together, so the source is read once per asset and run, not once per chunk.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens import session
from leaklens.plans import runlog

log = logging.getLogger(__name__)

_DAY_IN_PATH = re.compile(r"partition_date=(\d{4}-\d{2}-\d{2})")


@dataclass
class Asset:
    """A day-partitioned mart: how to build it for a set of days, and where it lives."""

    name: str
    build: Callable[[list[str]], DataFrame]
    path: str
    partition_col: str = "partition_date"
    stamp_col: str | None = "materialized_at"


def day_range(start: str, end: str) -> list[str]:
    """Every day from start to end, both included, as yyyy-MM-dd keys."""
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if d1 < d0:
        raise ValueError("end must not precede start")
    return [(d0 + dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]


def _table_name(path: str) -> str:
    return "leaklens_part_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def _ensure_table(spark: SparkSession, df: DataFrame, asset: Asset) -> str:
    name = _table_name(asset.path)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                  f"PARTITIONED BY (`{asset.partition_col}`) LOCATION '{asset.path}'")
    return name


def _days_with_files(spark: SparkSession, path: str) -> set[str]:
    try:
        files = spark.read.parquet(path).inputFiles()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return set()
        raise
    return {m.group(1) for f in files if (m := _DAY_IN_PATH.search(f))}


def refresh_partitions(spark: SparkSession, asset: Asset, days: Sequence[str], log_path: str) -> dict[str, int]:
    """Replace the requested day partitions of ``asset`` and log each day; returns rows per day."""
    days = sorted(set(days))
    if not days:
        return {}
    runlog.append_events(spark, log_path, asset.name, [(d, "running", None, None) for d in days])
    try:
        df = asset.build(days)
        part = asset.partition_col
        df = df.where(F.col(part).isin([F.lit(d).cast("date") for d in days]))
        cols = [c for c in df.columns if c != part]
        if asset.stamp_col:
            df = df.withColumn(asset.stamp_col, F.localtimestamp())
            cols = [c for c in cols if c != asset.stamp_col] + [asset.stamp_col]
        df = session.materialize(df.select(*cols, part))
        written = {r[0].isoformat(): r[1] for r in df.groupBy(part).count().collect()}
        existing = _days_with_files(spark, asset.path)
        table = _ensure_table(spark, df, asset)
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            df.write.mode("overwrite").insertInto(table)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        # Days that had rows before and have none now are emptied.
        for d in sorted((existing & set(days)) - set(written)):
            nothing = ", ".join(f"CAST(NULL AS {kind}) AS `{c}`" for c, kind in df.dtypes if c != part)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{part}` = DATE'{d}') SELECT {nothing} WHERE false")
    except Exception as exc:
        runlog.append_events(spark, log_path, asset.name, [(d, "failed", None, str(exc)) for d in days])
        raise
    counts = {d: int(written.get(d, 0)) for d in days}
    runlog.append_events(spark, log_path, asset.name, [(d, "success", counts[d], None) for d in days])
    return counts


def pending_days(spark: SparkSession, log_path: str, asset: str, days: Sequence[str]) -> list[str]:
    """Days whose latest logged status for ``asset`` is not success."""
    done = {
        r[0] for r in runlog.latest_status(spark, log_path)
        .where((F.col("asset_name") == asset) & (F.col("final_status") == "success"))
        .select("partition_key").collect()
    }
    return [d for d in days if d not in done]


def computed_together(asset: Asset, days: Sequence[str]) -> Asset:
    """``asset`` with ``days`` computed on first use, for refreshes of some of them at a time.

    If they can't be computed together, each refresh computes its own, so that a bad day fails only with its chunk.
    """
    @cache
    def whole() -> DataFrame | None:
        wanted = F.col(asset.partition_col).isin([F.lit(d).cast("date") for d in days])
        try:
            return session.materialize(asset.build(days).where(wanted))
        except Exception:
            log.exception("%s: the days are computed chunk by chunk", asset.name)
            return None

    def build(some: list[str]) -> DataFrame:
        found = whole()
        return asset.build(some) if found is None else found

    return replace(asset, build=build)


def backfill(spark: SparkSession, assets: Sequence[Asset], days: Sequence[str], log_path: str,
             chunk_days: int = 31, max_chunks: int | None = None, keep_going: bool = True) -> DataFrame:
    """Refresh every asset over ``days``, chunk by chunk, redoing only what is not yet a success.

    ``max_chunks`` bounds the work of one run (a later run resumes); with ``keep_going`` a failed
    chunk is logged and the remaining chunks still run.  Returns the latest status per partition.
    """
    done_chunks = 0
    for asset in assets:
        todo = pending_days(spark, log_path, asset.name, days)
        chunks = [todo[i:i + chunk_days] for i in range(0, len(todo), chunk_days)]
        if max_chunks is not None:
            chunks = chunks[:max(max_chunks - done_chunks, 0)]
        done_chunks += len(chunks)
        if len(chunks) > 1:
            asset = computed_together(asset, [day for chunk in chunks for day in chunk])
        for chunk in chunks:
            try:
                refresh_partitions(spark, asset, chunk, log_path)
            except Exception:
                if not keep_going:
                    raise
    names = [a.name for a in assets]
    return runlog.latest_status(spark, log_path).where(
        F.col("asset_name").isin(names) & F.col("partition_key").isin(list(days)))
