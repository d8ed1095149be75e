"""Taxi jobs: from the raw trip and zone tables in a folder to staging, marts and reports.

Every job takes the Spark session and the folder holding ``taxi_trips.parquet`` and
``taxi_zones.parquet``.  Reports are lazy plans over the marts; jobs that persist tables write
below ``location``, or under the session's shared checkpoint folder if none is named.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens import session
from leaklens.operators import flows, marts, trends, trips
from leaklens.plans import refresh, runlog
from leaklens.sources import loaders, schemas
from leaklens.streaming import zone_mart

log = logging.getLogger(__name__)

MONTH_START, MONTH_END, MONTH_LAST = "2024-01-01", "2024-02-01", "2024-01-31"

ZONE_MART_COLUMNS = [
    "partition_date", "pickup_zone_id", "trip_count", "total_fare", "total_revenue", "avg_fare", "avg_total",
    "total_distance_mi", "avg_distance_mi", "avg_duration_min", "avg_tip_pct", "airport_pickup_count",
]
PAIR_MART_COLUMNS = [
    "partition_date", "pickup_zone_id", "dropoff_zone_id", "trip_count", "total_revenue",
    "avg_distance_mi", "avg_duration_min",
]


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    return loaders.read_table(spark, root, "taxi_trips")


def raw_zones(spark: SparkSession, root: str) -> DataFrame:
    return loaders.read_table(spark, root, "taxi_zones")


def clean_month(raw: DataFrame) -> DataFrame:
    return trips.clean_trips(raw, MONTH_START, MONTH_END)


def valid_trips(spark: SparkSession, root: str) -> DataFrame:
    return clean_month(raw_trips(spark, root))


def month_marts(spark: SparkSession, root: str, staged: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The month's zone and route marts from one scan of the trips, or of ``staged`` if they are stored already.

    Trips are aggregated once per (day, pickup zone, dropoff zone) and checkpointed; both marts are
    roll-ups of that table, so the reports built on them never rescan the trip files.
    """
    flows = session.materialize(marts.flow_day_sums(staged or valid_trips(spark, root), MONTH_START, MONTH_LAST))
    return (marts.zone_day_mart(marts.zone_sums_from_flows(flows)), marts.pair_day_mart(flows))


# --- loading and staging ---------------------------------------------------------------------

def land_raw(spark: SparkSession, root: str, target: str, mode: str = "overwrite") -> DataFrame:
    """Land trips and zones under their declared schemas; returns rows loaded per table."""
    counts = []
    for name in ("taxi_trips", "taxi_zones"):
        df = loaders.load_parquet_conformed(spark, f"{root.rstrip('/')}/{name}.parquet", schemas.schema(name))
        path = f"{target}/{name}.parquet"
        loaders.write_table(df, path, mode=mode)
        counts.append((name, spark.read.parquet(path).count()))
        log.info("%s: %d rows loaded", *counts[-1])
    return spark.createDataFrame(counts, "tbl string, rows_n bigint")


def taxi_raw_load(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Land the raw tables and return the landed trip rows, unchanged, in declared column order."""
    target = location or session.work_path(spark, "taxi_raw")
    land_raw(spark, root, target, mode="overwrite")
    return spark.read.parquet(f"{target}/taxi_trips.parquet")


def stage_trips(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Overwrite the staging trip table (stamped with its load time); returns the retention report."""
    loaders.write_table(trips.clean_trips(raw, MONTH_START, MONTH_END), target, mode="overwrite", stamp="loaded_at")
    raw_n, staged_n = raw.count(), spark.read.parquet(target).count()
    report = spark.createDataFrame([("trips", raw_n, staged_n)], "tbl string, raw_rows bigint, staged_rows bigint")
    return report.select(
        "tbl", "raw_rows", "staged_rows", (F.col("raw_rows") - F.col("staged_rows")).alias("dropped_rows"),
        F.round(F.try_divide(F.col("staged_rows") * F.lit(100.0).cast("decimal(10,1)"), F.col("raw_rows")), 2)
        .cast("decimal(7,2)").alias("retention_pct"),
    )


def taxi_staging_build(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the staging trip table and return its rows (without the load stamp)."""
    target = location or session.work_path(spark, "stg_trips")
    log.info("trips staged: %s", stage_trips(spark, raw_trips(spark, root), target).first().asDict())
    return spark.read.parquet(target).drop("loaded_at")


# --- marts with refresh and backfill -----------------------------------------------------------

def mart_assets(spark: SparkSession, root: str, base: str, staged: DataFrame | None = None) -> list[refresh.Asset]:
    """The daily marts, built from ``staged`` trips if they are stored already."""
    def staged_for(days: list[str]) -> DataFrame:
        return (staged or valid_trips(spark, root)).where(
            F.col("pickup_date").between(F.lit(min(days)).cast("date"), F.lit(max(days)).cast("date")))

    return [
        refresh.Asset("mart_taxi_daily_zone", lambda days: marts.mart_daily_zone(staged_for(days)),
                      f"{base}/mart_taxi_daily_zone"),
        refresh.Asset("mart_taxi_daily_zone_pair", lambda days: marts.mart_daily_zone_pair(staged_for(days)),
                      f"{base}/mart_taxi_daily_zone_pair"),
    ]


def _refresh_one(spark: SparkSession, root: str, which: int, columns: list[str],
                 location: str | None = None) -> DataFrame:
    base = location or session.work_path(spark, "taxi_marts")
    asset = mart_assets(spark, root, base)[which]
    refresh.refresh_partitions(spark, asset, refresh.day_range(MONTH_START, MONTH_LAST), f"{base}/run_log")
    return spark.read.parquet(asset.path).select(*columns)


def taxi_zone_mart_refresh(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _refresh_one(spark, root, 0, ZONE_MART_COLUMNS, location)


def taxi_zone_pair_mart_refresh(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _refresh_one(spark, root, 1, PAIR_MART_COLUMNS, location)


def taxi_mart_backfill_resume(spark: SparkSession, root: str, stop_after_chunks: int = 2,
                              location: str | None = None) -> DataFrame:
    """Backfill both marts in weekly chunks, stop part-way, then resume from the run log."""
    base = location or session.work_path(spark, "taxi_backfill")
    assets = mart_assets(spark, root, base)
    days = refresh.day_range(MONTH_START, MONTH_LAST)
    run_log = f"{base}/run_log"
    refresh.backfill(spark, assets, days, run_log, chunk_days=7, max_chunks=stop_after_chunks)
    status = refresh.backfill(spark, assets, days, run_log, chunk_days=7)
    return status.select("asset_name", "partition_key", "final_status", F.col("rows_written").cast("bigint"))


# --- reports -----------------------------------------------------------------------------------

def zone_deadhead_report(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    zone_mart, pair_mart = month_marts(spark, root)
    return flows.deadhead_ranked(zone_mart, pair_mart, raw_zones(spark, root), n)


def deadhead_top(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    zone_mart, pair_mart = month_marts(spark, root)
    return flows.deadhead_top(zone_mart, pair_mart, raw_zones(spark, root), n)


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    zone_mart, pair_mart = month_marts(spark, root)
    return flows.zone_summary(zone_mart, pair_mart, raw_zones(spark, root))


def trip_daily_kpi(spark: SparkSession, root: str) -> DataFrame:
    return flows.trip_daily_kpi(month_marts(spark, root)[0])


def top_routes(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return flows.top_routes(month_marts(spark, root)[1], raw_zones(spark, root), n)


def zone_dimension(spark: SparkSession, root: str) -> DataFrame:
    return flows.zone_dimension(raw_zones(spark, root))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_trend(month_marts(spark, root)[0])


def daily_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_gap_fill(spark, month_marts(spark, root)[0], MONTH_START, MONTH_LAST)


def zone_staging_plan(spark: SparkSession, root: str) -> DataFrame:
    return flows.zone_staging_plan(valid_trips(spark, root), raw_zones(spark, root))


def diagnose_drops(spark: SparkSession, root: str) -> DataFrame:
    return trips.diagnose_drops(raw_trips(spark, root), MONTH_START, MONTH_END)


def monthly_volume(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return trips.monthly_volume(raw_trips(spark, root), "tpep_pickup_datetime", n)


def approx_zone_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return flows.zone_fare_quantiles(valid_trips(spark, root))


def taxi_zone_mart_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                          location: str | None = None) -> DataFrame:
    """Maintain the daily zone mart from the trip files read as a stream; return the mart it holds."""
    base = location or session.work_path(spark, "zone_mart_stream")
    raw = zone_mart.trip_stream(spark, root, "taxi_trips.parquet", files_per_trigger)
    zone_mart.run(spark, raw, f"{base}/mart", f"{base}/checkpoint", MONTH_START, MONTH_LAST, MONTH_END)
    return zone_mart.read_mart(spark, f"{base}/mart")
