"""Daily trends over the zone mart: date spine, running totals, moving mean and gap filling.

The windows here order by day over one row per day, so they run on a small per-day frame after the
mart has been reduced; they never order fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaklens.functions import numeric


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from start to end, both included."""
    if end < start:
        raise ValueError("end must not precede start")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("d"))


def daily_totals(zone_mart: DataFrame) -> DataFrame:
    return zone_mart.groupBy("partition_date").agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("total_revenue").cast("decimal(16,2)").alias("revenue"),
    )


def daily_trend(zone_mart: DataFrame) -> DataFrame:
    """Daily trips and revenue with running totals, 7-row moving mean and day-over-day change."""
    days = daily_totals(zone_mart)
    ordered = Window.orderBy("partition_date")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last7 = ordered.rowsBetween(-6, Window.currentRow)
    prev = F.lag("trips").over(ordered)
    return days.select(
        "partition_date", "trips", "revenue",
        F.sum("trips").over(running).cast("bigint").alias("running_trips"),
        F.sum("revenue").over(running).cast("decimal(18,2)").alias("running_revenue"),
        numeric.ratio(F.sum("trips").over(last7), F.count("trips").over(last7), 0, "decimal(20,0)").alias("trips_ma7"),
        numeric.pct(F.col("trips") - prev, prev, 2, "decimal(10,2)").alias("pct_change"),
    )


def daily_gap_fill(spark: SparkSession, zone_mart: DataFrame, start: str, end: str) -> DataFrame:
    """Daily trips and revenue on the full calendar, zero on days without mart rows."""
    days = daily_totals(zone_mart).withColumnRenamed("partition_date", "d")
    return date_spine(spark, start, end).join(days, "d", "left").select(
        "d",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(16,2)").alias("revenue"),
    )
