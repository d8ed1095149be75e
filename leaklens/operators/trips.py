"""Trip cleaning and the per-rule diagnosis of what cleaning drops.

A trip is valid when its pickup lies in the half-open month window, it ends after it starts, its
whole elapsed minutes are 1-240, its distance and amounts are positive (distance at most 100 miles)
and both zone ids are known.  Passenger counts outside 1-6 are blanked, not dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens.functions import numeric

# Zone ids of the three airports.
AIRPORT_ZONES = (1, 132, 138)
MAX_ZONE = 265


def _ts(d: str | dt.date) -> Column:
    return F.lit(str(d)).cast("timestamp_ntz")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Whole elapsed minutes, truncated (240 min 59 s counts as 240)."""
    return F.timestamp_diff("MINUTE", start, end)


def clean_trips(raw: DataFrame, start: str = "2024-01-01", end: str = "2024-02-01") -> DataFrame:
    """Valid trips of [start, end) with the staging columns and derived fields."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    minutes = elapsed_minutes(pickup, dropoff)
    valid = (
        (pickup >= _ts(start)) & (pickup < _ts(end))
        & (dropoff > pickup)
        & minutes.between(1, 240)
        & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100)
        & (F.col("fare_amount") > 0) & (F.col("total_amount") > 0)
        & F.col("pulocationid").between(1, MAX_ZONE)
        & F.col("dolocationid").between(1, MAX_ZONE)
    )
    pc = F.col("passenger_count")
    return raw.where(valid).select(
        F.col("vendorid").cast("tinyint").alias("vendorid"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        F.when(pc.between(1, 6), pc.cast("tinyint")).alias("passenger_count"),
        "trip_distance",
        "pulocationid",
        "dolocationid",
        F.col("payment_type").cast("tinyint").alias("payment_type"),
        F.col("ratecodeid").cast("tinyint").alias("ratecodeid"),
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount",
        F.to_date(pickup).alias("pickup_date"),
        F.hour(pickup).cast("tinyint").alias("pickup_hour"),
        minutes.cast("int").alias("trip_duration_min"),
        numeric.ratio("fare_amount", "trip_distance", 2, "decimal(10,2)").alias("fare_per_mile"),
        F.col("pulocationid").isin(*AIRPORT_ZONES).alias("is_airport_pickup"),
        F.col("dolocationid").isin(*AIRPORT_ZONES).alias("is_airport_dropoff"),
    )


def drop_rules(start: str = "2024-01-01", end: str = "2024-02-01") -> list[tuple[str, Column]]:
    """The seven overlapping cleaning rules as (name, failing-row predicate).

    R1 looks at every row; the others only at in-window rows.  A NULL compared value fails nothing
    except in the passenger rule.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    in_window = (pickup >= _ts(start)) & (pickup < _ts(end))
    minutes = elapsed_minutes(pickup, dropoff)
    pc = F.col("passenger_count")
    zones_bad = ~F.col("pulocationid").between(1, MAX_ZONE) | ~F.col("dolocationid").between(1, MAX_ZONE)
    return [
        ("R1_window", ~in_window),
        ("R2_chronology", in_window & (dropoff <= pickup)),
        ("R3_duration", in_window & (dropoff > pickup) & ~minutes.between(1, 240)),
        ("R4_distance", in_window & ((F.col("trip_distance") <= 0) | (F.col("trip_distance") > 100))),
        ("R5_amounts", in_window & ((F.col("fare_amount") <= 0) | (F.col("total_amount") <= 0))),
        ("R6_passengers", in_window & (pc.isNull() | ~pc.between(1, 6))),
        ("R7_zones", in_window & zones_bad),
    ]


def diagnose_drops(raw: DataFrame, start: str = "2024-01-01", end: str = "2024-02-01") -> DataFrame:
    """Failing rows per rule and their share of all raw rows, from a single scan."""
    rules = drop_rules(start, end)
    aggs = [F.count(F.lit(1)).alias("_all")]
    aggs += [F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules]
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    long = wide.selectExpr("_all", f"stack({len(rules)}, {stack}) as (rule, failing_rows)")
    return long.select(
        "rule",
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        numeric.pct("failing_rows", "_all", 2, "decimal(7,2)").alias("pct_of_raw"),
    )


def monthly_volume(raw: DataFrame, ts: str = "tpep_pickup_datetime", n: int = 10) -> DataFrame:
    """The n busiest yyyy-MM months (NULL times form their own month)."""
    return (
        raw.groupBy(F.date_format(ts, "yyyy-MM").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.desc("trips"), F.asc_nulls_last("pickup_month"))
        .limit(n)
    )
