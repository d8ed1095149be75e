"""Zone flow reports: where drop-offs exceed pickups, zone and route summaries, daily trip KPIs.

All reports but the hourly staging plan and the fare quantiles read the daily marts, never trip rows, so their inputs are bounded by days x zones
(x zones for pairs).  Windows without a partition run only over per-zone rows (at most a few
hundred), and names are attached after any top-k so the lookup join touches only the kept rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens.functions import numeric


def zone_flows(zone_mart: DataFrame, pair_mart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Total pickups per pickup zone and total drop-offs per drop-off zone."""
    pickups = zone_mart.groupBy(F.col("pickup_zone_id").alias("zone_id")).agg(
        F.sum("trip_count").cast("bigint").alias("pickups"))
    dropoffs = pair_mart.groupBy(F.col("dropoff_zone_id").alias("zone_id")).agg(
        F.sum("trip_count").cast("bigint").alias("dropoffs"))
    return pickups, dropoffs


def _lookup(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("locationid").alias("zone_id"), F.col("zone").alias("zone_name"),
                        "borough", "service_zone")


def deadhead_top(zone_mart: DataFrame, pair_mart: DataFrame, zones: DataFrame, n: int = 20) -> DataFrame:
    """Top zones by drop-offs minus pickups, among zones with both; ratio over pickups (2 dp)."""
    pickups, dropoffs = zone_flows(zone_mart, pair_mart)
    both = pickups.join(dropoffs, "zone_id", "inner").where((F.col("pickups") > 0) & (F.col("dropoffs") > 0))
    both = both.withColumn("surplus", F.col("dropoffs") - F.col("pickups"))
    top = both.orderBy(F.desc("surplus"), F.asc("zone_id")).limit(n)
    w = Window.orderBy(F.desc("surplus"), F.asc("zone_id"))
    return (
        top.join(_lookup(zones), "zone_id", "left")
        .select(
            F.row_number().over(w).cast("int").alias("row_num"),
            F.col("zone_id").cast("smallint").alias("zone_id"),
            "zone_name", "borough", "pickups", "dropoffs", "surplus",
            numeric.ratio("surplus", "pickups", 2, "decimal(12,2)").alias("surplus_ratio"),
        )
    )


def zone_balance(zone_mart: DataFrame, pair_mart: DataFrame, zones: DataFrame) -> DataFrame:
    """Every lookup zone with traffic: pickups and drop-offs (0 if none), surplus and its ratio."""
    pickups, dropoffs = zone_flows(zone_mart, pair_mart)
    return (
        _lookup(zones)
        .join(pickups, "zone_id", "left")
        .join(dropoffs, "zone_id", "left")
        .withColumn("pickups", F.coalesce("pickups", F.lit(0)).cast("bigint"))
        .withColumn("dropoffs", F.coalesce("dropoffs", F.lit(0)).cast("bigint"))
        .where(F.col("pickups") + F.col("dropoffs") > 0)
        .withColumn("surplus", F.col("dropoffs") - F.col("pickups"))
        .withColumn("surplus_ratio", numeric.ratio("surplus", "dropoffs", 4, "decimal(10,4)"))
    )


def deadhead_ranked(zone_mart: DataFrame, pair_mart: DataFrame, zones: DataFrame, n: int = 30) -> DataFrame:
    """Ranked surplus zones: rank, percent rank, quartile and rank within borough, then top n."""
    base = zone_balance(zone_mart, pair_mart, zones)
    by_surplus = Window.orderBy(F.desc("surplus"))
    ranked = base.select(
        F.col("zone_id").cast("smallint").alias("zone_id"), "zone_name", "borough",
        "pickups", "dropoffs", "surplus", "surplus_ratio",
        F.rank().over(by_surplus).cast("int").alias("surplus_rank"),
        F.round(F.percent_rank().over(by_surplus), 4).alias("pct_rank"),
        F.ntile(4).over(Window.orderBy(F.desc("surplus"), F.asc("zone_id"))).cast("int").alias("surplus_quartile"),
        F.rank().over(Window.partitionBy("borough").orderBy(F.desc("surplus"))).cast("int").alias("borough_rank"),
    )
    return ranked.orderBy(F.desc("surplus"), F.asc("zone_id")).limit(n)


def zone_summary(zone_mart: DataFrame, pair_mart: DataFrame, zones: DataFrame) -> DataFrame:
    """Per-zone dashboard row: flows, pickup revenue, airport pickups and unweighted daily means."""
    base = zone_balance(zone_mart, pair_mart, zones)
    daily = zone_mart.groupBy(F.col("pickup_zone_id").alias("zone_id")).agg(
        F.sum("total_revenue").alias("pickup_revenue"),
        F.sum("airport_pickup_count").alias("airport_pickups"),
        numeric.mean("avg_fare", 2, "decimal(10,2)").alias("avg_fare"),
        numeric.mean("avg_duration_min", 2, "decimal(10,2)").alias("avg_duration_min"),
        numeric.mean("avg_tip_pct", 2, "decimal(7,2)").alias("avg_tip_pct"),
    )
    return base.join(daily, "zone_id", "left").select(
        F.col("zone_id").cast("smallint").alias("zone_id"), "zone_name", "borough", "service_zone",
        F.col("pickups").alias("pickup_count"), F.col("dropoffs").alias("dropoff_count"),
        "surplus", "surplus_ratio",
        F.coalesce("pickup_revenue", F.lit(0)).cast("decimal(16,2)").alias("pickup_revenue"),
        "avg_fare", "avg_duration_min", "avg_tip_pct",
        F.coalesce("airport_pickups", F.lit(0)).cast("bigint").alias("airport_pickups"),
    )


def trip_daily_kpi(zone_mart: DataFrame) -> DataFrame:
    """Per day: weekday, weekend flag, trips, revenue, airport pickups and unweighted zone means."""
    return (
        zone_mart.groupBy("partition_date")
        .agg(
            F.sum("trip_count").cast("bigint").alias("daily_trips"),
            F.sum("total_revenue").cast("decimal(16,2)").alias("daily_revenue"),
            numeric.mean("avg_fare", 2, "decimal(10,2)").alias("avg_fare"),
            numeric.mean("avg_duration_min", 2, "decimal(10,2)").alias("avg_duration_min"),
            F.sum("airport_pickup_count").cast("bigint").alias("airport_pickups"),
        )
        .select(
            "partition_date",
            F.date_format("partition_date", "EEEE").alias("day_of_week"),
            F.dayofweek("partition_date").isin(1, 7).alias("is_weekend"),
            "daily_trips", "daily_revenue", "avg_fare", "avg_duration_min", "airport_pickups",
        )
    )


def top_routes(pair_mart: DataFrame, zones: DataFrame, n: int = 100) -> DataFrame:
    """The n routes with most trips (ties by zone ids), both ends named after the top-k."""
    routes = pair_mart.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("total_revenue").cast("decimal(16,2)").alias("revenue"),
        numeric.mean("avg_distance_mi", 3, "decimal(10,3)").alias("avg_distance_mi"),
        numeric.mean("avg_duration_min", 2, "decimal(10,2)").alias("avg_duration_min"),
    )
    top = routes.orderBy(F.desc("trips"), F.asc("pickup_zone_id"), F.asc("dropoff_zone_id")).limit(n)
    pu = zones.select(F.col("locationid").alias("pickup_zone_id"), F.col("zone").alias("pickup_zone_name"),
                      F.col("borough").alias("pickup_borough"))
    do = zones.select(F.col("locationid").alias("dropoff_zone_id"), F.col("zone").alias("dropoff_zone_name"),
                      F.col("borough").alias("dropoff_borough"))
    return top.join(pu, "pickup_zone_id", "left").join(do, "dropoff_zone_id", "left").select(
        F.col("pickup_zone_id").cast("smallint"), F.col("dropoff_zone_id").cast("smallint"),
        "pickup_zone_name", "pickup_borough", "dropoff_zone_name", "dropoff_borough",
        "trips", "revenue", "avg_distance_mi", "avg_duration_min",
    )


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup renamed for dashboards."""
    return zones.select(
        F.col("locationid").cast("smallint").alias("zone_id"), F.col("zone").alias("zone_name"),
        "borough", "service_zone",
    ).orderBy("zone_id")


def zone_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip counts and approximate fare quartiles per pickup zone.

    ``percentile_approx`` keeps a bounded sketch per zone, so a zone with a large share of all
    trips costs no more memory than a small one; rank error is at most n / accuracy.
    """
    q = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], accuracy)
    return (
        trips.groupBy(F.col("pulocationid").alias("pickup_zone_id"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            F.col("pickup_zone_id").cast("smallint"),
            F.col("trips").cast("bigint"),
            F.col("_q")[0].cast("decimal(10,2)").alias("fare_p25"),
            F.col("_q")[1].cast("decimal(10,2)").alias("fare_p50"),
            F.col("_q")[2].cast("decimal(10,2)").alias("fare_p75"),
        )
    )


def zone_staging_plan(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zones by pickups in excess of drop-offs, for each hour of weekdays and of weekends.

    Each trip counts at both of its ends, at the time and in the zone of that end.
    """
    def end(ts: str, zone: str, pickup: int) -> Column:
        return F.struct(F.col(ts).alias("ts"), F.col(zone).alias("zone_id"), F.lit(pickup).alias("pickup"))

    ends = trips.select(F.inline(F.array(end("pickup_datetime", "pulocationid", 1),
                                         end("dropoff_datetime", "dolocationid", 0))))
    day_type = F.when(F.dayofweek("ts").isin(1, 7), "weekend").otherwise("weekday")
    cells = (
        ends.groupBy(day_type.alias("day_type"), F.hour("ts").alias("hour"), "zone_id")
        .agg(F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"))
        .withColumn("shortage", F.col("pickups") - F.col("dropoffs"))
    )
    by_shortage = Window.partitionBy("day_type", "hour").orderBy(F.desc("shortage"))
    names = zones.select(F.col("locationid").alias("zone_id"), F.col("zone").alias("zone_name"), "borough")
    return cells.withColumn("shortage_rank", F.rank().over(by_shortage)).join(names, "zone_id", "left").select(
        "day_type", "hour", F.col("zone_id").cast("smallint"), "zone_name", "borough", "pickups", "dropoffs",
        "shortage", "shortage_rank")
