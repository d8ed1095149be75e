"""Daily marts: per-day aggregates keyed by ``partition_date`` and zero to two dimensions.

Every mart is a single ``groupBy().agg()`` so Spark combines partial aggregates map-side before the
shuffle; a hot key (a zone with a tenth of all pickups, a seller with a twelfth of all items) is
therefore pre-aggregated per task and never lands as raw rows on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaklens.functions import numeric
from leaklens.functions.text import is_status


def _in_days(col: str, start: str | None, end: str | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return cond


ZONE_KEYS = ["partition_date", "pickup_zone_id"]


SUM_COLS = ["trip_count", "sum_fare", "sum_total", "sum_distance", "sum_duration", "sum_tip_pct", "tip_trips",
            "airport_pickup_count"]


def _day_sums(trips: DataFrame, keys: list, start: str | None, end: str | None) -> DataFrame:
    tip_ok = F.col("tip_amount").isNotNull()
    tip_pct = F.least(F.col("tip_amount") * F.lit(100) / F.col("fare_amount"), F.lit(100))
    return (
        trips.where(_in_days("pickup_date", start, end))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("fare_amount").alias("sum_fare"),
            F.sum("total_amount").alias("sum_total"),
            F.sum("trip_distance").alias("sum_distance"),
            F.sum("trip_duration_min").alias("sum_duration"),
            F.sum(F.when(tip_ok, tip_pct.cast("decimal(38,10)"))).alias("sum_tip_pct"),
            F.count(F.when(tip_ok, F.lit(1))).alias("tip_trips"),
            F.count_if("is_airport_pickup").alias("airport_pickup_count"),
        )
    )


def zone_day_sums(trips: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Additive per (pickup day, pickup zone) sums and counts; the mart is a projection of them.

    Keeping the state additive lets a batch build and a streaming aggregation share one definition,
    and lets late trips update a day by adding to its sums.
    """
    return _day_sums(trips, [F.col("pickup_date").alias("partition_date"), F.col("pulocationid").alias("pickup_zone_id")],
                     start, end)


def flow_day_sums(trips: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """The same additive sums per (pickup day, pickup zone, dropoff zone): one scan of the trips
    serves both daily marts, which are roll-ups of it (at most days x zones x zones rows)."""
    return _day_sums(trips, [F.col("pickup_date").alias("partition_date"), F.col("pulocationid").alias("pickup_zone_id"),
                             F.col("dolocationid").alias("dropoff_zone_id")], start, end)


def zone_sums_from_flows(flows: DataFrame) -> DataFrame:
    return flows.groupBy(*ZONE_KEYS).agg(*[F.sum(c).alias(c) for c in SUM_COLS])


def pair_day_mart(flows: DataFrame) -> DataFrame:
    """The daily route mart from ``flow_day_sums``."""
    n = F.col("trip_count")
    return flows.select(
        "partition_date", "pickup_zone_id", "dropoff_zone_id", "trip_count",
        F.round(F.col("sum_total"), 2).cast("decimal(14,2)").alias("total_revenue"),
        numeric.ratio("sum_distance", n, 3, "decimal(10,3)").alias("avg_distance_mi"),
        numeric.ratio("sum_duration", n, 2, "decimal(10,2)").alias("avg_duration_min"),
    )


def zone_day_mart(sums: DataFrame) -> DataFrame:
    """The daily zone mart columns from ``zone_day_sums``: totals, exact rounded means, counts."""
    n = F.col("trip_count")
    return sums.select(
        "partition_date", "pickup_zone_id", "trip_count",
        F.col("sum_fare").cast("decimal(14,2)").alias("total_fare"),
        F.col("sum_total").cast("decimal(14,2)").alias("total_revenue"),
        numeric.ratio("sum_fare", n, 2, "decimal(10,2)").alias("avg_fare"),
        numeric.ratio("sum_total", n, 2, "decimal(10,2)").alias("avg_total"),
        F.round(F.col("sum_distance"), 2).cast("decimal(14,2)").alias("total_distance_mi"),
        numeric.ratio("sum_distance", n, 3, "decimal(10,3)").alias("avg_distance_mi"),
        numeric.ratio("sum_duration", n, 2, "decimal(10,2)").alias("avg_duration_min"),
        numeric.ratio("sum_tip_pct", "tip_trips", 2, "decimal(7,2)").alias("avg_tip_pct"),
        "airport_pickup_count",
    )


def mart_daily_zone(trips: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per (pickup day, pickup zone): counts, sums and exact rounded means of staged trips."""
    return zone_day_mart(zone_day_sums(trips, start, end))


def mart_daily_zone_pair(trips: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per (pickup day, pickup zone, dropoff zone): trips, revenue and mean distance and duration."""
    return (
        trips.where(_in_days("pickup_date", start, end))
        .groupBy(
            F.col("pickup_date").alias("partition_date"),
            F.col("pulocationid").alias("pickup_zone_id"),
            F.col("dolocationid").alias("dropoff_zone_id"),
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.round(F.sum("total_amount"), 2).cast("decimal(14,2)").alias("total_revenue"),
            numeric.mean("trip_distance", 3, "decimal(10,3)").alias("avg_distance_mi"),
            numeric.mean("trip_duration_min", 2, "decimal(10,2)").alias("avg_duration_min"),
        )
    )


def order_item_review_rows(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                           items_join: str = "left") -> DataFrame:
    """Staged orders joined to their items and latest review: one row per (order, item)."""
    return (
        orders.select("order_id", "customer_id", "order_status", "purchase_date", "is_late",
                      "order_delivered_customer_ts")
        .join(items.select("order_id", "seller_id", "item_total"), "order_id", items_join)
        .join(reviews.select("order_id", "review_score", "is_negative"), "order_id", "left")
    )


def mart_daily_seller(orders: DataFrame, items: DataFrame, sellers: DataFrame, reviews: DataFrame,
                      start: str | None = None, end: str | None = None) -> DataFrame:
    """Per (purchase day, seller, seller state), any status; item-weighted counts and means.

    States are joined to the daily sums, so a seller with many items is never gathered in one task.
    """
    rows = order_item_review_rows(orders.where(_in_days("purchase_date", start, end)), items, reviews, "inner")
    delivered = is_status("order_status", "delivered")
    late = F.coalesce(F.col("is_late"), F.lit(False))
    return (
        rows.groupBy(F.col("purchase_date").alias("partition_date"), "seller_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("item_count"),
            F.sum("item_total").cast("decimal(14,2)").alias("gmv"),
            F.count_if(delivered).alias("delivered_count"),
            F.count_if(late).alias("late_count"),
            F.count_if(F.coalesce(F.col("is_negative"), F.lit(False))).alias("negative_review_count"),
            numeric.mean("review_score", 2, "decimal(3,2)").alias("avg_review_score"),
        )
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select(
            "partition_date", "seller_id", "seller_state",
            F.col("order_count").cast("bigint"), F.col("item_count").cast("bigint"), "gmv",
            numeric.ratio("gmv", "order_count", 2, "decimal(10,2)").alias("avg_order_value"),
            F.col("delivered_count").cast("bigint"), F.col("late_count").cast("bigint"),
            numeric.ratio("late_count", "delivered_count", 4, "decimal(5,4)").alias("late_rate"),
            "avg_review_score",
            F.col("negative_review_count").cast("bigint"),
        )
    )


def _summary_aggs(null_when_empty: bool):
    delivered = is_status("order_status", "delivered")
    gmv = F.sum("item_total")
    if not null_when_empty:
        gmv = F.coalesce(gmv, F.lit(0))
    late = F.count_if(F.coalesce(F.col("is_late"), F.lit(False)))
    if null_when_empty:
        # NULL on a day where no order has a delivery time (sum over booleans that are all NULL).
        late = F.when(F.count("is_late") > 0, late)
    return [
        F.count_distinct("order_id").cast("bigint").alias("order_count"),
        F.count_distinct("customer_id").cast("bigint").alias("unique_customer_count"),
        gmv.cast("decimal(14,2)").alias("gmv"),
        F.count_if(delivered).cast("bigint").alias("delivered_count"),
        late.cast("bigint").alias("late_count"),
        numeric.mean("review_score", 2, "decimal(3,2)").alias("avg_review_score"),
    ]


def mart_daily_summary(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Per purchase day: distinct orders and customers, GMV (0 without items) and delivery KPIs."""
    rows = order_item_review_rows(orders.where(_in_days("purchase_date", start, end)), items, reviews)
    return (
        rows.groupBy(F.col("purchase_date").alias("partition_date"))
        .agg(*_summary_aggs(null_when_empty=False))
        .select(
            "partition_date", "order_count", "unique_customer_count", "gmv",
            numeric.ratio("gmv", "order_count", 2, "decimal(10,2)").alias("avg_order_value"),
            "delivered_count", "late_count",
            numeric.ratio("late_count", "delivered_count", 4, "decimal(5,4)").alias("late_rate"),
            "avg_review_score",
        )
    )


def order_daily_kpi(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """The summary mart over every purchase date, with weekday names; GMV stays NULL without items."""
    rows = order_item_review_rows(orders, items, reviews)
    return (
        rows.groupBy("purchase_date")
        .agg(*_summary_aggs(null_when_empty=True))
        .select(
            "purchase_date",
            F.date_format("purchase_date", "EEEE").alias("weekday"),
            "order_count", "unique_customer_count", "gmv",
            numeric.ratio("gmv", "order_count", 2, "decimal(10,2)").alias("avg_order_value"),
            "delivered_count", "late_count",
            numeric.ratio("late_count", "delivered_count", 4, "decimal(5,4)").alias("late_rate"),
            "avg_review_score",
        )
    )
