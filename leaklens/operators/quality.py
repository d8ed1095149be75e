"""Data-quality checks over staged tables, and the constraint audit of declared keys.

Each staged table is read once, for all of its checks.  A check gives one result row (asset, check,
severity, passed, metric, threshold, notes) to append to a results table, so a failing check is recorded,
never raised.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

# The 27 Brazilian federative unit codes accepted as customer states.
STATE_CODES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

RESULT_DDL = (
    "asset_name string, check_name string, severity string, passed boolean, "
    "metric_value decimal(18,4), threshold decimal(18,4), notes string"
)

# Keys and required (NOT NULL) columns of every staging table.
STAGING_KEYS = {
    "trips": [],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "payments": ["order_id"],
    "reviews": ["order_id"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
}
STAGING_REQUIRED = {
    "trips": ["vendorid", "pickup_datetime", "dropoff_datetime", "trip_distance", "pulocationid", "dolocationid",
              "fare_amount", "total_amount", "pickup_date", "pickup_hour", "trip_duration_min",
              "is_airport_pickup", "is_airport_dropoff"],
    "orders": ["order_id", "customer_id", "order_status", "order_purchase_ts", "order_estimated_delivery",
               "purchase_date"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "item_total"],
    "payments": ["order_id", "primary_payment_type", "payment_total", "payment_installments",
                 "payment_method_count"],
    "reviews": ["order_id", "review_id", "review_score", "has_comment", "is_negative", "is_positive"],
    "customers": ["customer_id", "customer_unique_id", "customer_state"],
    "sellers": ["seller_id", "seller_state"],
    "products": ["product_id"],
}


def _measure(table: DataFrame, **measures: Column) -> Row:
    """One row of aggregates over one scan."""
    return table.agg(*(value.alias(name) for name, value in measures.items())).first()


def _share(part: int, whole: int) -> Decimal | None:
    """Percent with two digits, rounded half away from zero."""
    return (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP) if whole else None


def staging_checks(spark: SparkSession, staged: Mapping[str, DataFrame], raw_rows: Mapping[str, Callable[[], int]]) -> DataFrame:
    """The ten checks as one frame of results (no check time yet).

    Every staged table is scanned once.  ``raw_rows`` gives the rows that trips and orders were staged from;
    it is asked after the staged table has been read, so it can count in the same scan.
    """
    orders = staged["orders"]
    day, state = F.col("pickup_date"), F.col("customer_state")
    outside = (day < F.lit("2024-01-01").cast("date")) | (day >= F.lit("2024-02-01").cast("date"))
    trips = _measure(
        staged["trips"], rows=F.count(F.lit(1)), negative=F.count_if(F.col("fare_amount") < 0), outside=F.count_if(outside),
        long=F.count_if(~F.col("trip_duration_min").between(1, 240)),
    )
    trips_raw = raw_rows["trips"]()
    staged_orders, orders_raw = orders.count(), raw_rows["orders"]()
    orphans = staged["order_items"].join(orders.select("order_id"), "order_id", "left_anti").count()
    repeated = staged["reviews"].groupBy("order_id").count().where("count > 1").count()
    unpaid = staged["payments"].where("payment_total <= 0").count()
    unknown = ~state.isin(*STATE_CODES)
    states = _measure(staged["customers"], bad=F.count_if(unknown), codes=F.array_sort(F.collect_set(F.when(unknown, state))))
    untranslated = staged["products"].where("category_en is null").count()

    def kept(rows: int, raw: int) -> str:
        return f"{raw} raw -> {rows} staging"

    def at_most(count: int, limit: int = 0) -> tuple[bool, int, int]:
        return count <= limit, count, limit

    def at_least(share: Decimal | None, limit: int) -> tuple[bool, Decimal | None, int]:
        return share is not None and share >= limit, share, limit

    results = [
        ("trips", "cleaning_retention_pct", "warn", *at_least(_share(trips["rows"], trips_raw), 95), kept(trips["rows"], trips_raw)),
        ("trips", "no_negative_fares", "error", *at_most(trips["negative"]), None),
        ("trips", "date_window_2024_01", "error", *at_most(trips["outside"]), None),
        ("trips", "trip_duration_in_range", "error", *at_most(trips["long"]), None),
        ("orders", "orders_retention_pct", "warn", *at_least(_share(staged_orders, orders_raw), 99), kept(staged_orders, orders_raw)),
        ("order_items", "orphan_items_count", "error", *at_most(orphans), None),
        ("reviews", "duplicate_reviews_per_order", "error", *at_most(repeated), None),
        ("payments", "no_zero_payments", "error", *at_most(unpaid), None),
        ("customers", "invalid_state_codes", "warn", *at_most(states["bad"]), f"Invalid: {','.join(states['codes']) or 'none'}"),
        ("products", "missing_english_category", "info", untranslated < 100, untranslated, 100, None),
    ]
    rows = [(*r[:4], None if r[4] is None else Decimal(r[4]), Decimal(r[5]), r[6]) for r in results]
    return spark.createDataFrame(rows, RESULT_DDL)


def quality_report(results: DataFrame) -> DataFrame:
    """PASS/FAIL view: failures first, then severity (error, warn, info), asset and check name."""
    sev = F.when(F.col("severity") == "error", 0).when(F.col("severity") == "warn", 1) \
        .when(F.col("severity") == "info", 2).otherwise(3)
    order = [F.col("passed").asc(), sev.asc(), F.col("asset_name").asc(), F.col("check_name").asc()]
    return results.select(
        "asset_name", "check_name", "severity",
        F.when(F.col("passed"), "PASS").otherwise("FAIL").alias("result"),
        "metric_value", "threshold",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("report_position"),
    )


def constraint_audit(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per staged table: rows minus distinct keys, and rows with a NULL required column."""
    parts = []
    for tbl, keys in STAGING_KEYS.items():
        df = staged[tbl]
        any_null = F.lit(False)
        for c in STAGING_REQUIRED[tbl]:
            any_null = any_null | F.col(c).isNull()
        aggs = [F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("null_required")]
        if keys:
            aggs.append(F.count_distinct(F.struct(*keys)).alias("k"))
        row = df.agg(*aggs)
        dup = (F.col("n") - F.col("k")) if keys else F.lit(0)
        parts.append(row.select(F.lit(tbl).alias("tbl"), dup.cast("bigint").alias("duplicate_keys"),
                                F.col("null_required").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
