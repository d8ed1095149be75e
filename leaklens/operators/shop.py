"""Marketplace cleaning: orders first, then the tables that hang off surviving orders.

Items, payments and reviews keep only orders that survive ``clean_orders``; those filters are
left-semi joins, so each child row is kept at most once whatever the order side looks like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens.functions.text import is_status, loose, trim_spaces


def clean_orders(raw: DataFrame) -> DataFrame:
    """Drop impossible deliveries and NULL statuses; add purchase date, delay, lateness and lead time."""
    delivered_ts = F.col("order_delivered_customer_date")
    purchase = F.col("order_purchase_timestamp")
    estimate = F.col("order_estimated_delivery_date")
    keep = (
        F.col("order_status").isNotNull()
        & ~(is_status("order_status", "delivered") & delivered_ts.isNull())
        & ~F.coalesce(delivered_ts < purchase, F.lit(False))
    )
    return raw.where(keep).select(
        "order_id", "customer_id", "order_status",
        purchase.alias("order_purchase_ts"),
        F.col("order_approved_at").alias("order_approved_ts"),
        F.col("order_delivered_carrier_date").alias("order_delivered_carrier_ts"),
        delivered_ts.alias("order_delivered_customer_ts"),
        estimate.alias("order_estimated_delivery"),
        F.to_date(purchase).alias("purchase_date"),
        F.datediff(F.to_date(delivered_ts), F.to_date(estimate)).alias("delivery_delay_days"),
        (delivered_ts > estimate).alias("is_late"),
        F.datediff(F.to_date(delivered_ts), F.to_date(purchase)).alias("days_to_deliver"),
    )


def _surviving(df: DataFrame, orders: DataFrame) -> DataFrame:
    return df.join(orders.select("order_id"), "order_id", "left_semi")


def clean_order_items(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Items of surviving orders with non-negative price and freight, plus the item total."""
    items = raw.where((F.col("price") >= 0) & (F.col("freight_value") >= 0))
    return _surviving(items, orders).select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).cast("decimal(11,2)").alias("item_total"),
    )


def consolidate_payments(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per surviving order with positive payments: main method, total, instalments, methods."""
    per_type = (
        _surviving(raw.where(F.col("payment_value") > 0), orders)
        .groupBy("order_id", "payment_type")
        .agg(F.sum("payment_value").alias("type_total"), F.max("payment_installments").alias("inst"))
    )
    return per_type.groupBy("order_id").agg(
        F.min_by("payment_type", F.struct(-F.col("type_total"), F.col("payment_type"))).alias("primary_payment_type"),
        F.sum("type_total").cast("decimal(20,2)").alias("payment_total"),
        F.max("inst").cast("int").alias("payment_installments"),
        F.count(F.lit(1)).cast("int").alias("payment_method_count"),
    )


def latest_reviews(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest valid (score 1-5) review per surviving order, with comment and sentiment flags.

    "Latest" is the maximum of a struct led by the review time and then the review id, so the pick
    is one hash aggregate with a map-side partial step instead of a sort per order.  Comments are
    reduced to a flag first, so their texts are not shuffled.
    """
    message = F.col("review_comment_message")
    raw = raw.withColumn("has_comment", F.coalesce(trim_spaces(message) != "", F.lit(False)))
    scored = _surviving(raw.where(F.col("review_score").between(1, 5)), orders)
    best = F.max(F.struct(
        F.coalesce("review_answer_timestamp", "review_creation_date").alias("_t"),
        "review_id", "review_score", "has_comment", "review_creation_date", "review_answer_timestamp",
    )).alias("r")
    one = scored.groupBy("order_id").agg(best)
    return one.select(
        "order_id", F.col("r.review_id").alias("review_id"),
        F.col("r.review_score").cast("tinyint").alias("review_score"),
        F.to_date("r.review_creation_date").alias("review_creation_date"),
        F.col("r.review_answer_timestamp").alias("review_answer_ts"),
        F.col("r.has_comment").alias("has_comment"),
        (F.col("r.review_score") <= 2).alias("is_negative"),
        (F.col("r.review_score") >= 4).alias("is_positive"),
    )


def _place(prefix: str) -> list[Column]:
    state = F.upper(trim_spaces(F.col(f"{prefix}_state")))
    return [
        F.lpad(F.col(f"{prefix}_zip_code_prefix"), 5, "0").alias(f"{prefix}_zip_prefix"),
        F.lower(trim_spaces(F.col(f"{prefix}_city"))).alias(f"{prefix}_city"),
        state.alias(f"{prefix}_state"),
    ]


def _state_ok(prefix: str) -> Column:
    s = F.col(f"{prefix}_state")
    return s.isNotNull() & (F.length(trim_spaces(s)) == 2)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Padded zip prefix, trimmed lower-case city and upper-case two-character state."""
    return raw.where(_state_ok("customer")).select("customer_id", "customer_unique_id", *_place("customer"))


def clean_sellers(raw: DataFrame) -> DataFrame:
    """The customer rules applied to sellers."""
    return raw.where(_state_ok("seller")).select("seller_id", *_place("seller"))


def clean_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with a category, its English name (matched loosely) and renamed measures."""
    names = (
        translation.groupBy(loose("product_category_name").alias("_k"))
        .agg(F.min("product_category_name_english").alias("category_en"))
    )
    products = raw.where(F.col("product_category_name").isNotNull()).withColumn("_k", loose("product_category_name"))
    return products.join(names, "_k", "left").select(
        "product_id",
        F.col("product_category_name").alias("category_pt"),
        "category_en",
        F.col("product_name_lenght").alias("name_length"),
        F.col("product_description_lenght").alias("description_length"),
        F.col("product_photos_qty").alias("photo_count"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
    )
