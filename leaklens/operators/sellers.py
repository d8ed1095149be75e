"""Seller and state reports over delivered orders.

Both seller reports work at (seller, order) grain, built by one ``groupBy`` so a seller holding a
large share of items is pre-aggregated map-side.  Sellers are ranked after the top of the
list is taken, so no task ranks them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaklens import session
from leaklens.functions import numeric
from leaklens.functions.text import is_status


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where(is_status("order_status", "delivered"))


def seller_leak(orders: DataFrame, items: DataFrame, sellers: DataFrame, reviews: DataFrame,
                min_orders: int = 50, n: int = 20, rank_on_rounded: bool = False) -> DataFrame:
    """Sellers whose late deliveries leak revenue through negative reviews.

    Orders are valued at the seller's own items.  ``est_leak_usd`` multiplies the rounded factors;
    the rank uses that product before its final rounding unless ``rank_on_rounded``.
    """
    grain = (
        _delivered(orders).select("order_id", "is_late")
        .join(items.select("order_id", "seller_id", "item_total"), "order_id")
        .groupBy("seller_id", "order_id")
        .agg(F.sum("item_total").alias("order_value"), F.first("is_late").alias("is_late"))
        .join(reviews.select("order_id", "review_score", "is_negative"), "order_id", "left")
    )
    per_seller = (
        grain.groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.coalesce("is_late", F.lit(False))).alias("late_orders"),
            numeric.mean("review_score", 2, "decimal(3,2)").alias("avg_review_score"),
            F.count_if(F.coalesce("is_negative", F.lit(False))).alias("negative_review_count"),
            numeric.mean("order_value", 2, "decimal(12,2)").alias("avg_order_value"),
            F.sum("order_value").cast("decimal(16,2)").alias("gmv"),
        )
        .where(F.col("total_orders") >= min_orders)
        .withColumn("late_rate", numeric.ratio("late_orders", "total_orders", 4, "decimal(10,4)"))
        .withColumn("negative_review_rate", numeric.ratio("negative_review_count", "total_orders", 4, "decimal(10,4)"))
        .withColumn("_leak", F.col("late_orders") * F.col("avg_order_value") * F.col("negative_review_rate"))
        .withColumn("est_leak_usd", F.round("_leak", 2).cast("decimal(18,2)"))
    )
    order_col = "est_leak_usd" if rank_on_rounded else "_leak"
    top = per_seller.orderBy(F.desc(order_col), F.asc("seller_id")).limit(n)
    w = Window.orderBy(F.desc(order_col), F.asc("seller_id"))
    return top.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        F.row_number().over(w).cast("int").alias("leak_rank"),
        "seller_id", "seller_state",
        F.col("total_orders").cast("bigint"), F.col("late_orders").cast("bigint"), "late_rate",
        "avg_review_score", F.col("negative_review_count").cast("bigint"), "negative_review_rate",
        "avg_order_value", "gmv", "est_leak_usd",
    )


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: lifetime staged orders of any status, and whether that is more than one."""
    return (
        orders.select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("lifetime_orders"))
        .withColumn("is_repeat", F.col("lifetime_orders") > 1)
    )


def mark_repeat_buyers(purchases: DataFrame, people: DataFrame) -> DataFrame:
    """Adds ``is_repeat`` to purchases (order_id, customer_unique_id), by ``repeat_customers``.

    People with more than a thousandth of all repeat orders, at most a thousand, are looked up by broadcast.
    Their purchases, and those without a person, go through the join of all others under their order id, so
    that no task gets all of them.
    """
    repeats = session.materialize(people.where("is_repeat").select("customer_unique_id", "lifetime_orders"))
    frequent = F.col("lifetime_orders") > (repeats.agg(F.sum("lifetime_orders")).first()[0] or 0) / 1000
    known = F.broadcast(repeats.where(frequent).select("customer_unique_id", F.lit(True).alias("_frequent")))
    apart = F.col("_frequent").isNotNull() | F.col("customer_unique_id").isNull()
    others = repeats.where(~frequent).select(F.col("customer_unique_id").alias("_key"), F.lit(False).alias("_apart"), F.lit(True).alias("_other"))
    keyed = purchases.join(known, "customer_unique_id", "left").withColumns(
        {"_apart": apart, "_key": F.when(apart, F.col("order_id")).otherwise(F.col("customer_unique_id"))})
    return keyed.join(others, ["_key", "_apart"], "left").withColumn(
        "is_repeat", F.coalesce("_frequent", "_other", F.lit(False))).drop("_key", "_apart", "_frequent", "_other")


def seller_repeat_loss(orders: DataFrame, items: DataFrame, sellers: DataFrame, reviews: DataFrame,
                       customers: DataFrame, min_orders: int = 50, n: int = 25) -> DataFrame:
    """Revenue each seller loses when late deliveries stop customers from buying again.

    Orders are valued in full (every seller's items), so an order shared by two sellers counts its
    whole value for each.  A repeat customer has more than one staged order of any status.
    """
    order_value = items.groupBy("order_id").agg(F.sum("item_total").alias("order_value"))
    purchases = (
        _delivered(orders).select("order_id", "customer_id", "is_late")
        .join(order_value, "order_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    )
    delivered = (
        mark_repeat_buyers(purchases, repeat_customers(orders, customers))
        .join(reviews.select("order_id", "review_score", "is_negative"), "order_id", "left")
    )
    grain = items.select("order_id", "seller_id").distinct().join(delivered, "order_id")
    late = F.coalesce(F.col("is_late"), F.lit(False))
    on_time = F.col("is_late") == F.lit(False)
    repeat = F.col("is_repeat")
    per_seller = (
        grain.groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("customer_unique_id").alias("unique_customers"),
            F.count_if(late).alias("late_orders"),
            F.count_if(on_time).alias("ontime_orders"),
            numeric.mean("review_score", 2, "decimal(3,2)").alias("avg_review_score"),
            F.count_if(F.coalesce("is_negative", F.lit(False))).alias("negative_n"),
            F.count("review_score").alias("reviewed_n"),
            F.count_if(late & repeat).alias("late_repeat"),
            F.count_if(on_time & repeat).alias("ontime_repeat"),
            F.round(F.sum("order_value"), 2).cast("decimal(16,2)").alias("gmv"),
            numeric.mean("order_value", 2, "decimal(12,2)").alias("avg_order_value"),
        )
        .where(F.col("total_orders") >= min_orders)
    )
    rates = per_seller.select(
        "*",
        numeric.ratio("late_orders", "total_orders", 4, "decimal(10,4)").alias("late_rate"),
        numeric.ratio("negative_n", "reviewed_n", 4, "decimal(10,4)").alias("negative_review_rate"),
        numeric.ratio("late_repeat", "late_orders", 4, "decimal(10,4)").alias("late_customer_repeat_rate"),
        numeric.ratio("ontime_repeat", "ontime_orders", 4, "decimal(10,4)").alias("ontime_customer_repeat_rate"),
    )
    gap = F.coalesce(F.col("ontime_customer_repeat_rate") - F.col("late_customer_repeat_rate"), F.lit(0))
    est = F.greatest(F.col("late_orders") * F.col("avg_order_value") * gap, F.lit(0)).cast("decimal(24,6)")
    scored = session.materialize(rates.withColumn("est_lost_revenue", est))
    best = [F.desc("est_lost_revenue"), F.asc("seller_id")]
    # The first n sellers have all higher losses among them, so ranks need no other rows.
    place = F.row_number().over(Window.orderBy(*best))
    short = F.floor(F.col("_all") / 4)
    longer = (F.col("_all") % 4) * (short + 1)  # sellers in the quartiles that hold one more
    quartile = F.when(F.col("_place") <= longer, F.ceil(F.col("_place") / (short + 1))).otherwise(
        F.col("_all") % 4 + F.ceil(F.try_divide(F.col("_place") - longer, short)))
    top = (
        scored.orderBy(*best).limit(n).crossJoin(F.broadcast(scored.agg(F.count(F.lit(1)).alias("_all"))))
        .select("*", F.rank().over(Window.orderBy(F.desc("est_lost_revenue"))).alias("leak_rank"), place.alias("_place"))
        .withColumn("leak_quartile", quartile.cast("int"))
    )
    return top.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id", "seller_state", F.col("total_orders").cast("bigint"), F.col("unique_customers").cast("bigint"),
        F.col("late_orders").cast("bigint"), "late_rate", "avg_review_score", "negative_review_rate",
        "late_customer_repeat_rate", "ontime_customer_repeat_rate", "gmv", "est_lost_revenue",
        "leak_rank", "leak_quartile",
    )


def state_summary(sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered-order performance per seller state; late items over distinct orders can exceed 1."""
    rows = (
        _delivered(orders).select("order_id", "is_late")
        .join(items.select("order_id", "seller_id", "item_total"), "order_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .join(reviews.select("order_id", "review_score"), "order_id", "left")
    )
    return (
        rows.groupBy("seller_state").agg(
            F.count_distinct("seller_id").cast("bigint").alias("seller_count"),
            F.count_distinct("order_id").cast("bigint").alias("order_count"),
            F.sum("item_total").cast("decimal(14,2)").alias("gmv"),
            F.count_if(F.coalesce("is_late", F.lit(False))).cast("bigint").alias("late_items"),
            numeric.mean("review_score", 2, "decimal(3,2)").alias("avg_review_score"),
        )
        .select("seller_state", "seller_count", "order_count", "gmv", "late_items",
                numeric.ratio("late_items", "order_count", 4, "decimal(10,4)").alias("late_rate"),
                "avg_review_score")
        .orderBy(F.desc("gmv"))
    )
