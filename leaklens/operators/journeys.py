"""What a late delivery does to a customer: the review that follows, and whether they buy again.

All functions take staged tables.  Orders, their reviews and their customers join one to one, so the only
key that can be hot is a frequent buyer; people are therefore reduced to one row a month or one row each
before anything is joined on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens.functions import numeric
from leaklens.functions.text import is_status


def delivered(orders: DataFrame) -> DataFrame:
    return orders.where(is_status("order_status", "delivered"))


def lost_orders(orders: DataFrame, reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with how far each went: late, late and badly reviewed, and then no later purchase.

    An order without a known customer is never lost.
    """
    person = customers.select("customer_id", "customer_unique_id")
    last = (orders.join(person, "customer_id").where(F.col("customer_unique_id").isNotNull())
            .groupBy("customer_unique_id").agg(F.max("order_purchase_ts").alias("_last")))
    late = F.coalesce(F.col("is_late"), F.lit(False))
    reached = (
        delivered(orders).join(reviews.select("order_id", "is_negative"), "order_id", "left")
        .select("order_id", "customer_id", "order_purchase_ts", late.alias("late"),
                (late & F.coalesce(F.col("is_negative"), F.lit(False))).alias("late_negative"))
    )
    lost = (
        reached.where("late_negative").join(person, "customer_id").join(last, "customer_unique_id")
        .where(F.col("order_purchase_ts") == F.col("_last")).select("order_id", F.lit(True).alias("lost"))
    )
    return reached.join(lost, "order_id", "left").select(
        "order_id", "late", "late_negative", F.coalesce("lost", F.lit(False)).alias("lost"))


def category_leak_funnel(orders: DataFrame, items: DataFrame, reviews: DataFrame, customers: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Per product category, the orders left at each step from late delivery to a lost customer, and their value.

    An order counts once in each of its categories; items of unknown or untranslated products form the
    category NULL.
    """
    baskets = (
        items.select("order_id", "product_id", "item_total")
        .join(products.select("product_id", "category_en"), "product_id", "left")
        .groupBy("order_id", "category_en").agg(F.sum("item_total").alias("value"))
    )
    steps = baskets.join(lost_orders(orders, reviews, customers), "order_id")
    return steps.groupBy("category_en").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("late").alias("late_orders"),
        F.count_if("late_negative").alias("late_negative_orders"),
        F.count_if("lost").alias("lost_orders"),
        F.sum("value").cast("decimal(16,2)").alias("gmv"),
        F.coalesce(F.sum(F.when(F.col("lost"), F.col("value"))), F.lit(0)).cast("decimal(16,2)").alias("lost_gmv"),
    )


def first_delivery_retention(orders: DataFrame, customers: DataFrame, horizon: int = 6) -> DataFrame:
    """Share of customers who buy again k months after a first order that came late, on time or never.

    Only customers whose k-th month lies within the data count for month k.
    """
    ts = F.col("order_purchase_ts")
    months = (
        orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id", (F.year(ts) * 12 + F.month(ts)).alias("month"))
        .agg(F.min(F.struct("order_purchase_ts", "order_id", "is_late")).alias("first"))
    )
    people = months.groupBy("customer_unique_id").agg(
        F.min("first").alias("first"), F.min("month").alias("start"), F.max("month").alias("end"),
        F.collect_list("month").alias("months"))  # one entry a calendar month
    late = F.col("first.is_late")
    cells = (
        people.select(
            F.when(late, "late").when(~late, "on_time").otherwise("undelivered").alias("first_delivery"),
            "start", "end", "months", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("months_since_first"))
        .groupBy("first_delivery", "start", "months_since_first")
        .agg(F.count(F.lit(1)).alias("people"), F.max("end").alias("end"),
             F.count_if(F.array_contains("months", F.col("start") + F.col("months_since_first"))).alias("active"))
    )
    # A few rows per calendar month by now, so one task can hold them.
    last = F.max("end").over(Window.partitionBy())
    return (
        cells.withColumn("last", last).where(F.col("start") + F.col("months_since_first") <= F.col("last"))
        .groupBy("first_delivery", "months_since_first")
        .agg(F.sum("people").alias("people"), F.sum("active").alias("active"))
        .select("first_delivery", "months_since_first", "people", "active",
                numeric.ratio("active", "people", 4, "decimal(10,4)").alias("retention_rate"))
    )


def delay_review_curve(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per day of delay, with the correlation and the least-squares slope of score on delay.

    The correlation is NULL if delay or score never varies, the slope if the delay doesn't.
    """
    x, y = F.col("delivery_delay_days").cast("bigint"), F.col("review_score").cast("bigint")
    days = (
        delivered(orders).join(reviews.select("order_id", "review_score", "is_negative"), "order_id")
        .groupBy("delivery_delay_days")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(y).alias("score"), F.sum(y * y).alias("score_sq"),
             F.count_if("is_negative").alias("negative"))
    )

    def total(value: Column) -> Column:
        """Sum over all days, exact; there is one row a day, so one task can hold them."""
        return F.sum(value.cast("decimal(18,0)")).over(Window.partitionBy()).cast("decimal(19,0)")

    n, sx, sy = total(F.col("orders")), total(x * F.col("orders")), total(F.col("score"))
    sxx, syy, sxy = total(x * x * F.col("orders")), total(F.col("score_sq")), total(x * F.col("score"))
    moments = days.select(
        "*", (n * sxy - sx * sy).cast("double").alias("_xy"),
        (n * sxx - sx * sx).cast("double").alias("_xx"), (n * syy - sy * sy).cast("double").alias("_yy"))
    return moments.select(
        "delivery_delay_days", "orders",
        numeric.ratio("score", "orders", 2, "decimal(3,2)").alias("avg_review_score"),
        numeric.ratio("negative", "orders", 4, "decimal(5,4)").alias("negative_rate"),
        F.try_divide("_xy", F.sqrt("_xx") * F.sqrt("_yy")).alias("correlation"),
        F.try_divide("_xy", "_xx").alias("score_per_day"),
    )
