"""Monthly purchase cohorts and their retention.

Activity is first reduced to distinct (person, month) pairs, which caps a very frequent buyer at
one row per month before anything is grouped by person; the cohort month is then a ``groupBy``
minimum rather than a window over all of a person's orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaklens.functions import numeric


def cohort_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, cohort month, month offset) rows of staged orders of any status."""
    active = (
        orders.select("customer_id", F.trunc("order_purchase_ts", "month").alias("month"))
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", "month")
        .distinct()
    )
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    offset = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return active.join(first, "customer_unique_id").select(
        "customer_unique_id", "cohort_month", offset.cast("int").alias("months_since_first"))


def cohort_counts(orders: DataFrame, customers: DataFrame, horizon: int = 6,
                  min_size: int | None = 100) -> DataFrame:
    cells = (
        cohort_activity(orders, customers)
        .groupBy("cohort_month", "months_since_first")
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    )
    sizes = cells.where(F.col("months_since_first") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    if min_size is not None:
        sizes = sizes.where(F.col("cohort_size") >= min_size)
    return cells.where(F.col("months_since_first").between(0, horizon)).join(sizes, "cohort_month")


def cohort_retention(orders: DataFrame, customers: DataFrame, horizon: int = 6,
                     min_size: int | None = 100) -> DataFrame:
    """Share of each cohort active k months after its first purchase month; empty cells absent."""
    return cohort_counts(orders, customers, horizon, min_size).select(
        "cohort_month", "cohort_size", "months_since_first", "active_customers",
        numeric.ratio("active_customers", "cohort_size", 4, "decimal(10,4)").alias("retention_rate"),
    )


def cohort_matrix(orders: DataFrame, customers: DataFrame, horizon: int = 6,
                  min_size: int | None = 100) -> DataFrame:
    """Wide retention in percent (1 dp), columns m0..m<horizon>, 0.0 where nobody was active."""
    counts = cohort_counts(orders, customers, horizon, min_size)
    offsets = list(range(horizon + 1))
    wide = counts.groupBy("cohort_month", "cohort_size").pivot("months_since_first", offsets).agg(
        F.first("active_customers"))
    return wide.select(
        "cohort_month", "cohort_size",
        *[numeric.pct(F.coalesce(F.col(str(k)), F.lit(0)), "cohort_size", 1, "decimal(5,1)").alias(f"m{k}")
          for k in offsets],
    )
