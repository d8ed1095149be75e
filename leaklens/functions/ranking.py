"""Distributed exact ranking and order statistics.

``positions`` numbers rows 1..n in a total order without gathering them in one task.  Rows are
range-partitioned on the order, so every task holds a contiguous slice; slice offsets come from
per-partition counts, which are bounded by the partition count, never by the data.  The sorted rows are
checkpointed once, so the data is sorted exactly once.

``order_statistics`` reads values at given positions of each group's ascending order.  It counts each
distinct value first, so a value that fills most of a column is one row by the time anything is sorted,
and ranks those counts the same way.  Quantiles are type 7 (linear interpolation between order
statistics, the default of R and NumPy).
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens import session


def _slices(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    """The rows range-partitioned on ``keys``, with the number of their slice in ``_pid``.

    They are checkpointed, so every consumer reads one shuffle, and a lost executor can't move rows
    that were already placed.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    return placed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33))


def positions(df: DataFrame, order: list[str], name: str = "pos", size_name: str | None = None,
              previous_name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ascending ``order``.

    Optionally add the number of rows, and the first order column's value in the row before.  ``order``
    should make the order total (end with a unique key); equal sort keys otherwise get distinct but
    arbitrary positions.
    """
    placed = session.materialize(_slices(df, order, partitions))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    slices = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.max(order[0]).alias("_top")).select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.last("_top").over(before).alias("_top"), F.sum("_n").over(Window.partitionBy()).alias("_size"))
    added = {name: F.col("_off") + F.col("_local") + 1}
    if size_name:
        added[size_name] = F.col("_size")
    if previous_name:
        inside = F.lag(order[0]).over(Window.partitionBy("_pid").orderBy("_local"))
        added[previous_name] = F.when(F.col("_local") > 0, inside).otherwise(F.col("_top"))
    return placed.join(F.broadcast(slices), "_pid").select(*df.columns, *[c.alias(n) for n, c in added.items()])


def order_statistics(df: DataFrame, value: str, points: Mapping[str, Column], group: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Values at the positions ``points`` of each group, one row per group with its size ``n``.

    A position is an expression of ``n`` from 1 to n; between two whole positions the values are
    interpolated.  NULL and NaN are ignored.  Groups should be few, such as the columns of a table: the
    size of each is sent to all tasks.
    """
    keys = [group] if group else []
    v = F.col(value).cast("double")
    counts = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    placed = session.materialize(_slices(counts, [*keys, "_v"], partitions))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_rows")).select(
        *keys, "_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("n"))
    upto = F.sum("_c").over(Window.partitionBy(*keys, "_pid").orderBy("_v"))
    runs = placed.join(F.broadcast(slices), [*keys, "_pid"]).select(
        *keys, "n", "_v", "_c", (F.col("_off") + upto).alias("_last"))

    def at(position: Column) -> Column:
        return F.max(F.when((position <= F.col("_last")) & (position > F.col("_last") - F.col("_c")), F.col("_v")))

    found = runs.groupBy(*keys).agg(
        F.max("n").alias("n"), *[at(F.floor(h)).alias(f"_lo_{name}") for name, h in points.items()],
        *[at(F.ceil(h)).alias(f"_hi_{name}") for name, h in points.items()])
    return found.select(*keys, "n", *[
        (F.col(f"_lo_{name}") + (h - F.floor(h)) * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name)
        for name, h in points.items()])


def exact_quantile_row(df: DataFrame, value: str, probs: list[float], names: list[str],
                       group: str | None = None) -> DataFrame:
    """One row per group with one column per requested probability."""
    points = {name: (F.col("n") - 1) * float(p) + 1 for p, name in zip(probs, names, strict=True)}
    return order_statistics(df, value, points, group).drop("n")


def normal_quantile_constants(probs: list[float]) -> list[float]:
    """Standard normal quantiles of fixed probabilities (exact to double precision)."""
    from statistics import NormalDist
    nd = NormalDist()
    return [nd.inv_cdf(p) if 0 < p < 1 else (-math.inf if p == 0 else math.inf) for p in probs]
