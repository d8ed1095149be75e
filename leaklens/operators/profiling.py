"""Column profiling: missing values, summaries, histograms and box-plot statistics.

Each profile is a single aggregation over the table (wide, one expression per column, combined
map-side) followed by a reshape of its one-row result; only exact order statistics need the
distributed ranking pass of ``functions.ranking``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from leaklens.functions import ranking


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def long_form(df: DataFrame, columns: list[str], id_cols: list[str] | None = None,
              name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` to (id..., name, value) rows with values as doubles."""
    ids = id_cols or []
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids, columns, name, value) if ids else \
        cast.withColumn("_k", F.lit(0)).unpivot(["_k"], columns, name, value).drop("_k")


def null_profile(df: DataFrame) -> DataFrame:
    """Missing (NULL, or NaN in floating columns) count and share per column, plus an '_all_' row."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.sum(_missing(df, c).cast("bigint")).alias(f"_m{i}") for i, c in enumerate(cols)])
    per = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"_m{i}"), F.lit(0)).alias("missing"))
        for i, c in enumerate(cols)])).alias("m")).select("_rows", "m.*")
    total = per.groupBy("_rows").agg(F.sum("missing").alias("missing")) \
        .select("_rows", F.lit("_all_").alias("column_name"), "missing",
                F.lit(len(cols)).alias("_ncols"))
    per = per.withColumn("_ncols", F.lit(1))
    both = per.unionByName(total)
    return both.select(
        "column_name", F.col("missing").cast("bigint").alias("missing"),
        F.try_divide(F.col("missing").cast("double"), (F.col("_rows") * F.col("_ncols")).cast("double"))
        .alias("missing_frac"))


def histogram(df: DataFrame, value: str, bins: int = 50, group: str | None = None) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins included, with densities.

    With ``group`` every group gets its own range and bins (one row per group and bin).
    """
    v = F.col(value).cast("double")
    g = group or "_g"
    src = df if group else df.withColumn("_g", F.lit(0))
    clean = src.where(v.isNotNull() & ~F.isnan(v)).select(g, v.alias("_v"))
    rng = clean.groupBy(g).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    nb = F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1))
    width = F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / bins).otherwise(F.lit(0.0))
    rng = rng.where(F.col("_n") > 0).withColumn("_nb", nb).withColumn("_w", width)
    # A row per group, and groups are few.
    binned = clean.join(F.broadcast(rng), g).select(g, F.when(
        F.col("_w") > 0, F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1, F.col("_nb")))
        .otherwise(F.lit(1)).cast("int").alias("bin"))
    counts = binned.groupBy(g, "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = rng.select("*", F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    out = spine.join(counts, [g, "bin"], "left").select(
        g, F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
        F.when(F.col("bin") == F.col("_nb"), F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("_n"), F.col("_w"))
    out = out.select(g, "bin", "lo", "hi", "count",
                     F.when(F.col("_w") > 0, F.col("count") / (F.col("_n") * F.col("_w")))
                     .otherwise(F.lit(1.0)).alias("density"))
    return out if group else out.drop("_g")


def approx_summary(long: DataFrame, group: str = "feature", value: str = "value",
                   accuracy: int = 10_000) -> DataFrame:
    """n, mean, min, max exactly and sketched quartiles (rank error about n / accuracy) per group."""
    v = F.col(value)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return long.where(v.isNotNull() & ~F.isnan(v)).groupBy(group).agg(
        F.count(v).alias("n"), F.min(v).alias("min"), q.alias("_q"), F.avg(v).alias("mean"), F.max(v).alias("max"),
    ).select(group, "n", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
             F.col("_q")[2].alias("p75"), "mean", "max")


def exact_summary(long: DataFrame, group: str = "feature", value: str = "value") -> DataFrame:
    """n, mean, sample sd, min, type-7 quartiles and max per group."""
    v = F.col(value)
    clean = long.where(v.isNotNull() & ~F.isnan(v))
    base = clean.groupBy(group).agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
                                    F.min(v).alias("min"), F.max(v).alias("max"))
    qs = ranking.exact_quantile_row(clean, value, [0.25, 0.5, 0.75], ["p25", "median", "p75"], group)
    return base.join(qs, group, "left")


def box_stats(long: DataFrame, group: str = "feature", value: str = "value") -> DataFrame:
    """n, Tukey hinges (medians of the halves, each with the median when n is odd), median, whiskers
    at the most extreme values within 1.5 hinge spreads, and the count of values outside them."""
    v = F.col(value)
    clean = long.where(v.isNotNull() & ~F.isnan(v)).select(group, v.cast("double").alias("_v"))
    n = F.col("n")
    half = F.ceil(n / 2)
    hinges = ranking.order_statistics(clean, "_v", {
        "median": (n + 1) / 2, "lower_hinge": (half + 1) / 2, "upper_hinge": n - (half - 1) / 2}, group)
    fences = hinges.withColumn("_spread", F.col("upper_hinge") - F.col("lower_hinge")) \
        .withColumn("_lf", F.col("lower_hinge") - 1.5 * F.col("_spread")) \
        .withColumn("_uf", F.col("upper_hinge") + 1.5 * F.col("_spread"))
    x = F.col("_v")
    inside = (x >= F.col("_lf")) & (x <= F.col("_uf"))
    whiskers = clean.join(F.broadcast(fences.select(group, "_lf", "_uf")), group).groupBy(group).agg(
        F.min(F.when(inside, x)).alias("whisker_lo"), F.max(F.when(inside, x)).alias("whisker_hi"),
        F.count(F.when(~inside, 1)).alias("n_outliers"))
    return F.broadcast(fences).join(whiskers, group).select(
        group, F.col("n").cast("bigint"), "lower_hinge", "median", "upper_hinge", "whisker_lo", "whisker_hi",
        F.col("n_outliers").cast("bigint"))
