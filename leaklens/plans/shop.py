"""Marketplace jobs: raw load, staging, reports, daily marts with refresh and backfill, quality checks.

Every job takes the Spark session and the folder holding the ``shop_*`` tables.  Staging is lazy:
``staged`` returns the seven cleaned frames (orders first; items, payments and reviews keep only
surviving orders) and each report is one plan over them, so Catalyst prunes every scan to the
columns the report needs.  Marts, checks and reports take staging tables that are stored already as
``tables`` instead of cleaning the raw ones again.  Jobs that persist tables write below ``location``,
or under the session's shared folder if none is named.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from leaklens import session
from leaklens.functions import numeric
from leaklens.operators import cohorts, flows, journeys, marts, quality, sellers, shop
from leaklens.plans import refresh, runlog, taxi
from leaklens.sources import csv_files, loaders, schemas
from leaklens.streaming import summary_mart

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

MART_START, MART_END = "2017-01-01", "2018-11-30"
SELLER_MART, SUMMARY_MART = "mart_olist_daily_seller", "mart_olist_daily_summary"
STAGED_TABLES = ["orders", "order_items", "payments", "reviews", "customers", "sellers", "products"]
RAW_OF = {
    "orders": "shop_orders", "order_items": "shop_order_items", "payments": "shop_payments",
    "reviews": "shop_reviews", "customers": "shop_customers", "sellers": "shop_sellers",
    "products": "shop_products",
}


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return loaders.read_table(spark, root, name)


def staged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven staging tables as lazy frames, cleaned exactly as the staging build writes them."""
    orders = shop.clean_orders(raw(spark, root, "shop_orders"))
    return {
        "orders": orders,
        "order_items": shop.clean_order_items(raw(spark, root, "shop_order_items"), orders),
        "payments": shop.consolidate_payments(raw(spark, root, "shop_payments"), orders),
        "reviews": shop.latest_reviews(raw(spark, root, "shop_reviews"), orders),
        "customers": shop.clean_customers(raw(spark, root, "shop_customers")),
        "sellers": shop.clean_sellers(raw(spark, root, "shop_sellers")),
        "products": shop.clean_products(raw(spark, root, "shop_products"), raw(spark, root, "category_names")),
    }


# --- one staged table each ---------------------------------------------------------------------

def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root)["orders"]


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root)["order_items"]


def consolidate_payments(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root)["payments"]


def latest_reviews(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root)["reviews"]


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root)["customers"]


def clean_sellers(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root)["sellers"]


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root)["products"]


# --- loading and staging -------------------------------------------------------------------------

def land_raw(spark: SparkSession, root: str, target: str, mode: str = "overwrite") -> DataFrame:
    """Land every marketplace table present under its declared schema, stamped with the load time.

    An absent input is skipped and has no row in the returned counts (tbl, rows_n).
    """
    counts = []
    for name in schemas.SHOP_TABLES:
        try:
            df = loaders.load_parquet_conformed(spark, f"{root.rstrip('/')}/{name}.parquet", schemas.schema(name))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                continue
            raise
        path = f"{target}/{name}.parquet"
        loaders.write_table(df, path, mode=mode, stamp="loaded_at")
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "tbl string, rows_n bigint")


def shop_raw_load(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return land_raw(spark, root, location or session.work_path(spark, "shop_raw"), mode="overwrite")


def shop_csv_load(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Land the marketplace files and the zone lookup from CSV below ``location``; rows and NULLs per table."""
    files = loaders.read_table(spark, root, "csv_exports", conformed=False)
    return csv_files.land(spark, files, location or session.work_path(spark, "shop_csv"))


def write_staging(spark: SparkSession, root: str, target: str) -> dict[str, DataFrame]:
    """Overwrite the seven staging tables, orders first (stamped), then read them back."""
    frames = staged(spark, root)
    for tbl in STAGED_TABLES:
        stamp = "loaded_at" if tbl == "orders" else None
        loaders.write_table(frames[tbl], f"{target}/{tbl}", mode="overwrite", stamp=stamp)
    return {tbl: spark.read.parquet(f"{target}/{tbl}") for tbl in STAGED_TABLES}


def reconcile(raw_counts: dict[str, DataFrame], staged_tables: dict[str, DataFrame]) -> DataFrame:
    """Raw against staged rows per table, with the retention percent (2 dp)."""
    parts = [
        raw_counts[tbl].agg(F.count(F.lit(1)).alias("raw_rows"))
        .crossJoin(staged_tables[tbl].agg(F.count(F.lit(1)).alias("staged_rows")))
        .select(F.lit(tbl).alias("tbl"), "raw_rows", "staged_rows")
        for tbl in raw_counts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "tbl", F.col("raw_rows").cast("bigint"), F.col("staged_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("staged_rows")).cast("bigint").alias("dropped_rows"),
        numeric.pct("staged_rows", "raw_rows", 2, "decimal(7,2)").alias("retention_pct"),
    )


def shop_staging_build(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    tables = write_staging(spark, root, location or session.work_path(spark, "shop_staging"))
    return reconcile({tbl: raw(spark, root, RAW_OF[tbl]) for tbl in STAGED_TABLES}, tables)


def all_staged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    out = dict(staged(spark, root))
    out["trips"] = taxi.valid_trips(spark, root)
    return out


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_audit(all_staged(spark, root))


# --- quality checks --------------------------------------------------------------------------------

def run_checks(spark: SparkSession, root: str, results_path: str, tables: Tables | None = None,
               raw_rows: Mapping[str, Callable[[], int]] | None = None) -> DataFrame:
    """Run the ten checks, append them with their check time; returns the rows just appended.

    With stored ``tables``, ``raw_rows`` gives the rows that trips and orders were staged from.
    """
    if tables is None:
        seen = Observation("raw trips")
        counted = taxi.raw_trips(spark, root).observe(seen, F.count(F.lit(1)).alias("rows"))
        tables = staged(spark, root) | {"trips": taxi.clean_month(counted)}
        raw_rows = {"trips": lambda: seen.get["rows"], "orders": raw(spark, root, "shop_orders").count}
    results = quality.staging_checks(spark, tables, raw_rows)
    # Stamped after the checks have run, however long they took.
    results = session.materialize(results.withColumn("checked_at", F.localtimestamp()))
    results.write.mode("append").parquet(results_path)
    return results


def staging_quality_run(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    results_path = location or session.work_path(spark, "dq_results")
    run_checks(spark, root, results_path)
    return spark.read.parquet(results_path).drop("checked_at")


def recent_results(spark: SparkSession, results_path: str, as_of=None, minutes: int = 5) -> DataFrame:
    """Result rows checked within ``minutes`` before ``as_of`` (default: now)."""
    now = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    res = spark.read.parquet(results_path)
    return res.where((F.col("checked_at") <= now)
                     & (F.col("checked_at") >= now - F.expr(f"INTERVAL {int(minutes)} MINUTES")))


def dq_report(spark: SparkSession, root: str, as_of=None, location: str | None = None) -> DataFrame:
    """Run the checks and report what was checked in the five minutes before ``as_of`` (default: their end)."""
    results_path = location or session.work_path(spark, "dq_results")
    checked = run_checks(spark, root, results_path)
    return quality.quality_report(recent_results(spark, results_path, as_of or checked.agg(F.max("checked_at")).first()[0]))


# --- reports -----------------------------------------------------------------------------------------

def seller_leak_report(spark: SparkSession, root: str, min_orders: int = 50, n: int = 20,
                       rank_on_rounded: bool = False, tables: Tables | None = None) -> DataFrame:
    s = tables or staged(spark, root)
    return sellers.seller_leak(s["orders"], s["order_items"], s["sellers"], s["reviews"],
                               min_orders=min_orders, n=n, rank_on_rounded=rank_on_rounded)


def seller_repeat_loss(spark: SparkSession, root: str, min_orders: int = 50, n: int = 25) -> DataFrame:
    s = staged(spark, root)
    return sellers.seller_repeat_loss(s["orders"], s["order_items"], s["sellers"], s["reviews"], s["customers"],
                                      min_orders=min_orders, n=n)


def state_summary(spark: SparkSession, root: str, tables: Tables | None = None) -> DataFrame:
    s = tables or staged(spark, root)
    return sellers.state_summary(s["sellers"], s["order_items"], s["orders"], s["reviews"])


def cohort_retention_report(spark: SparkSession, root: str, horizon: int = 6,
                            min_size: int | None = 100, tables: Tables | None = None) -> DataFrame:
    s = tables or staged(spark, root)
    return cohorts.cohort_retention(s["orders"], s["customers"], horizon, min_size)


def cohort_matrix(spark: SparkSession, root: str) -> DataFrame:
    s = staged(spark, root)
    return cohorts.cohort_matrix(s["orders"], s["customers"], 6, 100)


def order_daily_kpi(spark: SparkSession, root: str, tables: Tables | None = None) -> DataFrame:
    s = tables or staged(spark, root)
    return marts.order_daily_kpi(s["orders"], s["order_items"], s["reviews"])


def category_leak_funnel(spark: SparkSession, root: str) -> DataFrame:
    s = staged(spark, root)
    return journeys.category_leak_funnel(s["orders"], s["order_items"], s["reviews"], s["customers"], s["products"])


def first_delivery_retention(spark: SparkSession, root: str) -> DataFrame:
    s = staged(spark, root)
    return journeys.first_delivery_retention(s["orders"], s["customers"])


def delay_review_curve(spark: SparkSession, root: str) -> DataFrame:
    s = staged(spark, root)
    return journeys.delay_review_curve(s["orders"], s["reviews"])


# --- daily marts ---------------------------------------------------------------------------------------

def mart_assets(spark: SparkSession, root: str, base: str, tables: Tables | None = None) -> list[refresh.Asset]:
    def frames(days: list[str]) -> dict[str, DataFrame]:
        s = dict(tables or staged(spark, root))
        lo, hi = F.lit(min(days)).cast("date"), F.lit(max(days)).cast("date")
        s["orders"] = s["orders"].where(F.col("purchase_date").between(lo, hi))
        return s

    def seller_build(days: list[str]) -> DataFrame:
        s = frames(days)
        return marts.mart_daily_seller(s["orders"], s["order_items"], s["sellers"], s["reviews"])

    def summary_build(days: list[str]) -> DataFrame:
        s = frames(days)
        return marts.mart_daily_summary(s["orders"], s["order_items"], s["reviews"])

    return [
        refresh.Asset(SELLER_MART, seller_build, f"{base}/{SELLER_MART}"),
        refresh.Asset(SUMMARY_MART, summary_build, f"{base}/{SUMMARY_MART}"),
    ]


def _mart_columns(asset: refresh.Asset, spark: SparkSession) -> list[str]:
    cols = spark.read.parquet(asset.path).columns
    rest = [c for c in cols if c not in (asset.partition_col, asset.stamp_col)]
    return [asset.partition_col, *rest]


def _refresh_one(spark: SparkSession, root: str, which: int, location: str | None = None) -> DataFrame:
    base = location or session.work_path(spark, "shop_marts")
    asset = mart_assets(spark, root, base)[which]
    refresh.refresh_partitions(spark, asset, refresh.day_range(MART_START, MART_END), f"{base}/run_log")
    return spark.read.parquet(asset.path).select(*_mart_columns(asset, spark))


def shop_seller_mart_refresh(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _refresh_one(spark, root, 0, location)


def shop_summary_mart_refresh(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _refresh_one(spark, root, 1, location)


def shop_mart_backfill_resume(spark: SparkSession, root: str, stop_after_chunks: int = 2,
                              chunk_days: int = 120, location: str | None = None) -> DataFrame:
    """Backfill both marts in chunks, stop part-way, then resume from the run log."""
    base = location or session.work_path(spark, "shop_backfill")
    assets = mart_assets(spark, root, base)
    days = refresh.day_range(MART_START, MART_END)
    run_log = f"{base}/run_log"
    refresh.backfill(spark, assets, days, run_log, chunk_days=chunk_days, max_chunks=stop_after_chunks)
    status = refresh.backfill(spark, assets, days, run_log, chunk_days=chunk_days)
    return status.select("asset_name", "partition_key", "final_status", F.col("rows_written").cast("bigint"))


# --- dashboard export -------------------------------------------------------------------------------

def dashboard_reports(spark: SparkSession, root: str, tables: Tables | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The eight dashboard reports by file name, each built only when its file is written."""
    trips = cache(lambda: taxi.month_marts(spark, root, tables and tables["trips"]))  # one scan of the trips for three reports
    return {
        "taxi_zone_summary": lambda: flows.zone_summary(*trips(), taxi.raw_zones(spark, root)),
        "taxi_daily_kpi": lambda: flows.trip_daily_kpi(trips()[0]),
        "taxi_top_routes": lambda: flows.top_routes(trips()[1], taxi.raw_zones(spark, root), 100),
        "taxi_zone_lookup": lambda: taxi.zone_dimension(spark, root),
        "olist_seller_leak": lambda: seller_leak_report(spark, root, n=100, rank_on_rounded=True, tables=tables),
        "olist_daily_kpi": lambda: order_daily_kpi(spark, root, tables),
        "olist_cohort_retention": lambda: cohort_retention_report(spark, root, horizon=12, min_size=100, tables=tables),
        "olist_state_summary": lambda: state_summary(spark, root, tables),
    }


def export_reports(spark: SparkSession, reports: dict[str, Callable[[], DataFrame]], target: str) -> DataFrame:
    """Write one headed CSV folder per report; a failing report is recorded and skipped."""
    status = []
    for name, build in reports.items():
        path = f"{target}/{name}"
        try:
            build().coalesce(1).write.mode("overwrite").option("header", True).csv(path)
            status.append((name, spark.read.option("header", True).csv(path).count(), True))
        except Exception:
            log.exception("report %s was skipped", name)
            status.append((name, None, False))
    return spark.createDataFrame(status, "report_name string, rows_written bigint, ok boolean")


def dashboard_export(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return export_reports(spark, dashboard_reports(spark, root), location or session.work_path(spark, "dashboard"))


def shop_summary_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                        location: str | None = None) -> DataFrame:
    """Maintain the daily summary from orders, items and reviews read as streams; return the mart."""
    base = location or session.work_path(spark, "summary_stream")
    summary_mart.run(spark, summary_mart.sources(spark, root, files_per_trigger), base, MART_START, MART_END)
    return summary_mart.read_mart(spark, base)
