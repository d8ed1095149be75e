"""The whole warehouse in one lasting folder, layer on layer, for other jobs to read.

    raw/<table>.parquet    the input tables; ``raw`` can serve as the folder of any job in this package
    staging/<table>        cleaned trips and marketplace tables
    mart/<mart>            daily marts, replaced day by day, with ``mart/run_log``
    quality/dq_results     one row per check and run
    report/<name>          headed CSV files for dashboards

A run replaces raw and staging tables, mart days and reports, and appends to the quality results and the
run log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from leaklens import session
from leaklens.plans import refresh, shop, taxi

log = logging.getLogger(__name__)


def build(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Build every layer from the tables in ``root``; returns the rows stored per (layer, name).

    Marts, checks and reports read the stored staging tables, so raw tables are cleaned only once.
    A failed report or check run is logged and the rest carries on; a failed report has NULL rows.
    """
    raw, staging, mart = f"{location}/raw", f"{location}/staging", f"{location}/mart"
    results = f"{location}/quality/dq_results"

    def stored(path: str) -> int:
        return spark.read.parquet(path).count()

    found = []
    for landed in (taxi.land_raw(spark, root, raw), shop.land_raw(spark, root, raw)):
        found += [("raw", row.tbl, row.rows_n) for row in landed.collect()]

    trips = taxi.stage_trips(spark, taxi.raw_trips(spark, raw), f"{staging}/trips").first()
    found.append(("staging", "trips", trips.staged_rows))
    tables = shop.write_staging(spark, raw, staging)
    found += [("staging", name, table.count()) for name, table in tables.items()]
    tables["trips"] = spark.read.parquet(f"{staging}/trips")

    taxi_days = refresh.day_range(taxi.MONTH_START, taxi.MONTH_LAST)
    shop_days = refresh.day_range(shop.MART_START, shop.MART_END)
    marts = [(asset, taxi_days) for asset in taxi.mart_assets(spark, raw, mart, tables["trips"])]
    marts += [(asset, shop_days) for asset in shop.mart_assets(spark, raw, mart, tables)]
    for name, (asset, days) in zip(("daily_zone", "daily_zone_pair", "daily_seller", "daily_summary"), marts, strict=True):
        refresh.refresh_partitions(spark, asset, days, f"{mart}/run_log")
        found.append(("mart", name, stored(asset.path)))

    try:
        landed_rows = {name: rows for layer, name, rows in found if layer == "raw"}
        raw_rows = {"trips": lambda: landed_rows["taxi_trips"], "orders": lambda: landed_rows["shop_orders"]}
        shop.run_checks(spark, raw, results, tables, raw_rows)
        found.append(("quality", "dq_results", stored(results)))
    except Exception:
        log.exception("the quality checks were skipped")
        found.append(("quality", "dq_results", None))

    reports = shop.export_reports(spark, shop.dashboard_reports(spark, raw, tables), f"{location}/report")
    found += [("report", row.report_name, row.rows_written) for row in reports.collect()]
    return spark.createDataFrame(found, "layer string, name string, rows_n bigint")


def leak_warehouse_build(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Build the warehouse below ``location``, or below the session's shared folder if none is named."""
    return build(spark, root, location or session.work_path(spark, "warehouse"))
