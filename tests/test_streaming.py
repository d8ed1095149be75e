"""Streaming marts: the state after all input equals the batch mart, also across a restart."""

import os
import tempfile

import pyarrow.parquet as pq

from leaklens.operators import marts
from leaklens.plans import taxi
from leaklens.streaming import zone_mart
from tests.oracle import assert_same, spark_rows


def _write_chunks(src: str, folder: str, names: list[str], parts: int) -> None:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i, name in enumerate(names):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, name))


def test_zone_mart_stream_resumes_with_late_files(spark, sf001):
    work = tempfile.mkdtemp(prefix="zone-stream-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    names = [f"trips-{i:02d}.parquet" for i in range(6)]
    # Upload-order slices of the trip table; the last three arrive only after a restart.
    staging = os.path.join(work, "later")
    os.makedirs(staging)
    _write_chunks(os.path.join(sf001, "taxi_trips.parquet"), staging, names, 6)
    for name in names[:3]:
        os.rename(os.path.join(staging, name), os.path.join(inbox, name))
    table, ckpt = os.path.join(work, "mart"), os.path.join(work, "ckpt")
    args = (taxi.MONTH_START, taxi.MONTH_LAST, taxi.MONTH_END)
    zone_mart.run(spark, zone_mart.trip_stream(spark, inbox, "*.parquet", 1), table, ckpt, *args)
    partial = zone_mart.read_mart(spark, table).count()
    for name in names[3:]:
        os.rename(os.path.join(staging, name), os.path.join(inbox, name))
    zone_mart.run(spark, zone_mart.trip_stream(spark, inbox, "*.parquet", 1), table, ckpt, *args)
    got = zone_mart.read_mart(spark, table)
    want = marts.mart_daily_zone(taxi.valid_trips(spark, sf001), taxi.MONTH_START, taxi.MONTH_LAST)
    assert partial > 0
    assert spark_rows(got) == spark_rows(want)


def test_summary_stream_equals_batch_mart(spark, sf001):
    from leaklens.plans import shop, shop_sql
    assert_same(shop.shop_summary_stream(spark, sf001), sf001, shop_sql.SUMMARY_MART_ROWS)


def test_summary_stream_with_late_items_and_reviews(spark, sf001):
    from leaklens.plans import shop, shop_sql
    from leaklens.streaming import summary_mart
    work = tempfile.mkdtemp(prefix="summary-stream-")
    inbox, later = os.path.join(work, "inbox"), os.path.join(work, "later")
    os.makedirs(inbox)
    os.makedirs(later)
    # Items and reviews come first, orders in two parts, the second part only after a restart.
    _write_chunks(os.path.join(sf001, "shop_orders.parquet"), later, ["o1.parquet", "o2.parquet"], 2)
    _write_chunks(os.path.join(sf001, "shop_order_items.parquet"), inbox, ["i1.parquet"], 1)
    _write_chunks(os.path.join(sf001, "shop_reviews.parquet"), inbox, ["r1.parquet"], 1)
    os.rename(os.path.join(later, "o1.parquet"), os.path.join(inbox, "o1.parquet"))
    streams = lambda: summary_mart.envelope({
        "orders": _file_stream(spark, inbox, "o*.parquet", "shop_orders"),
        "items": _file_stream(spark, inbox, "i*.parquet", "shop_order_items"),
        "reviews": _file_stream(spark, inbox, "r*.parquet", "shop_reviews")})
    base = os.path.join(work, "run")
    summary_mart.run(spark, streams(), base, shop.MART_START, shop.MART_END)
    os.rename(os.path.join(later, "o2.parquet"), os.path.join(inbox, "o2.parquet"))
    summary_mart.run(spark, streams(), base, shop.MART_START, shop.MART_END)
    assert_same(summary_mart.read_mart(spark, base), sf001, shop_sql.SUMMARY_MART_ROWS)


def _file_stream(spark, folder, pattern, table):
    from leaklens.sources import loaders, schemas
    reader = spark.readStream.schema(spark.read.parquet(os.path.join(folder, pattern)).schema) \
        .option("pathGlobFilter", pattern).option("maxFilesPerTrigger", 1)
    return loaders.conform(reader.parquet(folder), schemas.schema(table))
