"""Quality checks and the constraint audit over small tables with known faults.  All rows are made up for the tests."""

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leaklens.operators import quality
from leaklens.plans import shop


def table(spark, query, names):
    return spark.sql(f"select * from values {query} t({names})")


@pytest.fixture(scope="module")
def staged(spark):
    day = "date '2024-01-{:02}'"
    return {
        "trips": table(spark, f"(5.0, {day.format(2)}, 10), (-1.0, {day.format(3)}, 241), (2.0, date '2024-02-01', 0), (2.0, {day.format(4)}, null)", "fare_amount, pickup_date, trip_duration_min"),
        "orders": table(spark, "('a'), ('b')", "order_id"),
        "order_items": table(spark, "('a'), ('c'), ('c')", "order_id"),
        "reviews": table(spark, "('a'), ('a'), ('b')", "order_id"),
        "payments": table(spark, "(0.0), (3.0), (null)", "payment_total"),
        "customers": table(spark, "('SP'), ('XX'), ('QQ'), ('XX')", "customer_state"),
        "products": table(spark, "('toys'), (null)", "category_en"),
    }


def test_checks_count_the_known_faults(spark, staged):
    found = {r.check_name: r for r in quality.staging_checks(spark, staged, {"trips": lambda: 6, "orders": lambda: 2}).collect()}
    want = {
        "cleaning_retention_pct": (False, "66.67", "6 raw -> 4 staging"), "no_negative_fares": (False, 1, None),
        "date_window_2024_01": (False, 1, None), "trip_duration_in_range": (False, 2, None),
        "orders_retention_pct": (True, 100, "2 raw -> 2 staging"), "orphan_items_count": (False, 2, None),
        "duplicate_reviews_per_order": (False, 1, None), "no_zero_payments": (False, 1, None),
        "invalid_state_codes": (False, 3, "Invalid: QQ,XX"), "missing_english_category": (True, 1, None),
    }
    assert {name: (r.passed, r.metric_value, r.notes) for name, r in found.items()} == {name: (ok, Decimal(n), notes) for name, (ok, n, notes) in want.items()}


def test_empty_tables_fail_only_retention(spark, staged):
    empty = {name: frame.limit(0) for name, frame in staged.items()}
    found = quality.staging_checks(spark, empty, {"trips": lambda: 0, "orders": lambda: 0})
    assert {r.check_name for r in found.where("not passed").collect()} == {"cleaning_retention_pct", "orders_retention_pct"}
    assert found.where("notes = 'Invalid: none'").count() == 1


def test_stored_checks_agree_with_the_tables(spark, sf001, tmp_path):
    found = {r.check_name: r for r in shop.staging_quality_run(spark, sf001, str(tmp_path / "results")).collect()}
    raw = spark.read.parquet(os.path.join(sf001, "taxi_trips.parquet")).count()
    assert len(found) == 10 and found["cleaning_retention_pct"].notes.startswith(f"{raw} raw -> ")
    frames = shop.staged(spark, sf001)
    assert found["missing_english_category"].metric_value == frames["products"].where("category_en is null").count()
    assert found["orphan_items_count"].metric_value == 0 and found["duplicate_reviews_per_order"].passed


def test_report_stays_the_same_when_read_later(spark, sf001, tmp_path, monkeypatch):
    report = shop.dq_report(spark, sf001, location=str(tmp_path / "results"))
    text = report._jdf.queryExecution().analyzed().toString()
    assert "localtimestamp" not in text and "current_timestamp" not in text
    rows = report.orderBy("report_position").collect()
    rank = {"error": 0, "warn": 1, "info": 2}
    assert [r.report_position for r in rows] == list(range(1, 11))
    assert rows == sorted(rows, key=lambda r: (r.result == "PASS", rank[r.severity], r.asset_name, r.check_name))
    before = shop.dq_report(spark, sf001, datetime.datetime(2000, 1, 1), str(tmp_path / "results"))
    assert before.count() == 0


def test_audit_counts_repeated_keys_and_missing_values(spark, sf001):
    frames = shop.all_staged(spark, sf001)
    assert shop.constraint_violations(spark, sf001).where("duplicate_keys > 0").count() == 0
    first = frames["sellers"].limit(1)
    broken = frames | {"sellers": frames["sellers"].union(first).union(first.withColumn("seller_state", F.lit(None).cast("string")))}
    row = quality.constraint_audit(broken).where("tbl = 'sellers'").first()
    required = "seller_state" in quality.STAGING_REQUIRED["sellers"]
    assert (row.duplicate_keys, row.null_required) == (2, int(required))
