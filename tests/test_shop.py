"""Marketplace jobs against their reference SQL, over the sf0.01 tables and the odd tables."""

import os

import pytest

from leaklens.operators import sellers
from leaklens.plans import shop, shop_sql
from tests.oracle import assert_same

CASES = [
    ("clean_orders", shop.clean_orders, shop_sql.CLEAN_ORDERS),
    ("clean_order_items", shop.clean_order_items, shop_sql.CLEAN_ORDER_ITEMS),
    ("consolidate_payments", shop.consolidate_payments, shop_sql.CONSOLIDATE_PAYMENTS),
    ("latest_reviews", shop.latest_reviews, shop_sql.LATEST_REVIEWS),
    ("clean_customers", shop.clean_customers, shop_sql.CLEAN_CUSTOMERS),
    ("clean_sellers", shop.clean_sellers, shop_sql.CLEAN_SELLERS),
    ("clean_products", shop.clean_products, shop_sql.CLEAN_PRODUCTS),
    ("shop_raw_load", shop.shop_raw_load, shop_sql.RAW_LOAD_COUNTS),
    ("shop_staging_build", shop.shop_staging_build, shop_sql.STAGING_BUILD),
    ("seller_leak_report", shop.seller_leak_report, shop_sql.SELLER_LEAK_REPORT),
    ("seller_repeat_loss", shop.seller_repeat_loss, shop_sql.SELLER_REPEAT_LOSS),
    ("state_summary", shop.state_summary, shop_sql.STATE_SUMMARY),
    ("cohort_retention_report", shop.cohort_retention_report, shop_sql.COHORT_RETENTION_REPORT),
    ("cohort_matrix", shop.cohort_matrix, shop_sql.COHORT_MATRIX),
    ("category_leak_funnel", shop.category_leak_funnel, shop_sql.CATEGORY_LEAK_FUNNEL),
    ("first_delivery_retention", shop.first_delivery_retention, shop_sql.FIRST_DELIVERY_RETENTION),
    ("delay_review_curve", shop.delay_review_curve, shop_sql.DELAY_REVIEW_CURVE),
    ("order_daily_kpi", shop.order_daily_kpi, shop_sql.ORDER_DAILY_KPI),
    ("shop_summary_mart_refresh", shop.shop_summary_mart_refresh, shop_sql.SUMMARY_MART_ROWS),
    ("shop_seller_mart_refresh", shop.shop_seller_mart_refresh, shop_sql.SELLER_MART_ROWS),
    ("shop_mart_backfill_resume", shop.shop_mart_backfill_resume, shop_sql.MART_BACKFILL_STATUS),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), root, sql)


def test_quartiles_of_few_and_many_sellers(spark):
    """Quartiles of the first sellers are those that ranking all of them gives."""
    for total in (1, 3, 6, 9):
        orders = spark.range(total).selectExpr(
            "id order_id", "id customer_id", "'delivered' order_status", "true is_late")
        items = spark.range(total).selectExpr("id order_id", "lpad(id, 2, '0') seller_id", "cast(10 as decimal(11,2)) item_total")
        customers = spark.range(total).selectExpr("id customer_id", "id customer_unique_id")
        reviews = spark.range(total).selectExpr("id order_id", "1 review_score", "true is_negative")
        states = spark.range(0).selectExpr("'' seller_id", "'' seller_state")
        found = sellers.seller_repeat_loss(orders, items, states, reviews, customers, min_orders=1)
        want = [part + 1 for part in range(4) for _ in range(total // 4 + (part < total % 4))]
        assert [r.leak_quartile for r in found.orderBy("seller_id").collect()] == want


def test_repeat_buyers_are_marked_however_frequent(spark):
    # Made-up purchases: one person has most of them, some have no person.
    people = [("everywhere", 5000)] + [(f"p{i}", i % 3 + 1) for i in range(900)]
    table = spark.createDataFrame(people, "customer_unique_id string, lifetime_orders int").selectExpr("*", "lifetime_orders > 1 is_repeat")
    bought = [(f"o{i}", "everywhere" if i % 2 else None if i % 5 == 0 else f"p{i % 1000}") for i in range(3000)]
    found = sellers.mark_repeat_buyers(spark.createDataFrame(bought, "order_id string, customer_unique_id string"), table).collect()
    known = dict(people)
    assert sorted((r.order_id, r.is_repeat) for r in found) == sorted((o, known.get(p, 0) > 1) for o, p in bought)
