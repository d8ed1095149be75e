"""Taxi jobs against their reference SQL, over the sf0.01 tables and the odd tables."""

import os

import pytest

from leaklens.plans import taxi


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_surplus_sums_to_zero(spark, sf001):
    zone_mart, pair_mart = taxi.month_marts(spark, sf001)
    from leaklens.operators import flows
    balance = flows.zone_balance(zone_mart, pair_mart, taxi.raw_zones(spark, sf001))
    assert balance.selectExpr("sum(dropoffs - pickups)").first()[0] == 0
