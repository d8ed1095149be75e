"""CSV files become typed raw tables, whatever their quoting, line breaks and column order."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from leaklens.plans import shop
from leaklens.sources import csv_files, schemas

# Invented reviews with the quirks of real exports.
REVIEWS = (
    "Order_ID,review_id,review_score,review_comment_message,REVIEW_CREATION_DATE\r\n"
    'o1,r1,5,"good, ""very"" good\r\nindeed \\",2018-01-02 00:00:00\r\n'
    'o2,"r2","NA",N/A,""\r\n'
    "o3,r3,4, NA ,2018-01-03 00:00:00\r\n"
)
PLACES = "geolocation_lat,geolocation_lng,geolocation_zip_code_prefix\n-23.5450000055,NaN,01037\n"


@pytest.fixture
def files(spark):
    return spark.createDataFrame(
        [("shop_reviews.csv", REVIEWS), ("shop_geolocation.csv", PLACES), ("shop_geolocation.csv", PLACES),
         ("shop_sellers.csv", "seller_id,seller_city\n"), ("notes.csv", "a\n1\n"), ("shop_orders.txt", "order_id\n1\n")],
        "file_name string, content string")


def counted(df):
    return {r.tbl: (r.rows_n, r.null_cells) for r in df.collect()}


def test_fields_and_counts(spark, files, tmp_path):
    counts = counted(csv_files.land(spark, files, str(tmp_path)))
    assert counts == {"shop_reviews": (3, 3 * 2 + 3), "shop_geolocation": (2, 2 * 3), "shop_sellers": (0, 0)}
    first, second, third = spark.read.parquet(str(tmp_path / "shop_reviews.parquet")).orderBy("order_id").collect()
    assert first.review_comment_message == 'good, "very" good\r\nindeed \\'
    assert (first.review_score, first.review_creation_date) == (5, dt.datetime(2018, 1, 2))
    assert (second.review_score, second.review_comment_message, second.review_creation_date) == (None, None, None)
    assert third.review_comment_message == " NA "
    place = spark.read.parquet(str(tmp_path / "shop_geolocation.parquet")).first()
    assert (place.geolocation_lat, place.geolocation_zip_code_prefix) == (Decimal("-23.54500001"), "01037")


def test_reload_keeps_and_append_doubles(spark, files, tmp_path):
    once = counted(csv_files.land(spark, files, str(tmp_path)))
    assert counted(csv_files.land(spark, files, str(tmp_path))) == once
    twice = counted(csv_files.land(spark, files, str(tmp_path), mode="append"))
    assert twice == {name: (2 * rows, 2 * nulls) for name, (rows, nulls) in once.items()}


def test_no_files(spark, files, tmp_path):
    assert csv_files.land(spark, files.where("false"), str(tmp_path)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_values_of_delivered_files_fit_their_types(spark, data_root, folder, tmp_path):
    root = os.path.join(data_root, folder)
    found = counted(shop.shop_csv_load(spark, root, str(tmp_path)))
    missing = {name: [0, 0] for name in found}
    for row in spark.read.parquet(f"{root}/csv_exports.parquet").collect():
        name = row.file_name[:-4]
        for record in csv_files.records(schemas.schema(name).names, row.content):
            missing[name][0] += 1
            missing[name][1] += record.count(None)
    assert found == {name: tuple(counts) for name, counts in missing.items()}
