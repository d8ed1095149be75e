"""Declared schemas of the landing (raw) tables.

Raw tables are nullable landing tables; the staging and mart layouts are produced by the operators
themselves.  Schemas are written as DDL strings so they read like the table definitions they mirror.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_DDL = {
    "taxi_trips": (
        "vendorid TINYINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
        "passenger_count DECIMAL(4,1), trip_distance DECIMAL(10,3), ratecodeid DECIMAL(4,1), "
        "store_and_fwd_flag STRING, pulocationid SMALLINT, dolocationid SMALLINT, payment_type TINYINT, "
        "fare_amount DECIMAL(10,2), extra DECIMAL(10,2), mta_tax DECIMAL(10,2), tip_amount DECIMAL(10,2), "
        "tolls_amount DECIMAL(10,2), improvement_surcharge DECIMAL(10,2), total_amount DECIMAL(10,2), "
        "congestion_surcharge DECIMAL(10,2), airport_fee DECIMAL(10,2)"
    ),
    "taxi_zones": "locationid SMALLINT, borough STRING, zone STRING, service_zone STRING",
    "shop_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, order_purchase_timestamp TIMESTAMP_NTZ, "
        "order_approved_at TIMESTAMP_NTZ, order_delivered_carrier_date TIMESTAMP_NTZ, "
        "order_delivered_customer_date TIMESTAMP_NTZ, order_estimated_delivery_date TIMESTAMP_NTZ"
    ),
    "shop_order_items": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP_NTZ, price DECIMAL(10,2), freight_value DECIMAL(10,2)"
    ),
    "shop_payments": (
        "order_id STRING, payment_sequential INT, payment_type STRING, payment_installments INT, "
        "payment_value DECIMAL(10,2)"
    ),
    "shop_reviews": (
        "review_id STRING, order_id STRING, review_score TINYINT, review_comment_title STRING, "
        "review_comment_message STRING, review_creation_date TIMESTAMP_NTZ, review_answer_timestamp TIMESTAMP_NTZ"
    ),
    "shop_customers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix STRING, "
        "customer_city STRING, customer_state STRING"
    ),
    "shop_sellers": "seller_id STRING, seller_zip_code_prefix STRING, seller_city STRING, seller_state STRING",
    "shop_products": (
        "product_id STRING, product_category_name STRING, product_name_lenght INT, "
        "product_description_lenght INT, product_photos_qty INT, product_weight_g INT, "
        "product_length_cm INT, product_height_cm INT, product_width_cm INT"
    ),
    "shop_geolocation": (
        "geolocation_zip_code_prefix STRING, geolocation_lat DECIMAL(11,8), geolocation_lng DECIMAL(11,8), "
        "geolocation_city STRING, geolocation_state STRING"
    ),
    "category_names": "product_category_name STRING, product_category_name_english STRING",
    "wallet_accounts": (
        "address STRING, avg_val_sent DOUBLE, avg_val_received DOUBLE, total_ether_sent DOUBLE, "
        "total_ether_received DOUBLE, total_ether_balance DOUBLE, sent_tnx DOUBLE, received_tnx DOUBLE, "
        "total_transactions_including_tnx_to_create_contract DOUBLE, unique_sent_to_addresses DOUBLE, "
        "unique_received_from_addresses DOUBLE, time_diff_between_first_and_last_mins DOUBLE, "
        "number_of_created_contracts DOUBLE, erc20_total_tnxs DOUBLE, erc20_uniq_rec_tokens DOUBLE"
    ),
    "films": "film_id BIGINT, title STRING, year DOUBLE, duration_min DOUBLE, rating DOUBLE, votes BIGINT, genre STRING",
}

# The marketplace tables landed by the raw load, in load order.
SHOP_TABLES = [
    "shop_orders", "shop_order_items", "shop_payments", "shop_reviews",
    "shop_customers", "shop_sellers", "shop_products", "category_names",
]


def schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[name])
