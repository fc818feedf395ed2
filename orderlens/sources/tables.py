"""Declared schemas of the shop tables and a reader that enforces them.

Reading with an explicit schema keeps scans cheap (no schema inference over 100 TB of
files) and makes a drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "categories": "category_id bigint, name string, description string, is_active boolean",
    "coupons": (
        "code string, percentage decimal(5,4), valid_from timestamp, valid_to timestamp, "
        "minimum_amount decimal(18,2), minimum_currency string"
    ),
    "shoppers": (
        "customer_id bigint, uid string, first_name string, last_name string, email string, "
        "phone string, is_active boolean, is_vip boolean, tier string, birth_date date, "
        "created_at timestamp, updated_at timestamp"
    ),
    "addresses": (
        "address_id bigint, customer_id bigint, street string, city string, state string, "
        "zip_code string, country string, is_default boolean"
    ),
    "products": (
        "product_id bigint, uid string, name string, description string, sku string, "
        "price decimal(18,2), stock int, is_active boolean, image_url string, "
        "category_id bigint, created_at timestamp"
    ),
    "shop_orders": (
        "order_id bigint, uid string, order_number string, customer_id bigint, "
        "order_date timestamp, status string, payment_status string, payment_method string, "
        "subtotal decimal(18,2), tax decimal(18,2), discount decimal(18,2), "
        "total decimal(18,2), currency string, coupon_code string, notes string, "
        "shipped_date timestamp, delivered_date timestamp, shipping_address_id bigint, "
        "created_at timestamp, updated_at timestamp"
    ),
    "order_lines": (
        "line_id bigint, order_id bigint, product_id bigint, product_name string, "
        "quantity int, unit_price decimal(18,2), added_at timestamp"
    ),
    "event_messages": (
        "topic string, partition int, offset bigint, key string, value string, "
        "headers string, timestamp timestamp"
    ),
    "order_commands": (
        "order_id string, seq int, ts timestamp, command string, customer_id string, "
        "product_id string, product_name string, quantity int, unit_price decimal(18,2), "
        "currency string, amount decimal(18,2), reason string"
    ),
    "account_log": (
        "log_id bigint, user_id bigint, ts timestamp, action string, username string, "
        "email string, first_name string, last_name string, password_hash string, "
        "login_name string, credentials_ok boolean, token string, "
        "token_expires_at timestamp, role_name string"
    ),
    "request_log": (
        "request_id bigint, ts timestamp, received_at timestamp, client_ip string, "
        "service string, method string, route string, status_code int, duration_s double, "
        "user_agent string"
    ),
    "metric_samples": "metric string, labels string, ts timestamp, value double",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one shop table from ``base_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).shop_orders`` reads that table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._base = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self._spark, self._base, name)
