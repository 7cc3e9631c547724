"""Readers for the marketplace tables with declared schemas.

Reading with a declared schema (instead of inferring one) keeps every job's
input types fixed and fails fast when a file does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schema of each raw table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "markets": "market_id INT, code STRING, name STRING, currency STRING, tz_name STRING, "
               "launched_on DATE",
    "fx_rates": "currency STRING, rate_date DATE, usd_per_unit DOUBLE",
    "merchants": "merchant_id BIGINT, market_id INT, legal_name STRING, main_category STRING, "
                 "onboarded_at TIMESTAMP, commission_bps INT, status STRING",
    "products": "product_id BIGINT, merchant_id BIGINT, title STRING, category_path STRING, "
                "price_cents BIGINT, attrs STRING, created_at TIMESTAMP, active BOOLEAN",
    "product_vectors": "product_id BIGINT, model STRING, embedding ARRAY<FLOAT>",
    "shoppers": "shopper_id BIGINT, email STRING, full_name STRING, market_id INT, "
                "signup_at TIMESTAMP, birth_year INT, marketing_opt_in BOOLEAN",
    "shopper_updates": "change_id BIGINT, shopper_id BIGINT, op STRING, changed_at TIMESTAMP, "
                       "email STRING, full_name STRING, market_id INT, marketing_opt_in BOOLEAN",
    "purchases": "purchase_id BIGINT, shopper_id BIGINT, market_id INT, placed_at TIMESTAMP, "
                 "updated_at TIMESTAMP, status STRING, channel STRING, coupon_code STRING, "
                 "currency STRING, shipping_cents BIGINT, "
                 "lines ARRAY<STRUCT<product_id: BIGINT, quantity: INT, unit_price_cents: BIGINT>>",
    "payments": "payment_id BIGINT, purchase_id BIGINT, attempt INT, attempted_at TIMESTAMP, "
                "amount_cents BIGINT, currency STRING, method STRING, outcome STRING, "
                "processor_ref STRING, card_country STRING, chargeback BOOLEAN",
    "site_events": "event_id BIGINT, event_time TIMESTAMP, received_at TIMESTAMP, "
                   "device_id STRING, shopper_id BIGINT, event_type STRING, product_id BIGINT, "
                   "purchase_id BIGINT, market_id INT, url STRING, referrer STRING, "
                   "props STRING, user_agent STRING",
    "reviews": "review_id BIGINT, product_id BIGINT, shopper_id BIGINT, submitted_at TIMESTAMP, "
               "stars TINYINT, title STRING, body STRING, lang STRING, helpful_votes INT",
}

RAW_TABLES = tuple(SCHEMAS)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables under one root: ``Tables(spark, root).purchases``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
