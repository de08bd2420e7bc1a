"""Fixed schemas of the staging layout and the star schema.

Staging is 27 positional text columns; nothing is inferred. The warehouse
types follow the star definitions: money as decimal(10,2), quantity as
decimal(18,4), discount as decimal(5,4), date keys as yyyyMMdd integers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 27 staging columns in their positional (file) order.
STAGING_COLUMNS = [
    "category", "city", "country", "customer_id", "customer_name", "discount",
    "market", "number_of_records", "order_date", "order_id", "order_priority",
    "product_id", "product_name", "profit", "quantity", "region", "row_id",
    "sales", "segment", "ship_date", "ship_mode", "shipping_cost", "state",
    "sub_category", "year", "market2", "weeknum",
]

STAGING_SCHEMA = StructType([StructField(c, StringType(), True) for c in STAGING_COLUMNS])

# Fields a fact needs; a row missing any of them never becomes a fact.
REQUIRED_COLUMNS = ["customer_id", "product_id", "city", "order_date", "ship_date"]

# Measure columns and the decimal (precision, scale) each is stored with.
MEASURE_TYPES = {
    "sales": (10, 2),
    "profit": (10, 2),
    "shipping_cost": (10, 2),
    "quantity": (18, 4),
    "discount": (5, 4),
}

# Byte-length limits of the warehouse text columns.
TEXT_LIMITS = {
    "customer_id": 50,
    "customer_name": 100,
    "segment": 50,
    "product_id": 50,
    "product_name": 255,
    "category": 50,
    "sub_category": 50,
    "city": 100,
    "state": 100,
    "country": 100,
    "region": 50,
    "market": 50,
    "order_id": 50,
}

DIM_CUSTOMER_SCHEMA = StructType([
    StructField("customer_key", LongType(), False),
    StructField("customer_id", StringType(), False),
    StructField("customer_name", StringType(), True),
    StructField("segment", StringType(), True),
])

DIM_PRODUCT_SCHEMA = StructType([
    StructField("product_key", LongType(), False),
    StructField("product_id", StringType(), False),
    StructField("product_name", StringType(), True),
    StructField("category", StringType(), True),
    StructField("sub_category", StringType(), True),
])

DIM_LOCATION_SCHEMA = StructType([
    StructField("location_key", LongType(), False),
    StructField("city", StringType(), True),
    StructField("state", StringType(), True),
    StructField("country", StringType(), True),
    StructField("region", StringType(), True),
    StructField("market", StringType(), True),
])

DIM_TIME_SCHEMA = StructType([
    StructField("date_key", IntegerType(), False),
    StructField("full_date", DateType(), False),
    StructField("year", IntegerType(), True),
    StructField("quarter", IntegerType(), True),
    StructField("month", IntegerType(), True),
    StructField("month_name", StringType(), True),
    StructField("week_of_year", IntegerType(), True),
    StructField("day_of_month", IntegerType(), True),
    StructField("day_of_week", IntegerType(), True),
    StructField("day_name", StringType(), True),
    StructField("is_weekend", StringType(), True),
])

FACT_SALES_SCHEMA = StructType([
    StructField("sales_key", LongType(), False),
    StructField("customer_key", LongType(), False),
    StructField("product_key", LongType(), False),
    StructField("location_key", LongType(), False),
    StructField("order_date_key", IntegerType(), False),
    StructField("ship_date_key", IntegerType(), False),
    StructField("sales", DecimalType(10, 2), True),
    StructField("quantity", DecimalType(18, 4), True),
    StructField("discount", DecimalType(5, 4), True),
    StructField("profit", DecimalType(10, 2), True),
    StructField("shipping_cost", DecimalType(10, 2), True),
    StructField("order_id", StringType(), True),
])

LOAD_DATE = StructField("load_date", TimestampType(), False)
