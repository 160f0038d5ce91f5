"""Table layouts of the retail sales extracts.

The sales and store extracts are headerless, pipe-delimited text with a fixed
column order. These schemas give every position its name and Spark type, so the
text readers and the Parquet copies agree on one layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_TOTAL = T.DecimalType(22, 2)

# Sales extract, in file order: (column, type).
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("ss_sold_date_sk", T.IntegerType()),
    ("ss_sold_time_sk", T.IntegerType()),
    ("ss_item_sk", T.IntegerType()),
    ("ss_customer_sk", T.IntegerType()),
    ("ss_cdemo_sk", T.IntegerType()),
    ("ss_hdemo_sk", T.IntegerType()),
    ("ss_addr_sk", T.IntegerType()),
    ("ss_store_sk", T.IntegerType()),
    ("ss_promo_sk", T.IntegerType()),
    ("ss_ticket_number", T.LongType()),
    ("ss_quantity", T.IntegerType()),
    ("ss_wholesale_cost", MONEY),
    ("ss_list_price", MONEY),
    ("ss_sales_price", MONEY),
    ("ss_ext_discount_amt", MONEY),
    ("ss_ext_sales_price", MONEY),
    ("ss_ext_wholesale_cost", MONEY),
    ("ss_ext_list_price", MONEY),
    ("ss_ext_tax", MONEY),
    ("ss_coupon_amt", MONEY),
    ("ss_net_paid", MONEY),
    ("ss_net_paid_inc_tax", MONEY),
    ("ss_net_profit", MONEY),
]

# Store extract, in file order.
STORE_FIELDS: list[tuple[str, T.DataType]] = [
    ("s_store_sk", T.IntegerType()),
    ("s_store_id", T.StringType()),
    ("s_rec_start_date", T.DateType()),
    ("s_rec_end_date", T.DateType()),
    ("s_closed_date_sk", T.IntegerType()),
    ("s_store_name", T.StringType()),
    ("s_number_employees", T.IntegerType()),
    ("s_floor_space", T.IntegerType()),
    ("s_hours", T.StringType()),
    ("s_manager", T.StringType()),
    ("s_market_id", T.IntegerType()),
    ("s_geography_class", T.StringType()),
    ("s_market_desc", T.StringType()),
    ("s_market_manager", T.StringType()),
    ("s_division_id", T.IntegerType()),
    ("s_division_name", T.StringType()),
    ("s_company_id", T.IntegerType()),
    ("s_company_name", T.StringType()),
    ("s_street_number", T.StringType()),
    ("s_street_name", T.StringType()),
    ("s_street_type", T.StringType()),
    ("s_suite_number", T.StringType()),
    ("s_city", T.StringType()),
    ("s_county", T.StringType()),
    ("s_state", T.StringType()),
    ("s_zip", T.StringType()),
    ("s_country", T.StringType()),
    ("s_gmt_offset", T.DecimalType(5, 2)),
    ("s_tax_percentage", T.DecimalType(5, 2)),
]

SALES_COLUMNS = [name for name, _ in SALES_FIELDS]
STORE_COLUMNS = [name for name, _ in STORE_FIELDS]

SALES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALES_FIELDS])
STORE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STORE_FIELDS])

# Raw extract lines as they land: one row per line of a file.
SALES_TEXT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_number", T.LongType(), False),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
    T.StructField("value", T.StringType(), False),
])
STORE_TEXT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_number", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])
