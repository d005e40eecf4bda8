"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LINE_COLUMNS = tuple(f.name for f in INVOICE_LINES.fields)

INVOICE_EXPORTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

# Typed rows accepted from export files.
EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Header of the delimited export files, in column order.
EXPORT_CSV_HEADER = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

# Labelled point-in-time snapshot rows.
SNAPSHOTS = T.StructType(
    [
        T.StructField("target_month", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_distinct_items", T.LongType()),
        T.StructField("total_distinct_month", T.LongType()),
        T.StructField("total_buying_days", T.LongType()),
        T.StructField("delay_between_2_buying_act", T.DoubleType()),
        T.StructField("delay_in_month_between_2_buying_act", T.DoubleType()),
        T.StructField("total_spend_c", T.DoubleType()),
        T.StructField("total_quantity_c", T.LongType()),
        T.StructField("total_distinct_items_c", T.LongType()),
        T.StructField("total_distinct_month_c", T.LongType()),
        T.StructField("total_invoice_c", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)
