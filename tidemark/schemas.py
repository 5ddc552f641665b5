"""Declared schemas of the backfill tables.

Timestamps are wall-clock values without a time zone (``TIMESTAMP_NTZ``) so that the
calendar date of a purchase never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CONVERSION = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("conversion_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("source_file_name", T.StringType()),
        T.StructField("demand_date_utc", T.TimestampNTZType()),
        T.StructField("shipped_date_utc", T.TimestampNTZType()),
        T.StructField("demand_date", T.TimestampNTZType()),
        T.StructField("shipped_date", T.TimestampNTZType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("unique_key", T.StringType()),
    ]
)

# The modelled table: raw rows after de-duplication, without the load bookkeeping.
CONVERSION = T.StructType(
    [f for f in RAW_CONVERSION.fields if f.name not in ("ingest_seq", "unique_key")]
)

CUSTOMER_MATCH = T.StructType(
    [
        T.StructField("unique_customer_key", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("og_customer_id", T.StringType()),
        T.StructField("effective_start_date", T.DateType()),
        T.StructField("effective_end_date", T.DateType()),
    ]
)

CUSTOMER_IDENTIFIER = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("id_type", T.StringType()),
        T.StructField("id_value", T.StringType()),
        T.StructField("first_seen", T.DateType()),
    ]
)

PARTITION_LEDGER = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("partition_date", T.DateType()),
    ]
)

LANDING_FILE = T.StructType(
    [
        T.StructField("source_file_name", T.StringType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

LANDING_LINE = T.StructType(
    [
        T.StructField("source_file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed rows parsed from landing files, before they receive an ingest_seq.
LANDED_ROW = T.StructType(
    [
        T.StructField("source_file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("conversion_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("demand_date_utc", T.TimestampNTZType()),
        T.StructField("shipped_date_utc", T.TimestampNTZType()),
        T.StructField("demand_date", T.TimestampNTZType()),
        T.StructField("shipped_date", T.TimestampNTZType()),
        T.StructField("unique_key", T.StringType()),
        T.StructField("partition_date", T.DateType()),
    ]
)

# Lines set aside by ingestion.
REJECTED_LINE = T.StructType(
    [
        T.StructField("source_file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# Log of the rows that repair runs appended to the match table.
REPAIR_APPEND = T.StructType(
    [
        T.StructField("append_no", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("appended_at", T.TimestampNTZType()),
        T.StructField("unique_customer_key", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("effective_date", T.DateType()),
    ]
)
# Deliveries of extract files, and which of them the raw table holds in place of the first.
FILE_DELIVERY = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("source_file_name", T.StringType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("content_hash", T.StringType()),
    ]
)
DELIVERY_LINE = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
FILE_CONTENT = T.StructType(
    [
        T.StructField("source_file_name", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("content_hash", T.StringType()),
    ]
)

TABLES = {
    "raw_conversion": RAW_CONVERSION,
    "conversion": CONVERSION,
    "customer_match": CUSTOMER_MATCH,
    "customer_identifier": CUSTOMER_IDENTIFIER,
    "partition_ledger": PARTITION_LEDGER,
    "landing_file": LANDING_FILE,
    "landing_line": LANDING_LINE,
    "file_delivery": FILE_DELIVERY,
    "delivery_line": DELIVERY_LINE,
    "repair_append": REPAIR_APPEND,
}

# Field order of a landing file's data line, after the header.
LANDING_FIELDS = (
    "conversion_id",
    "customer_id",
    "demand_date_utc",
    "shipped_date_utc",
    "demand_date",
    "shipped_date",
    "unique_key",
)

PURCHASE_TIMESTAMPS = ("demand_date_utc", "shipped_date_utc", "demand_date", "shipped_date")
