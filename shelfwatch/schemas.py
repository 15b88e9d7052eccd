"""Declared schemas of the catalog tables.

Every table is read with a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Variant identity: a product id and the exact variant title (case and
# trailing spaces count, so titles are never trimmed).
KEY = ("Product_ID", "Variant_Title")
STAMP = "Snapshot_Timestamp"
ORDER = "row_seq"

MONEY = T.DecimalType(18, 4)
REPORT_PRICE = T.DecimalType(18, 2)
REPORT_MONEY = T.DecimalType(38, 2)

# Column layout of one snapshot file, in file order.
SNAPSHOT_FIELDS = [
    T.StructField("Product_Page", T.StringType()),
    T.StructField("Product_Handle", T.StringType()),
    T.StructField("Product_Title_HE", T.StringType()),
    T.StructField("Product_ID", T.LongType()),
    T.StructField("Product_Available", T.BooleanType()),
    T.StructField("Price_Max", MONEY),
    T.StructField("Price_Min", MONEY),
    T.StructField("Published_At", T.TimestampType()),
    T.StructField("Tags", T.StringType()),
    T.StructField("Variant_Title", T.StringType()),
    T.StructField("Variant_Available", T.BooleanType()),
    T.StructField("Variant_Qty", T.LongType()),
    T.StructField("Variant_Price", MONEY),
    T.StructField("Variant_Currency", T.StringType()),
    T.StructField("Published_Date", T.DateType()),
    T.StructField("Published_Time", T.StringType()),
    T.StructField("Tags_List", T.ArrayType(T.StringType())),
]
SNAPSHOT_SCHEMA = T.StructType(SNAPSHOT_FIELDS)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_FIELDS]

HISTORY_SCHEMA = T.StructType(
    SNAPSHOT_FIELDS
    + [
        T.StructField(STAMP, T.TimestampNTZType()),
        T.StructField(ORDER, T.LongType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Rows of a kept history also name the file they came from (null for other rows).
SOURCE = "source_file"
STORED_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField(SOURCE, T.StringType())])

# History rows built from landed files carry their origin instead of row_seq.
FILE_HISTORY_SCHEMA = T.StructType(
    SNAPSHOT_FIELDS
    + [
        T.StructField(STAMP, T.TimestampNTZType()),
        T.StructField(SOURCE, T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)
FILE_HISTORY_COLUMNS = [f.name for f in FILE_HISTORY_SCHEMA.fields]

SNAPSHOT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("file_text", T.StringType()),
    ]
)

CRAWL_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetch_error", T.StringType()),
    ]
)

CRAWL_SEEDS_SCHEMA = T.StructType(
    [
        T.StructField("seed_id", T.LongType()),
        T.StructField("seed_url", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "stock_history": HISTORY_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "crawl_pages": CRAWL_PAGES_SCHEMA,
    "crawl_seeds": CRAWL_SEEDS_SCHEMA,
}

INVENTORY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("Product_Variant_ID", T.StringType()),
        T.StructField("Product_ID", T.LongType()),
        T.StructField("Variant_Title", T.StringType()),
        T.StructField("Total_Sales", T.LongType()),
        T.StructField("Total_Added", T.LongType()),
        T.StructField("Variant_Price", REPORT_PRICE),
        T.StructField("Product_Handle", T.StringType()),
        T.StructField("Product_Title_HE", T.StringType()),
        T.StructField("Variant_Qty", T.LongType()),
        T.StructField("Revenue", REPORT_MONEY),
        T.StructField("Inventory_Value", REPORT_MONEY),
        T.StructField("Refund_Liability", REPORT_MONEY),
    ]
)
INVENTORY_REPORT_COLUMNS = [f.name for f in INVENTORY_REPORT_SCHEMA.fields]
