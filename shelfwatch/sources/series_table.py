"""The collapsed stock series as a table bucketed by variant.

The reports all work variant by variant.  Rows stored in buckets of their variant
are already where those reports need them, so a refresh reads the table without
shuffling the history again.  Each batch of snapshots is collapsed to one row per
variant and snapshot before it is added, which also keeps a variant that is listed
many times from filling one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import series
from shelfwatch.schemas import KEY, STAMP

SERIES_COLUMNS = (
    "Product_ID BIGINT, Variant_Title STRING, Snapshot_Timestamp TIMESTAMP_NTZ, Variant_Qty BIGINT, "
    "Variant_Price DECIMAL(18,4), Product_Handle STRING, Product_Title_HE STRING, "
    "Product_Available BOOLEAN, Variant_Available BOOLEAN, n_rows BIGINT"
)


def open_series_table(spark: SparkSession, name: str, path: str, buckets: int) -> DataFrame:
    """The series stored at ``path``, known to the session as table ``name``.

    Creates the table if it isn't there.  ``buckets`` is fixed when the table is
    first written: choose it so that a bucket of the whole history fits a task.
    """
    keys = ", ".join(KEY)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({SERIES_COLUMNS}) USING parquet "
        f"CLUSTERED BY ({keys}) SORTED BY ({keys}, {STAMP}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)


def append_snapshots(history: DataFrame, name: str, buckets: int) -> DataFrame:
    """Add whole snapshots, none of which the table holds yet, and return the table as it is then."""
    collapsed = series.collapse_snapshot(history).repartition(buckets, *KEY)
    spark = history.sparkSession
    collapsed.select(*spark.table(name).columns).write.insertInto(name)
    return spark.table(name)
