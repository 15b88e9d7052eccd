"""Stream jobs over the history, the landing area and the crawl pages.

Each job reads its table as a file stream (micro-batches in stored order),
maintains its result below ``state_dir``, runs until the source is drained and
returns the maintained table.  A later run with the same ``state_dir`` resumes
from its checkpoint and reads new files only.  Without ``state_dir`` a fresh
folder in the session's checkpoint area is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.operators import series
from shelfwatch.plans.crawl import snapshot_rows
from shelfwatch.schemas import (
    CRAWL_PAGES_SCHEMA,
    FILE_HISTORY_COLUMNS,
    HISTORY_COLUMNS,
    HISTORY_SCHEMA,
    INVENTORY_REPORT_SCHEMA,
    KEY,
    SNAPSHOT_FILES_SCHEMA,
    STAMP,
)
from shelfwatch.session import scratch_path
from shelfwatch.sources import snapshot_files as sf
from shelfwatch.sources.sinks import write_quarantine
from shelfwatch.sources.tables import read_crawl_seeds
from shelfwatch.streaming.inventory_state import InventoryState
from shelfwatch.streaming.recompute import GroupRecompute, run_available
from shelfwatch.streaming.tail_state import TailState


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its Parquet files.

    A table stored as a folder of part files streams file by file (in the
    order the files arrived); a single-file table is one micro-batch.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def folder_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Read every Parquet file arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


# ---------------------------------------------------------------- history streams


def daily_sales_rows(history: DataFrame) -> DataFrame:
    collapsed = series.by_variant(series.collapse_snapshot(history))
    return series.daily_sales(series.daily_close(collapsed)).select(
        *KEY, "close_date", "Variant_Qty", "qty_change", "qty_sold", "Weekday", "Month"
    )


def stockout_alerts(history: DataFrame) -> DataFrame:
    """Stamps at which a variant's stock fell to zero or below from above zero."""
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=()))
    moves = series.stock_movements(collapsed)
    return moves.where((F.col("Variant_Qty") <= 0) & (F.col("prev_qty") > 0)).select(
        *KEY, STAMP, "prev_qty", "Variant_Qty"
    )


def _schema_of(spark: SparkSession, compute, input_schema):
    return compute(spark.createDataFrame([], input_schema)).schema


def inventory_changes_stream(spark: SparkSession, data_dir: str, max_files: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Inventory report maintained while history rows arrive as a stream.

    Each variant keeps running totals; in-order snapshots are folded into
    them and only variants hit by a late or repeated snapshot are rebuilt
    (see ``streaming.inventory_state``).
    """
    stream = table_stream(spark, data_dir, "stock_history", HISTORY_SCHEMA, max_files)
    root = state_dir or scratch_path(spark, "inventory-stream")
    state = InventoryState(spark, root)
    run_available(stream, state.handle_batch, f"{root}/checkpoint")
    return state.report().select(*INVENTORY_REPORT_SCHEMA.fieldNames())


def daily_sales_keeper(spark: SparkSession, root: str) -> TailState:
    """Daily sales per variant, advanced from each variant's last two observed days."""
    return TailState(spark, root, daily_sales_rows, F.to_date, "close_date", [*KEY, "close_date"])


def stockout_alerts_keeper(spark: SparkSession, root: str) -> TailState:
    """Stock-out alerts per variant, advanced from each variant's last snapshots."""
    return TailState(spark, root, stockout_alerts, lambda c: c, STAMP, [*KEY, STAMP])


def daily_sales_stream(spark: SparkSession, data_dir: str, max_files: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Daily sales maintained from the history stream.

    A late snapshot revises its day's close and the next observed day's
    change; revised rows are logged per batch below ``changes/``.
    """
    stream = table_stream(spark, data_dir, "stock_history", HISTORY_SCHEMA, max_files)
    root = state_dir or scratch_path(spark, "daily-sales-stream")
    keeper = daily_sales_keeper(spark, root)
    run_available(stream, keeper.handle_batch, f"{root}/checkpoint")
    return keeper.result()


def stockout_alerts_stream(spark: SparkSession, data_dir: str, max_files: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Stock-out alerts from the history stream; alerts a late snapshot invalidates are withdrawn."""
    stream = table_stream(spark, data_dir, "stock_history", HISTORY_SCHEMA, max_files)
    root = state_dir or scratch_path(spark, "stockout-stream")
    keeper = stockout_alerts_keeper(spark, root)
    run_available(stream, keeper.handle_batch, f"{root}/checkpoint")
    return keeper.result()


# ---------------------------------------------------------------- landing stream


def snapshot_file_stream_ingest(spark: SparkSession, data_dir: str, max_files: int | None = None, state_dir: str | None = None) -> DataFrame:
    """History built from landed files read as a stream in landing order.

    Landings are grouped by run stamp: every batch recomputes the stamps it
    touches from all landings of those stamps seen so far (latest version of
    each path, exact repeats once), so late and re-delivered files land where
    a batch build would put them.
    """
    stream = table_stream(spark, data_dir, "snapshot_files", SNAPSHOT_FILES_SCHEMA, max_files)
    stamped = stream.withColumn("_stamp", sf.stamp_from_name(sf.base_name("file_path"), sf.PREFIX))
    input_schema = T.StructType(SNAPSHOT_FILES_SCHEMA.fields + [T.StructField("_stamp", T.TimestampNTZType())])

    def rebuild(landed: DataFrame) -> DataFrame:
        return sf.build_history(landed.drop("_stamp"))

    root = state_dir or scratch_path(spark, "landing-stream")

    def quarantine(landed: DataFrame, batch_id: int) -> None:
        write_quarantine(sf.malformed_records(landed.drop("_stamp")), f"{root}/quarantine")

    keeper = GroupRecompute(
        spark,
        root,
        ["_stamp"],
        input_schema,
        rebuild,
        _schema_of(spark, rebuild, input_schema),
        on_rows=quarantine,
        result_group_cols=[STAMP],
    )
    accepted = stamped.where(F.col("_stamp").isNotNull())
    run_available(accepted, keeper.handle_batch, f"{root}/checkpoint")
    return keeper.result().select(*FILE_HISTORY_COLUMNS)


# ---------------------------------------------------------------- crawl stream


def crawl_pages_stream_extract(spark: SparkSession, data_dir: str, max_files: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Snapshot rows per crawl run from pages arriving as a stream.

    Each batch recomputes the runs it touches from all pages of those runs
    seen so far, so the final table equals the batch crawl job.
    """
    seeds = read_crawl_seeds(spark, data_dir)
    stream = table_stream(spark, data_dir, "crawl_pages", CRAWL_PAGES_SCHEMA, max_files)

    def extract(pages: DataFrame) -> DataFrame:
        return snapshot_rows(pages, seeds)

    root = state_dir or scratch_path(spark, "crawl-stream")
    keeper = GroupRecompute(
        spark,
        root,
        ["run_at"],
        CRAWL_PAGES_SCHEMA,
        extract,
        _schema_of(spark, extract, CRAWL_PAGES_SCHEMA),
        result_group_cols=[STAMP],
    )
    run_available(stream, keeper.handle_batch, f"{root}/checkpoint")
    return keeper.result().select(*HISTORY_COLUMNS)
