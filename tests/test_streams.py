"""Stream jobs fed in several micro-batches, late data included, equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest
from compare import spark_rows

from shelfwatch.plans import crawl, history_reports
from shelfwatch.streaming import jobs


def split_table(src_dir, name, dst_dir, order_col, n_parts, late_first=True):
    """Write table ``name`` as ``n_parts`` files; a later slice is written first, so
    older rows arrive after newer ones."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.sort_by(order_col)
    size = (table.num_rows + n_parts - 1) // n_parts
    parts = [table.slice(i * size, size) for i in range(n_parts)]
    if late_first and n_parts > 2:
        parts = [parts[-1]] + parts[:-1]
    out = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(out, f"part-{i:05d}.parquet"))
    return out


@pytest.fixture(scope="module")
def arriving(sf0001, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("arriving"))
    split_table(sf0001, "stock_history", d, "Snapshot_Timestamp", 3)
    # A repeated delivery of the first slice: its rows count twice, like any repeats.
    first = pq.read_table(os.path.join(d, "stock_history.parquet", "part-00001.parquet"))
    pq.write_table(first, os.path.join(d, "stock_history.parquet", "part-00003.parquet"))
    split_table(sf0001, "snapshot_files", d, "landed_at", 3, late_first=False)
    split_table(sf0001, "crawl_pages", d, "run_at", 3)
    pq.write_table(pq.read_table(os.path.join(sf0001, "crawl_seeds.parquet")), os.path.join(d, "crawl_seeds.parquet"))
    return d


def test_inventory_stream(spark, arriving):
    got = spark_rows(jobs.inventory_changes_stream(spark, arriving, max_files=1))
    want = spark_rows(history_reports.inventory_changes(spark, arriving))
    assert got == want


def test_stream_resumes_from_its_folder(spark, sf0001, scratch):
    whole = split_table(sf0001, "stock_history", f"{scratch}/all", "Snapshot_Timestamp", 2)
    landing = f"{scratch}/landing/stock_history.parquet"
    os.makedirs(landing)
    for part in sorted(os.listdir(whole)):
        pq.write_table(pq.read_table(os.path.join(whole, part)), os.path.join(landing, part))
        found = jobs.stockout_alerts_stream(spark, f"{scratch}/landing", state_dir=f"{scratch}/state")
    assert len(os.listdir(f"{scratch}/state/checkpoint/commits")) >= 2
    assert spark_rows(found) == spark_rows(jobs.stockout_alerts(history_reports.read_history(spark, sf0001)))


def test_daily_sales_stream_records_revisions(spark, arriving):
    got = spark_rows(jobs.daily_sales_stream(spark, arriving, max_files=1))
    want = spark_rows(history_reports.daily_sales(spark, arriving))
    assert got == want


def test_stockout_alert_stream(spark, arriving):
    got = spark_rows(jobs.stockout_alerts_stream(spark, arriving, max_files=1))
    want = spark_rows(jobs.stockout_alerts(history_reports.read_history(spark, arriving)))
    assert got == want


def test_crawl_stream(spark, arriving):
    got = spark_rows(jobs.crawl_pages_stream_extract(spark, arriving, max_files=1))
    want = spark_rows(crawl.catalog_snapshot(spark, arriving))
    assert got == want


def test_inventory_state_fast_and_rebuild_paths(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from shelfwatch.streaming.inventory_state import InventoryState

    hist = history_reports.read_history(spark, sf0001)
    stamps = [r[0] for r in hist.select("Snapshot_Timestamp").distinct().orderBy("Snapshot_Timestamp").collect()]
    q = len(stamps) // 4
    cuts = [stamps[0], stamps[q], stamps[2 * q], stamps[3 * q]]
    ts = F.col("Snapshot_Timestamp")
    chunk = [hist.where((ts >= cuts[i]) & (ts < cuts[i + 1])) for i in range(3)] + [hist.where(ts >= cuts[3])]
    state = InventoryState(spark, f"{scratch}/inv")
    state.handle_batch(chunk[0], 0)  # new variants
    state.handle_batch(chunk[2], 1)  # in order on top of existing state
    state.handle_batch(chunk[1], 2)  # late: rebuilt from stored rows
    state.handle_batch(chunk[3], 3)  # in order again
    state.handle_batch(chunk[3], 3)  # replayed batch: same rows, same state
    assert spark_rows(state.report()) == spark_rows(history_reports.inventory_changes(spark, sf0001))


def test_tail_state_fast_and_rebuild_paths(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    hist = history_reports.read_history(spark, sf0001)
    stamps = [r[0] for r in hist.select("Snapshot_Timestamp").distinct().orderBy("Snapshot_Timestamp").collect()]
    q = len(stamps) // 4
    cuts = [stamps[0], stamps[q], stamps[2 * q], stamps[3 * q]]
    ts = F.col("Snapshot_Timestamp")
    chunk = [hist.where((ts >= cuts[i]) & (ts < cuts[i + 1])) for i in range(3)] + [hist.where(ts >= cuts[3])]
    daily = jobs.daily_sales_keeper(spark, f"{scratch}/daily")
    alerts = jobs.stockout_alerts_keeper(spark, f"{scratch}/alerts")
    for keeper in (daily, alerts):
        keeper.handle_batch(chunk[0], 0)
        keeper.handle_batch(chunk[2], 1)  # in order on top of anchors
        keeper.handle_batch(chunk[1], 2)  # late: rebuilt
        keeper.handle_batch(chunk[3], 3)
        keeper.handle_batch(chunk[3], 3)  # replay
    assert spark_rows(daily.result()) == spark_rows(history_reports.daily_sales(spark, sf0001))
    assert spark_rows(alerts.result()) == spark_rows(jobs.stockout_alerts(hist))
    assert daily.changes().where("batch_id = 2").count() > 0


@pytest.mark.parametrize("keeper", [jobs.stockout_alerts_keeper, jobs.InventoryState])
def test_streams_store_only_series_columns(spark, sf0001, scratch, keeper):
    state = keeper(spark, f"{scratch}/{keeper.__name__}")
    state.handle_batch(history_reports.read_history(spark, sf0001), 0)
    stored = spark.read.parquet(state.rows_path).columns
    assert "Variant_Qty" in stored and not {"Product_Page", "Tags_List", "Published_At"} & set(stored)


def test_daily_sales_of_a_large_batch_are_worked_out_in_more_partitions(spark, sf0001, scratch, monkeypatch):
    from shelfwatch.operators import series

    monkeypatch.setattr(series, "PARTITION_BYTES", 2_000)
    keeper, counts = jobs.daily_sales_keeper(spark, f"{scratch}/daily"), []
    compute = keeper.compute
    keeper.compute = lambda rows: counts.append(series.partition_count(rows)) or compute(rows)
    # Like the rows of a stream, these have no known size.
    keeper.handle_batch(history_reports.read_history(spark, sf0001).localCheckpoint(), 0)
    assert counts[0] > 16


def test_inventory_state_merges_listings_in_the_shuffle_by_variant(spark):
    import datetime as dt

    from shelfwatch.schemas import HISTORY_SCHEMA
    from shelfwatch.streaming.inventory_state import STATE_SCHEMA, advance_state

    day = [dt.datetime(2024, 5, d) for d in (1, 2, 3)]
    old = spark.createDataFrame([(1, "S", day[0], 10, 4, 2, None, None, "cap", day[0], None, None)], STATE_SCHEMA)
    listings = [(day[1], 1, 3, "hat"), (day[1], 2, 4, None), (day[2], 1, 9, None)]
    fields = ("Snapshot_Timestamp", "row_seq", "Variant_Qty", "Product_Handle")
    rows = [{"Product_ID": 1, "Variant_Title": "S", **dict(zip(fields, listing))} for listing in listings]
    state = advance_state(old, spark.createDataFrame([tuple(r.get(f) for f in HISTORY_SCHEMA.names) for r in rows], HISTORY_SCHEMA))
    assert state._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    (row,) = state.collect()
    assert (row.last_qty, row.Total_Sales, row.Total_Added, row.Product_Handle, row.late) == (9, 7, 4, "hat", False)
