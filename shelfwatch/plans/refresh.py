"""The whole refresh after crawling, from fetched pages to the sales reports, as one resumable job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import extract as ex
from shelfwatch.operators import reports
from shelfwatch.plans.crawl import snapshot_rows
from shelfwatch.plans.history_build import applied_files
from shelfwatch.plans.incremental import HistoryStore
from shelfwatch.schemas import HISTORY_SCHEMA, STAMP
from shelfwatch.session import scratch_path, stored
from shelfwatch.sources import sinks
from shelfwatch.sources.tables import read_crawl_pages, read_crawl_seeds

#: Under this name finished crawl runs stand in the store's log, beside the landed files.
CRAWL = "crawl"


def refresh_from_pages(store: HistoryStore, pages: DataFrame, seeds: DataFrame) -> None:
    """Take the crawl runs among ``pages`` that aren't logged yet into the tables below the store's root.

    In this order: each run's rows go to ``snapshots/`` and its failed links,
    if any, to ``failed_links/``; the rows replace the run in the history;
    ``current_catalog/`` becomes the newest snapshot.  The runs are logged last.
    Every step replaces what an earlier try of it wrote, so after a stop the job
    is simply run again.  Without any row the history, the snapshots and the
    catalog stay as they are.
    """
    done = store.processed().where(F.col("file_path") == CRAWL).select(F.col("landed_at").alias(ex.RUN))
    runs = pages.select(ex.RUN).distinct().join(done, ex.RUN, "left_anti").checkpoint()
    if runs.isEmpty():
        return
    facts = stored(ex.page_facts(pages.join(runs, ex.RUN, "left_semi")), "page-facts")
    failed = ex.failed_links(ex.product_cards(facts, seeds), facts)
    rows = stored(snapshot_rows(facts, seeds), "crawled-rows")
    batch_id = store.next_batch()

    snapshots = f"{store.root}/snapshots"
    found = sinks.write_history(rows, snapshots)
    sinks.write_failures(failed, f"{store.root}/failed_links")
    if found:
        store.replace_runs(rows, rows.select(STAMP).distinct(), batch_id)
        taken = sinks.read_history_table(store.spark, snapshots, HISTORY_SCHEMA)
        newest = taken.where(F.col(STAMP) == taken.agg(F.max(STAMP)).scalar())
        sinks.write_latest(newest, f"{store.root}/current_catalog")
    store.log(runs.select(F.lit(CRAWL).alias("file_path"), F.col(ex.RUN).alias("landed_at")), batch_id)


def write_reports(store: HistoryStore) -> DataFrame:
    """Renew both sales reports from the store's history; returns the inventory report as written."""
    history = store.rows()
    inventory = f"{store.root}/inventory_report"
    reports.inventory_changes(history).write.mode("overwrite").parquet(inventory)
    reports.sales_by_period(history).write.mode("overwrite").parquet(f"{store.root}/period_report")
    return store.spark.read.parquet(inventory)


def crawl_to_reports(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Take landed files and crawled pages into the history and renew the catalog and both sales reports.

    All tables lie below ``state_dir``, or without it below a fresh folder in
    the checkpoint folder.  A later call with the same folder handles only new
    files and runs, and completes a call that stopped.  Returns the inventory
    report.
    """
    store, _ = applied_files(spark, data_dir, state_dir or scratch_path(spark, "refresh"), n_batches=1)
    refresh_from_pages(store, read_crawl_pages(spark, data_dir), read_crawl_seeds(spark, data_dir))
    return write_reports(store)
