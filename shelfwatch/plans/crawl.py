"""Crawl jobs: from fetched pages to listing chains, product links and snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.operators import extract as ex
from shelfwatch.operators.lookup import changed_since_history
from shelfwatch.schemas import HISTORY_COLUMNS, STAMP
from shelfwatch.session import stored
from shelfwatch.sources.tables import read_crawl_pages, read_crawl_seeds, read_history

RUN = ex.RUN


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_crawl_pages(spark, data_dir), read_crawl_seeds(spark, data_dir)


def next_page_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next listing page named by each fetched page."""
    pages, seeds = _inputs(spark, data_dir)
    return ex.next_page_link(pages, seeds)


def pagination_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages visited from every seed in every run, in order."""
    pages, seeds = _inputs(spark, data_dir)
    return ex.pagination_chain(pages, seeds)


def product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product links on the listing pages each run visits."""
    pages, seeds = _inputs(spark, data_dir)
    return ex.product_cards(pages, seeds)


def product_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedded product objects on every fetched page."""
    pages, _ = _inputs(spark, data_dir)
    return ex.product_blocks(pages)


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product fields of every embedded product object."""
    pages, _ = _inputs(spark, data_dir)
    return ex.product_attributes(ex.product_blocks(pages))


def variant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed variant lines of every embedded product object."""
    pages, _ = _inputs(spark, data_dir)
    return ex.variant_rows(ex.product_blocks(pages))


def failed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card links whose product page failed or holds no product object."""
    pages, seeds = _inputs(spark, data_dir)
    return ex.failed_links(ex.product_cards(pages, seeds), pages)


def crawl_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: fetched, failed, listing and product pages, and the fetch time span."""
    pages, _ = _inputs(spark, data_dir)
    return ex.crawl_fetch_summary(pages)


def unlinked_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pages that no card of the same run links to."""
    pages, seeds = _inputs(spark, data_dir)
    return ex.unlinked_product_pages(pages, ex.product_cards(pages, seeds))


def catalog_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose embedded data changed between consecutive runs."""
    pages, _ = _inputs(spark, data_dir)
    return ex.catalog_page_changes(ex.product_attributes(ex.product_blocks(pages)), pages)


def snapshot_rows(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """One typed snapshot row per variant line of every linked product page.

    Links are not deduplicated: a product listed on two cards contributes its
    rows twice, as a sequential crawl of the listing would.  ``row_seq`` follows
    listing page, card, product object and place in its list.
    """
    facts = pages if "html" not in pages.columns else stored(ex.page_facts(pages), "page-facts")
    linked = ex.product_cards(facts, seeds).select(ex.RUN, "page_url", "card_seq", F.col("Product_Link").alias("url"))
    lines = linked.join(ex.typed_product_rows(facts), [RUN, "url"]).withColumnsRenamed({RUN: STAMP, "url": "Product_Page"})
    on_page = Window.partitionBy(STAMP, "page_url").orderBy("card_seq", "block_seq", "variant_seq")
    lines = lines.withColumn("line", F.row_number().over(on_page)).checkpoint()
    # Lines are numbered per listing page; only the pages' totals are ordered over a whole run.
    earlier = Window.partitionBy(STAMP).orderBy("page_url").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(STAMP, "page_url").agg(F.count("*").alias("lines")).select(
        STAMP, "page_url", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("start")
    )
    numbered = lines.join(starts, [STAMP, "page_url"]).withColumn("row_seq", F.col("start") + F.col("line"))
    return numbered.select(*HISTORY_COLUMNS)


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl job: typed snapshot rows per run, in the history layout."""
    pages, seeds = _inputs(spark, data_dir)
    return snapshot_rows(pages, seeds)


def crawl_run_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants of each crawl run that differ from their latest earlier row in the stored history."""
    pages, _ = _inputs(spark, data_dir)
    return changed_since_history(ex.typed_product_rows(pages), pages, read_history(spark, data_dir))


def missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that each crawl run lost since the run before, and why."""
    pages, seeds = _inputs(spark, data_dir)
    return ex.missing_products(stored(ex.page_facts(pages), "page-facts"), seeds)
