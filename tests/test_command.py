"""The command line writes stored tables without losing what they hold."""

import os

import pytest

from shelfwatch.__main__ import main
from shelfwatch.plans import crawl
from shelfwatch.sources.sinks import read_history_table


def test_crawl_outputs_are_kept_by_run(spark, sf0001, scratch):
    snapshots, failures = os.path.join(scratch, "snapshots"), os.path.join(scratch, "failures")
    for _ in range(2):
        main(["catalog_snapshot", sf0001, "--out", snapshots])
        main(["failed_links", sf0001, "--out", failures])
    rows = crawl.catalog_snapshot(spark, sf0001)
    assert read_history_table(spark, snapshots).count() == rows.count() > 0
    failed = crawl.failed_links(spark, sf0001)
    assert failed.isEmpty() or spark.read.parquet(failures).count() == failed.count()
