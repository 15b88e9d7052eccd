"""The re-runnable history store: batches, replays and report upserts."""

import random

import pytest
from compare import spark_rows
from fixtures import history_row, ts

from shelfwatch.operators import intervals, series
from shelfwatch.plans.incremental import AttributeDimension, HistoryStore
from shelfwatch.schemas import HISTORY_SCHEMA, STORED_SCHEMA
from shelfwatch.sources.tables import read_history


def test_attribute_dimension_with_late_replaced_and_emptied_runs(spark, scratch):
    draw = random.Random(3)
    stamps = [f"2025-06-{day:02d} 09:00" for day in range(1, 16)]

    def run(stamp):
        return [history_row(k, 1, f"v{k}", stamp, 1, draw.choice(["1", "2", None])) for k in range(8) if draw.random() < 0.8]

    store = HistoryStore(spark, f"{scratch}/store")
    dimension = AttributeDimension(store)
    runs, order = {}, [*stamps[5:8], *stamps[:2], *stamps[8:], *stamps[2:5], *draw.choices(stamps, k=6)]
    for batch_id, start in enumerate(range(0, len(order), 3), start=1):
        chosen = sorted(set(order[start : start + 3]))
        fresh = {stamp: run(stamp) if draw.random() < 0.8 else [] for stamp in chosen}
        runs |= fresh
        rows = spark.createDataFrame([row for part in fresh.values() for row in part], HISTORY_SCHEMA)
        named = spark.createDataFrame([(ts(stamp),) for stamp in chosen], "Snapshot_Timestamp timestamp_ntz")
        for _ in range(2):  # the second time as after a stop
            store.replace_runs(rows, named, batch_id, dimension)
        whole = spark.createDataFrame([row for part in runs.values() for row in part], HISTORY_SCHEMA)
        assert spark_rows(dimension.result()) == spark_rows(intervals.variant_attribute_history(whole)), batch_id


def test_of_equal_lines_the_greater_file_path_is_later(spark):
    rows = [(*history_row(1, 1, "Red", "2025-06-28 09:00", 1, price), path) for price, path in (("5", "b"), ("7", "a"), ("9", None))]
    collapsed = series.collapse_snapshot(spark.createDataFrame(rows, STORED_SCHEMA)).first()
    assert (collapsed.Variant_Price, collapsed.Variant_Qty) == (5, 3)
