"""Writers keep text exact and replace only what they should."""

import os

from fixtures import series_history

from shelfwatch.operators import reports
from shelfwatch.schemas import INVENTORY_REPORT_SCHEMA
from shelfwatch.sources import sinks


def test_report_csv_keeps_spaces_quotes_and_nulls(spark, scratch):
    hist = series_history(spark).where("row_seq < 6")
    from pyspark.sql import functions as F

    hist = hist.withColumn("Variant_Title", F.lit(' Red "dark" ')).withColumn("Product_Title_HE", F.lit("תיק, גדול"))
    report = reports.inventory_changes(hist)
    path = os.path.join(scratch, "report")
    sinks.write_report_csv(report, path)
    sinks.write_report_csv(report, path)  # overwriting keeps one copy
    back = sinks.read_report_csv(spark, path, INVENTORY_REPORT_SCHEMA).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, report.collect()))
    assert back[0].Variant_Title == ' Red "dark" '


def test_history_partitions_replace_only_their_runs(spark, scratch):
    hist = series_history(spark).where("Product_ID is not null")
    path = os.path.join(scratch, "history")
    assert sinks.write_history(hist, path)
    before = sinks.read_history_table(spark, path).count()
    one_run = hist.where("Snapshot_Timestamp = '2025-06-28 09:00:00'").limit(1)
    sinks.write_history(one_run, path)
    after = sinks.read_history_table(spark, path)
    assert after.where("Snapshot_Timestamp = '2025-06-28 09:00:00'").count() == 1
    others = hist.where("Snapshot_Timestamp != '2025-06-28 09:00:00'").count()
    assert after.count() == others + 1 and before == hist.count()
    assert not sinks.write_history(hist.limit(0), path)
    assert sinks.read_history_table(spark, path).count() == others + 1


def test_failures_written_only_when_present(spark, scratch):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.datetime(2025, 6, 28, 9, 0), "x", "https://shop.example/products/x", None)],
        "run_at timestamp_ntz, Product_Handle string, Product_Link string, Error string",
    )
    path = os.path.join(scratch, "failed")
    assert not sinks.write_failures(df.limit(0), path)
    assert not os.path.exists(path)
    assert sinks.write_failures(df, path)
    assert os.listdir(path)
