"""Writers for snapshots, history, reports and quarantine.

Partitioned Parquet for tables that later jobs read (so date filters prune
whole folders), headed CSV for reports people open.  Replacements use dynamic
partition overwrite: only the partitions present in the new data are
replaced, each one as a unit, and everything else is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import STAMP_FORMAT
from shelfwatch.schemas import STAMP

DATE_PART = "snapshot_date"
STAMP_PART = "snapshot_stamp"

# CSV options that keep text exactly: no trimming, quotes doubled inside
# quoted fields, an empty string written as "" and a null as nothing.
REPORT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def with_partitions(history: DataFrame) -> DataFrame:
    """Add the folder columns of the history layout: date and minute stamp of the run."""
    return history.withColumn(DATE_PART, F.to_date(STAMP)).withColumn(
        STAMP_PART, F.date_format(STAMP, STAMP_FORMAT)
    )


def _dynamic(writer):
    return writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by their output folder before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the write tasks: small
    folders are coalesced into one file and a very large folder (a whole run
    at full scale) is split across several tasks instead of one.
    """
    return df.hint("rebalance", *cols)


def write_history(history: DataFrame, path: str) -> bool:
    """Write history rows partitioned by run date and stamp.

    Runs present in ``history`` replace their folders; other runs are kept.
    An empty input leaves the table untouched and returns False.
    """
    if history.isEmpty():
        return False
    parted = rebalanced(with_partitions(history), DATE_PART, STAMP_PART)
    _dynamic(parted.write.partitionBy(DATE_PART, STAMP_PART)).parquet(path)
    return True


def read_history_table(spark, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        from pyspark.sql import types as T

        full = T.StructType(
            schema.fields
            + [T.StructField(DATE_PART, T.DateType()), T.StructField(STAMP_PART, T.StringType())]
        )
        reader = reader.schema(full)
    return reader.parquet(path).drop(DATE_PART, STAMP_PART)


def write_latest(snapshot: DataFrame, path: str) -> bool:
    """Replace the current-catalog copy, unless the new one is empty."""
    if snapshot.isEmpty():
        return False
    snapshot.write.mode("overwrite").parquet(path)
    return True


def write_failures(failed: DataFrame, directory: str, stamp_col: str = "run_at") -> bool:
    """Write failed links per run stamp, only when there are any."""
    if failed.isEmpty():
        return False
    parted = failed.withColumn("run_stamp", F.date_format(stamp_col, STAMP_FORMAT))
    _dynamic(parted.write.partitionBy("run_stamp")).parquet(directory)
    return True


def write_quarantine(malformed: DataFrame, path: str) -> bool:
    """Quarantined records, replaced per source file when a file is processed again."""
    if malformed.isEmpty():
        return False
    parted = malformed.withColumn("quarantine_file", F.regexp_replace("file_path", r"[/\\]", "_"))
    _dynamic(rebalanced(parted, "quarantine_file").write.partitionBy("quarantine_file")).parquet(path)
    return True


def write_report_csv(report: DataFrame, path: str) -> None:
    """Overwrite a report as headed CSV, keeping leading and trailing spaces."""
    out = report
    for f in report.schema.fields:
        if f.dataType.typeName() == "array":
            out = out.withColumn(f.name, F.to_json(f.name))
    out.write.mode("overwrite").options(**REPORT_CSV_OPTIONS).csv(path)


def read_report_csv(spark, path: str, schema) -> DataFrame:
    """Read a report written by ``write_report_csv`` back with its schema."""
    opts = dict(REPORT_CSV_OPTIONS)
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).option("enforceSchema", "false").csv(path)
