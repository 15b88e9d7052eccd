"""Readers for the catalog tables stored as Parquet in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    The scan is lazy: Catalyst pushes filters and the needed columns down to
    the Parquet reader, so a query that uses two columns reads two columns.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_history")


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_files")


def read_crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")


def read_crawl_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_seeds")
