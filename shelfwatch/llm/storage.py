"""Intermediate tables on the storage that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame below the checkpoint folder and read it back.

    The result has no lineage before the files, is computed once however often
    it is used, and survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
