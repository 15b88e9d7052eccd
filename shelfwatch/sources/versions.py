"""Tables that are replaced as a whole, one folder per version.

A new version is written beside the old one and counts once it is complete, so
readers never meet half a table, a job that stops leaves the old version in
force, and nothing that someone may still be reading is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the newest version below ``root`` and return its folder."""
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}/version-{written}"
    df.write.format(fmt).save(path)
    return path


def newest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version below ``root``, or None."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max((str(status.getPath().getParent()) for status in found or []), default=None)
