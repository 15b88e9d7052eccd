"""Incremental per-variant results over time: recompute only the tail.

For results such as daily sales (one row per variant and day) or stock-out
alerts (one row per variant and stamp), a new snapshot can only change the
results from its own time unit on, and those depend on at most the variant's
previous observed unit.  Each variant therefore keeps an *anchor*: its
collapsed points of the last ``keep_units`` observed units (days or stamps).

* In-order batch for a variant (every new snapshot after its last stamp):
  the batch job's own function runs on anchor + new rows, and only result
  rows from the first new unit on are kept.  Work is proportional to the
  batch, not to the history.
* A late or repeated snapshot sends the variant to a rebuild from all of its
  stored rows (rows are stored per key bucket and batch, with the columns a
  collapsed series is made from).

Results are stored partitioned by date, so a batch rewrites only the dates
it touches; every affected date gets a placeholder row so a date whose last
row is withdrawn is still replaced.  Revised, new and withdrawn result rows
are logged per batch.  All writes replace their own partitions, so a
replayed batch yields the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.operators import series
from shelfwatch.schemas import HISTORY_SCHEMA, KEY, STAMP
from shelfwatch.session import checkpoint_root, stored
from shelfwatch.streaming.inventory_state import store_batch

BUCKET = "key_bucket"
BATCH = "batch_id"
LIVE = "_live"
RDATE = "result_date"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _overwrite(df: DataFrame, cols: Sequence[str], path: str) -> None:
    out = df.hint("rebalance", *cols)
    out.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(*cols).parquet(path)


def _as_rows(points: DataFrame) -> DataFrame:
    """Collapsed points shaped as history rows (one row per variant and stamp)."""
    cols = []
    for f in HISTORY_SCHEMA.fields:
        if f.name in points.columns and f.name != "row_seq":
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "row_seq":
            cols.append(F.lit(0).cast("long").alias("row_seq"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return points.select(*cols)


class TailState:
    """Maintain ``compute(history_rows)`` per variant below ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compute: Callable[[DataFrame], DataFrame],
        unit: Callable[[Column], Column],
        result_unit: str,
        result_key: Sequence[str],
        keep_units: int = 2,
        n_buckets: int = 32,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.compute = compute
        self.unit = unit
        self.result_unit = result_unit
        self.result_key = list(result_key)
        self.keep_units = keep_units
        self.n_buckets = n_buckets
        self.result_schema = compute(spark.createDataFrame([], HISTORY_SCHEMA)).schema
        checkpoint_root(spark)

    # ------------------------------------------------------------ paths

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def anchor_path(self) -> str:
        return f"{self.root}/anchor"

    @property
    def result_path(self) -> str:
        return f"{self.root}/result"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*KEY), F.lit(self.n_buckets)).cast("int")

    # ------------------------------------------------------------ reads

    def _read(self, path: str, fields) -> DataFrame:
        return self.spark.read.schema(T.StructType(fields)).parquet(path)

    def _stored_rows(self) -> DataFrame:
        return self._read(self.rows_path, HISTORY_SCHEMA.fields + [T.StructField(BUCKET, T.IntegerType()), T.StructField(BATCH, T.LongType())])

    def _anchors(self) -> DataFrame:
        return self._read(self.anchor_path, HISTORY_SCHEMA.fields + [T.StructField(LIVE, T.BooleanType()), T.StructField(BUCKET, T.IntegerType())])

    def _results(self) -> DataFrame:
        return self._read(self.result_path, self.result_schema.fields + [T.StructField(LIVE, T.BooleanType()), T.StructField(RDATE, T.DateType())])

    def result(self) -> DataFrame:
        if not _exists(self.spark, self.result_path):
            return self.spark.createDataFrame([], self.result_schema)
        return self._results().where(F.col(LIVE)).select(*self.result_schema.fieldNames())

    def changes(self) -> DataFrame:
        return self.spark.read.parquet(self.changes_path)

    # ------------------------------------------------------------ batch

    def _last_units(self, points: DataFrame) -> DataFrame:
        """Points of each variant's last ``keep_units`` observed units."""
        u = self.unit(F.col(STAMP))
        ranked = series.by_variant(points).withColumn("_u", u).withColumn(
            "_rank", F.dense_rank().over(Window.partitionBy(*KEY).orderBy(F.col("_u").desc()))
        )
        return ranked.where(F.col("_rank") <= self.keep_units).drop("_u", "_rank")

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = series.key_complete(batch.select(*HISTORY_SCHEMA.fieldNames()))
        if rows.isEmpty():
            return
        rows = store_batch(rows, self.bucket(), batch_id, self.rows_path)

        # Stored, so that their size is known and later steps are dealt out by it.
        points = stored(_as_rows(series.collapse_snapshot(rows)), "new-points")
        touched = points.select(*KEY).distinct().withColumn(BUCKET, self.bucket()).checkpoint(eager=True)
        buckets = touched.select(BUCKET).distinct()
        keys = touched.drop(BUCKET)
        if _exists(self.spark, self.anchor_path):
            bucket_anchors = self._anchors().join(buckets, BUCKET, "left_semi").where(F.col(LIVE)).drop(LIVE, BUCKET)
        else:
            bucket_anchors = self.spark.createDataFrame([], HISTORY_SCHEMA)
        anchors = bucket_anchors.join(keys, list(KEY), "left_semi")
        kept_anchors = bucket_anchors.join(keys, list(KEY), "left_anti")

        last = anchors.groupBy(*KEY).agg(F.max(STAMP).alias("_last"))
        rebuild = (
            points.join(last, list(KEY), "inner").where(F.col(STAMP) <= F.col("_last")).select(*KEY).distinct()
        ).checkpoint(eager=True)
        in_order = points
        if not rebuild.isEmpty():
            anchors = anchors.join(rebuild, list(KEY), "left_anti")
            in_order = series.by_variant(points).join(rebuild, list(KEY), "left_anti")

        # In-order variants: anchor + new rows, results from the first new unit on.
        first_new = in_order.groupBy(*KEY).agg(F.min(self.unit(F.col(STAMP))).alias("_u0"))
        fast_points = anchors.unionByName(in_order)
        fast_results = (
            self.compute(fast_points)
            .join(first_new, list(KEY), "inner")
            .where(F.col(self.result_unit) >= F.col("_u0"))
            .drop("_u0")
        )

        # Late or repeated snapshots: rebuild those variants from every stored row.
        listings = (
            self._stored_rows()
            .join(rebuild.withColumn(BUCKET, self.bucket()).select(BUCKET).distinct(), BUCKET, "left_semi")
            .join(rebuild, list(KEY), "left_semi")
            .select(*HISTORY_SCHEMA.fieldNames())
        )
        rebuild_results = self.compute(listings)
        rebuild_points = _as_rows(series.collapse_snapshot(listings))

        fresh = fast_results.unionByName(rebuild_results).select(*self.result_schema.fieldNames()).checkpoint(eager=True)

        new_anchors = self._last_units(fast_points.unionByName(rebuild_points))
        anchor_placeholders = buckets.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields], F.lit(False).alias(LIVE), BUCKET
        )
        anchor_table = (
            new_anchors.unionByName(kept_anchors)
            .withColumn(LIVE, F.lit(True))
            .withColumn(BUCKET, self.bucket())
            .unionByName(anchor_placeholders)
            .checkpoint(eager=True)
        )

        self._merge_results(fresh, first_new, rebuild, batch_id)
        _overwrite(anchor_table, [BUCKET], self.anchor_path)

    def _merge_results(self, fresh: DataFrame, first_new: DataFrame, rebuild: DataFrame, batch_id: int) -> None:
        rdate = F.to_date(F.col(self.result_unit))
        fresh_d = fresh.withColumn(RDATE, rdate)
        cols = self.result_schema.fieldNames()
        if not _exists(self.spark, self.result_path):
            dates = fresh_d.select(RDATE).distinct()
            merged = fresh_d.withColumn(LIVE, F.lit(True))
            old_replaced = None
        else:
            results = self._results().where(F.col(LIVE))
            replaced_fast = results.join(first_new, list(KEY), "inner").where(F.col(self.result_unit) >= F.col("_u0")).drop("_u0")
            replaced_rebuild = results.join(rebuild, list(KEY), "left_semi")
            old_replaced = replaced_fast.unionByName(replaced_rebuild).checkpoint(eager=True)
            dates = fresh_d.select(RDATE).unionByName(old_replaced.select(RDATE)).distinct()
            current = results.join(dates, RDATE, "left_semi")
            kept = current.join(old_replaced.select(*KEY, self.result_unit), [*KEY, self.result_unit], "left_anti")
            merged = kept.unionByName(fresh_d.withColumn(LIVE, F.lit(True)))
        placeholders = dates.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.result_schema.fields], F.lit(False).alias(LIVE), RDATE
        )
        merged = merged.unionByName(placeholders).checkpoint(eager=True)

        if old_replaced is None:
            emitted = fresh.withColumn("change", F.lit("upsert"))
        else:
            old = old_replaced.select(*cols)
            upserts = fresh.exceptAll(old).withColumn("change", F.lit("upsert"))
            withdrawn = old.join(fresh.select(*self.result_key).distinct(), self.result_key, "left_anti")
            emitted = upserts.unionByName(withdrawn.withColumn("change", F.lit("withdrawn")))
        _overwrite(emitted.withColumn(BATCH, F.lit(batch_id).cast("long")), [BATCH], self.changes_path)
        _overwrite(merged, [RDATE], self.result_path)
