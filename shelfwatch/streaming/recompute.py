"""Keep a derived table current while its input arrives as a stream.

Design, shared by every stream job:

1. Each micro-batch is stored below ``rows/`` partitioned by a hash bucket of
   its group key and by the batch id.  Writing uses dynamic partition
   overwrite, so a batch replayed after a restart replaces its own folders
   instead of adding rows twice.
2. The groups (variants, or crawl runs) that the batch touches are recomputed
   from *all* stored rows of those groups.  Reading only their buckets lets
   Spark prune the other folders.  A late row therefore changes exactly the
   results it would change in a batch run, and results equal the batch job
   over the whole input.
3. The result table below ``result/`` is partitioned by the same buckets; the
   affected buckets are rewritten (rows of untouched groups are carried over).
   An affected bucket always gets a placeholder row, so a bucket whose last
   result row disappears is still replaced.
4. Optionally every change (new, revised or withdrawn result row) is recorded
   below ``changes/`` per batch.

The streaming query's checkpoint keeps the source offsets; together with the
idempotent batch writes, a restart from the checkpoint yields the same final
table.  ``DataFrame.checkpoint`` materialises intermediate frames into the
session's checkpoint folder before folders they were read from are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.session import checkpoint_root

BUCKET = "group_bucket"
BATCH = "batch_id"
LIVE = "_live"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _overwrite_partitions(df: DataFrame, cols: Sequence[str], path: str) -> None:
    out = df.hint("rebalance", *cols)
    out.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(*cols).parquet(path)


class GroupRecompute:
    """Maintain ``compute(rows)`` per group of ``group_cols`` under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        group_cols: Sequence[str],
        input_schema: T.StructType,
        compute: Callable[[DataFrame], DataFrame],
        result_schema: T.StructType,
        n_buckets: int = 32,
        track_changes: bool = False,
        result_key: Sequence[str] | None = None,
        on_rows: Callable[[DataFrame, int], None] | None = None,
        result_group_cols: Sequence[str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.group_cols = list(group_cols)
        self.input_schema = input_schema
        self.compute = compute
        self.result_schema = result_schema
        self.n_buckets = n_buckets
        self.track_changes = track_changes
        self.result_key = list(result_key or group_cols)
        self.on_rows = on_rows
        self.result_group_cols = list(result_group_cols or group_cols)
        checkpoint_root(spark)

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def result_path(self) -> str:
        return f"{self.root}/result"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    def bucket(self, cols: Sequence[str] | None = None):
        cols = cols or self.group_cols
        return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(self.n_buckets)).cast("int")

    def _stored_rows(self) -> DataFrame:
        schema = T.StructType(
            self.input_schema.fields + [T.StructField(BUCKET, T.IntegerType()), T.StructField(BATCH, T.LongType())]
        )
        return self.spark.read.schema(schema).parquet(self.rows_path)

    def _stored_result(self) -> DataFrame:
        schema = T.StructType(
            self.result_schema.fields + [T.StructField(LIVE, T.BooleanType()), T.StructField(BUCKET, T.IntegerType())]
        )
        return self.spark.read.schema(schema).parquet(self.result_path)

    def result(self) -> DataFrame:
        """The maintained table."""
        if not _exists(self.spark, self.result_path):
            return self.spark.createDataFrame([], self.result_schema)
        return self._stored_result().where(F.col(LIVE)).select(*self.result_schema.fieldNames())

    def changes(self) -> DataFrame:
        return self.spark.read.parquet(self.changes_path)

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch; safe to call again with the same ``batch_id``."""
        if batch.isEmpty():
            return
        staged = batch.select(*self.input_schema.fieldNames()).withColumn(BUCKET, self.bucket())
        _overwrite_partitions(staged.withColumn(BATCH, F.lit(batch_id).cast("long")), [BUCKET, BATCH], self.rows_path)

        groups = staged.select(*self.group_cols, BUCKET).distinct().checkpoint(eager=True)
        buckets = groups.select(BUCKET).distinct()
        rows = (
            self._stored_rows()
            .join(buckets, BUCKET, "left_semi")
            .join(groups.drop(BUCKET), self.group_cols, "left_semi")
            .select(*self.input_schema.fieldNames())
        )
        if self.on_rows is not None:
            self.on_rows(rows, batch_id)
        fresh = self.compute(rows).select(*self.result_schema.fieldNames())
        fresh = fresh.withColumn(LIVE, F.lit(True)).withColumn(BUCKET, self.bucket(self.result_group_cols))
        result_groups = groups.select(
            *[F.col(a).alias(b) for a, b in zip(self.group_cols, self.result_group_cols)]
        )

        placeholders = buckets.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.result_schema.fields],
            F.lit(False).alias(LIVE),
            BUCKET,
        )
        if _exists(self.spark, self.result_path):
            current = self._stored_result().join(buckets, BUCKET, "left_semi").where(F.col(LIVE))
            kept = current.join(result_groups, self.result_group_cols, "left_anti")
            previous = current.join(result_groups, self.result_group_cols, "left_semi")
        else:
            kept = None
            previous = None
        merged = fresh.unionByName(placeholders)
        if kept is not None:
            merged = merged.unionByName(kept)
        merged = merged.checkpoint(eager=True)

        if self.track_changes:
            self._record_changes(fresh, previous, batch_id)
        _overwrite_partitions(merged, [BUCKET], self.result_path)

    def _record_changes(self, fresh: DataFrame, previous: DataFrame | None, batch_id: int) -> None:
        cols = self.result_schema.fieldNames()
        new = fresh.select(*cols)
        if previous is None:
            emitted = new.withColumn("change", F.lit("upsert"))
        else:
            old = previous.select(*cols)
            upserts = new.exceptAll(old).withColumn("change", F.lit("upsert"))
            withdrawn = old.join(new.select(*self.result_key).distinct(), self.result_key, "left_anti")
            emitted = upserts.unionByName(withdrawn.withColumn("change", F.lit("withdrawn")))
        out = emitted.withColumn(BATCH, F.lit(batch_id).cast("long"))
        _overwrite_partitions(out, [BATCH], self.changes_path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything the source holds now, in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
