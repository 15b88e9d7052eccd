"""Incremental inventory report: per-variant running state instead of recomputation.

A history micro-batch is usually a whole snapshot, so it touches every
variant.  Recomputing touched variants from all their rows would re-read the
whole history on every batch.  Instead each variant keeps a state row:

    last stamp, quantity at that stamp, Total_Sales, Total_Added,
    latest non-null price / handle / title and the stamp each came from.

For a variant whose new snapshots all lie after its last stamp (the normal
case), the new changes are the differences along ``[last stamp] + new
snapshots``; they are added to the totals and the latest values are replaced
where the new snapshots carry them.  This reads only the state of the
touched key buckets and the batch itself.

A variant that receives a snapshot at or before its last stamp (a late run,
or a run loaded twice) is rebuilt from all of its stored rows, so late data
lands exactly where a batch run would put it.  Rows are stored per batch with
dynamic partition overwrite and the state buckets are replaced as units, so
replaying a batch after a restart gives the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.expressions import last_non_null, units_added, units_sold
from shelfwatch.operators import reports, series
from shelfwatch.schemas import HISTORY_SCHEMA, KEY, ORDER, SOURCE, STAMP
from shelfwatch.session import checkpoint_root

BUCKET = "key_bucket"
BATCH = "batch_id"
LIVE = "_live"
# Rows that one task sorts into the files of their buckets.
ROWS_PER_FILE = 250_000
LATEST = ("Variant_Price", "Product_Handle", "Product_Title_HE")

STATE_SCHEMA = T.StructType(
    [
        T.StructField("Product_ID", T.LongType()),
        T.StructField("Variant_Title", T.StringType()),
        T.StructField("last_stamp", T.TimestampNTZType()),
        T.StructField("last_qty", T.LongType()),
        T.StructField("Total_Sales", T.LongType()),
        T.StructField("Total_Added", T.LongType()),
        T.StructField("Variant_Price", HISTORY_SCHEMA["Variant_Price"].dataType),
        T.StructField("Variant_Price_at", T.TimestampNTZType()),
        T.StructField("Product_Handle", T.StringType()),
        T.StructField("Product_Handle_at", T.TimestampNTZType()),
        T.StructField("Product_Title_HE", T.StringType()),
        T.StructField("Product_Title_HE_at", T.TimestampNTZType()),
    ]
)
STATE_COLUMNS = STATE_SCHEMA.fieldNames()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _overwrite(df: DataFrame, cols, path: str) -> None:
    out = df.hint("rebalance", *cols)
    out.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(*cols).parquet(path)


def store_batch(rows: DataFrame, bucket: Column, batch_id: int, path: str) -> DataFrame:
    """Store the listings of a batch by key bucket and return them as stored.

    The size of stored rows is known, that of rows from a stream isn't: what
    follows can be dealt out by it.  Each task writes a part of the rows.
    """
    listings = rows.select(*series.LISTING_COLUMNS)
    parts = min(-(-listings.count() // ROWS_PER_FILE), series.DIRECT_PARTITIONS)
    staged = listings.withColumn(BUCKET, bucket).withColumn(BATCH, F.lit(batch_id).cast("long"))
    share = F.pmod(F.hash("Product_ID", STAMP), F.lit(-(-parts // 32)))
    dealt = staged.repartition(max(parts, 8), BUCKET, share)
    dealt.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(BUCKET, BATCH).parquet(path)
    return rows.sparkSession.read.schema(HISTORY_SCHEMA).parquet(f"{path}/{BUCKET}=*/{BATCH}={batch_id}")


def state_from_points(points: DataFrame) -> DataFrame:
    """Full state of each variant from its collapsed points (the rebuild path)."""
    moves = series.stock_movements(series.by_variant(points))
    return moves.groupBy(*KEY).agg(
        F.max(STAMP).alias("last_stamp"),
        F.max_by("Variant_Qty", STAMP).alias("last_qty"),
        F.sum("units_sold").cast("long").alias("Total_Sales"),
        F.sum("units_added").cast("long").alias("Total_Added"),
        *[
            expr
            for c in LATEST
            for expr in (
                last_non_null(c, STAMP).alias(c),
                F.max(F.when(F.col(c).isNotNull(), F.col(STAMP))).alias(f"{c}_at"),
            )
        ],
    ).select(*STATE_COLUMNS)


def advance_state(old: DataFrame, listings: DataFrame) -> DataFrame:
    """Fold the listings of new snapshots into the variants' states ``old`` in one pass.

    Listings and states are shuffled once, by variant.  A variant's repeated
    listings in a snapshot are merged there, as ``series.collapse_snapshot`` does.
    Variants without new snapshots keep their state.  ``late`` marks those whose
    new snapshots don't all lie after their last stamp: they need a rebuild.
    """
    seen_at = [f"{c}_at" for c in LATEST]
    seed = old.select(
        *KEY, F.col("last_stamp").alias(STAMP), F.col("last_qty").alias("Variant_Qty"),
        "Total_Sales", "Total_Added", *LATEST, *seen_at, F.lit(0).cast("long").alias(ORDER), F.lit(True).alias("seed"),
    )
    place = [c for c in (ORDER, SOURCE) if c in listings.columns]
    fresh = listings.select(*KEY, STAMP, "Variant_Qty", *LATEST, *place, F.lit(False).alias("seed"))
    together = series.by_variant(fresh.unionByName(seed, allowMissingColumns=True))
    order = series.listing_order(together)
    points = together.groupBy(*KEY, STAMP, "seed").agg(
        F.coalesce(F.sum("Variant_Qty"), F.lit(0)).alias("Variant_Qty"),
        F.max("Total_Sales").alias("Total_Sales"),
        F.max("Total_Added").alias("Total_Added"),
        *[last_non_null(c, order).alias(c) for c in LATEST],
        *[F.coalesce(F.max(at), F.col(STAMP)).alias(at) for at in seen_at],
    )
    change = F.col("Variant_Qty") - F.lag("Variant_Qty").over(series.variant_window())
    chained = points.withColumn("change", F.when(~F.col("seed"), change))
    last_before, first_new = F.max(F.when(F.col("seed"), F.col(STAMP))), F.min(F.when(~F.col("seed"), F.col(STAMP)))
    return chained.groupBy(*KEY).agg(
        F.max(STAMP).alias("last_stamp"),
        F.max_by("Variant_Qty", STAMP).alias("last_qty"),
        F.sum(F.coalesce("Total_Sales", units_sold("change"))).alias("Total_Sales"),
        F.sum(F.coalesce("Total_Added", units_added("change"))).alias("Total_Added"),
        *[
            expr
            for c, at in zip(LATEST, seen_at)
            for expr in (last_non_null(c, at).alias(c), F.max(F.when(F.col(c).isNotNull(), F.col(at))).alias(at))
        ],
        F.coalesce(first_new <= last_before, F.lit(False)).alias("late"),
    )


def report_from_state(state: DataFrame) -> DataFrame:
    """The inventory report rows of the given state rows."""
    totals = state.select(
        *KEY, "Total_Sales", "Total_Added", *LATEST, F.col("last_qty").alias("Variant_Qty")
    )
    return reports.valuation(totals)


class InventoryState:
    """Per-variant inventory state below ``root``, advanced one micro-batch at a time.

    With ``rows_source`` the rebuild path reads the variant's rows from that
    table (for example a history store in which re-delivered runs have already
    replaced their old rows) instead of keeping its own copy of every batch.
    """

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = 32, rows_source=None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.n_buckets = n_buckets
        self.rows_source = rows_source
        checkpoint_root(spark)

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def state_path(self) -> str:
        return f"{self.root}/state"

    def bucket(self):
        return F.pmod(F.xxhash64(*KEY), F.lit(self.n_buckets)).cast("int")

    def _state(self) -> DataFrame:
        schema = T.StructType(STATE_SCHEMA.fields + [T.StructField(LIVE, T.BooleanType()), T.StructField(BUCKET, T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self.state_path)

    def _rows(self) -> DataFrame:
        schema = T.StructType(HISTORY_SCHEMA.fields + [T.StructField(BUCKET, T.IntegerType()), T.StructField(BATCH, T.LongType())])
        return self.spark.read.schema(schema).parquet(self.rows_path)

    def state(self) -> DataFrame:
        if not _exists(self.spark, self.state_path):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self._state().where(F.col(LIVE)).select(*STATE_COLUMNS)

    def report(self) -> DataFrame:
        return report_from_state(self.state())

    def handle_batch(self, batch: DataFrame, batch_id: int, force_rebuild: DataFrame | None = None) -> None:
        """Apply one batch of history rows.

        ``force_rebuild`` lists variant keys to rebuild from their stored rows
        even if the batch brings none of their rows (their old rows changed).
        """
        rows = series.key_complete(batch)
        forced = force_rebuild.select(*KEY).distinct() if force_rebuild is not None else None
        if rows.isEmpty() and (forced is None or forced.isEmpty()):
            return
        if self.rows_source is None:
            rows = store_batch(rows, self.bucket(), batch_id, self.rows_path)

        keys = rows.select(*KEY) if forced is None else rows.select(*KEY).unionByName(forced)
        buckets = keys.select(self.bucket().alias(BUCKET)).distinct().checkpoint(eager=True)
        if _exists(self.spark, self.state_path):
            current = self._state().join(F.broadcast(buckets), BUCKET, "left_semi").where(F.col(LIVE)).drop(LIVE, BUCKET)
        else:
            current = self.spark.createDataFrame([], STATE_SCHEMA)
        folded = advance_state(current, rows).checkpoint(eager=True)

        late = folded.where("late").select(*KEY)
        rebuild_keys = (late.unionByName(forced) if forced is not None else late).distinct().checkpoint(eager=True)
        states = folded.select(*STATE_COLUMNS)
        if not rebuild_keys.isEmpty():
            if self.rows_source is None:
                affected = rebuild_keys.select(self.bucket().alias(BUCKET)).distinct()
                source = self._rows().join(F.broadcast(affected), BUCKET, "left_semi")
            else:
                source = self.rows_source()
            stored = series.by_variant(series.key_complete(source)).join(rebuild_keys, list(KEY), "left_semi")
            rebuilt = state_from_points(series.collapse_snapshot(stored))
            states = states.join(rebuild_keys, list(KEY), "left_anti").unionByName(rebuilt)

        placeholders = buckets.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in STATE_SCHEMA.fields], F.lit(False).alias(LIVE), BUCKET
        )
        merged = (
            states.withColumn(LIVE, F.lit(True))
            .withColumn(BUCKET, self.bucket())
            .unionByName(placeholders)
            .checkpoint(eager=True)
        )
        _overwrite(merged, [BUCKET], self.state_path)
