"""Incremental maintenance of the history and of tables derived from it.

Layout below one root folder on shared storage:

* ``history/``     added and replaced runs, partitioned by run date and run stamp
* ``quarantine/``  malformed records, partitioned by source file
* ``processed/``   log of landings already applied (path, landing time)
* ``report/``      per-variant inventory state (see ``streaming.inventory_state``)
* ``attributes/``  intervals of unchanged variant attributes
* ``replaced/``    per batch, the variants and runs whose rows it replaced

The history that was there before stays where it is.  Its runs are read from
there unless ``history/`` holds a newer version.

A batch applies every landing not yet in the log.  The stamps it touches are
rebuilt from *all* used files of those stamps (several folders may hold parts
of one run) and replace their history folders with dynamic partition
overwrite.  A run or file left without rows gets a placeholder row instead,
which readers skip, so that its old rows go too.  A follower (the inventory
report or the attribute dimension) then takes in the new rows.  The batch is
logged last, so a stop is repaired by running again: a replayed batch rewrites
the same folders with the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.operators import intervals, series
from shelfwatch.plans.history_build import as_history_rows
from shelfwatch.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, KEY, STAMP, STORED_SCHEMA
from shelfwatch.session import checkpoint_root, stored
from shelfwatch.sources import sinks
from shelfwatch.sources import snapshot_files as sf

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


@dataclass
class AppliedBatch:
    new_rows: DataFrame
    replaced: DataFrame


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@dataclass
class HistoryStore:
    """A history kept below ``root``, on top of the ``base`` history that was there before."""

    spark: SparkSession
    root: str
    prefix: str = sf.PREFIX
    base: DataFrame | None = None

    def __post_init__(self) -> None:
        checkpoint_root(self.spark)

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def log_path(self) -> str:
        return f"{self.root}/processed"

    @property
    def report_path(self) -> str:
        return f"{self.root}/report"

    def report_state(self):
        """Inventory state whose rebuilds read this store's (already replaced) history."""
        from shelfwatch.streaming.inventory_state import InventoryState

        return InventoryState(self.spark, self.report_path, rows_source=self.rows)

    # ------------------------------------------------------------ reads

    def rows(self) -> DataFrame:
        """All rows with the file they came from."""
        base = self.base if self.base is not None else self.spark.createDataFrame([], HISTORY_SCHEMA)
        if _exists(self.spark, self.history_path):
            own = sinks.read_history_table(self.spark, self.history_path, STORED_SCHEMA)
            # A few runs a day: the stamps are few, and the base history stays where it is.
            newer = F.broadcast(own.select(STAMP).distinct())
            base = base.join(newer, STAMP, "left_anti").select(*HISTORY_COLUMNS)
            own = own.where(F.col("row_seq").isNotNull())
        else:
            own = self.spark.createDataFrame([], STORED_SCHEMA)
        return base.select(*HISTORY_COLUMNS).unionByName(own, allowMissingColumns=True)

    def history(self) -> DataFrame:
        return self.rows().select(*HISTORY_COLUMNS)

    def processed(self) -> DataFrame:
        if not _exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).drop("quarantine_file").where(F.col("line_no").isNotNull())

    # ------------------------------------------------------------ writes

    def initialize(self, follower=None) -> None:
        """Let ``follower`` take in the base history.

        The log gets an entry at the end.  Later calls then do nothing, and a
        call after a stop starts over.
        """
        if not self.processed().isEmpty():
            return
        if follower is not None:
            follower.handle_batch(self.rows(), 0)
        self.log(self.spark.createDataFrame([(None, None)], "file_path string, landed_at timestamp_ntz"), 0)

    def log(self, landings: DataFrame, batch_id: int) -> None:
        """Note landings (path, time) as done."""
        entries = landings.select(*sf.FILE_KEY, F.lit(batch_id).cast("long").alias("batch_id"))
        entries.write.mode("append").parquet(self.log_path)

    def next_batch(self) -> int:
        """Number of the first batch that is not logged; an interrupted batch keeps its number."""
        return (self.processed().agg(F.max("batch_id")).first()[0] or 0) + 1

    def _noted(self, stamps: DataFrame, batch_id: int) -> DataFrame:
        """Note which variants have rows in the runs that a batch is about to replace.

        Those that an interrupted run of the same batch noted are added.
        """
        first, last = stamps.agg(F.min(STAMP).cast("string"), F.max(STAMP).cast("string")).first()
        bounds = (F.lit(stamp).cast("timestamp_ntz") for stamp in (first, last))
        old = series.key_complete(self.rows().where(F.col(STAMP).between(*bounds)))
        replaced = old.join(stamps, STAMP, "left_semi").select(*KEY, STAMP).distinct()
        path = f"{self.root}/replaced/{batch_id}"
        if _exists(self.spark, path):
            replaced = replaced.unionByName(self.spark.read.schema(replaced.schema).parquet(path)).distinct()
        replaced = replaced.checkpoint(eager=True)
        replaced.write.mode("append").parquet(path)
        return replaced

    def pending(self, landed: DataFrame) -> DataFrame:
        """Used landings (latest version of each accepted path) not yet applied."""
        decided = sf.snapshot_discovery(landed, self.prefix)
        used = decided.where(F.col("accepted") & ~F.col("superseded")).select(*sf.FILE_KEY, STAMP)
        return used.join(self.processed().select(*sf.FILE_KEY), list(sf.FILE_KEY), "left_anti")

    def replace_runs(self, new_rows: DataFrame, stamps: DataFrame, batch_id: int, follower=None) -> DataFrame:
        """Store ``new_rows`` as the only rows of the runs in ``stamps``, then inform ``follower``.

        Returns the key and stamp of the observations that were there before.
        """
        replaced = self._noted(stamps, batch_id)
        emptied = stamps.join(new_rows.select(STAMP).distinct(), STAMP, "left_anti")
        sinks.write_history(new_rows.unionByName(emptied, allowMissingColumns=True), self.history_path)
        if follower is not None:
            follower.handle_batch(new_rows, batch_id, force_rebuild=replaced)
        return replaced

    def apply(self, landed: DataFrame, batch_id: int, follower=None) -> AppliedBatch | None:
        """Apply every pending landing among ``landed`` (all landings seen so far).

        ``follower`` is brought up to date before the batch is logged.  Returns
        the new rows and the observations whose old rows were replaced, or None
        when there was nothing to do.
        """
        todo = self.pending(landed).checkpoint(eager=True)
        if todo.isEmpty():
            return None
        stamps = todo.select(STAMP).distinct()
        # The files of the touched runs are parsed once; every later step
        # reads the stored result.
        records = stored(sf.typed_records(sf.parsed_records(landed, self.prefix, stamps)), "landed-records")
        new_rows = as_history_rows(sf.history_of_records(records))
        decided = sf.snapshot_discovery(landed, self.prefix).where(F.col("accepted") & ~F.col("superseded"))
        files = decided.join(stamps, STAMP, "left_semi").select("file_path").distinct()
        malformed = sf.malformed_of_records(records)
        sinks.write_quarantine(malformed.unionByName(files, allowMissingColumns=True), self.quarantine_path)
        replaced = self.replace_runs(new_rows, stamps, batch_id, follower)
        self.log(todo, batch_id)
        return AppliedBatch(new_rows=new_rows, replaced=replaced)


def _naive_micros(ts):
    """Microseconds of a naive timestamp since 1970-01-01 00:00, without time zones."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def landing_batches(landed: DataFrame, n_batches: int) -> list:
    """Cut-off landing times that split the landings into about ``n_batches`` runs.

    Computed from an approximate quantile sketch, so only ``n_batches``
    values reach the driver whatever the number of files.
    """
    probs = [i / n_batches for i in range(1, n_batches)] + [1.0]
    micros = _naive_micros(F.col("landed_at"))
    row = landed.agg(F.percentile_approx(micros, probs, 10_000).alias("q")).first()
    if row is None or row["q"] is None:
        return []
    return sorted(set(row["q"]))


def up_to(landed: DataFrame, cutoff_micros: int) -> DataFrame:
    """Landings visible at a cut-off given in microseconds since the epoch."""
    return landed.where(_naive_micros(F.col("landed_at")) <= F.lit(cutoff_micros))


class AttributeDimension:
    """Intervals of unchanged variant attributes, kept in step with a history store.

    The table lies in one of two folders.  A batch writes the other one in full
    and then logs it as the current one, so readers never see half a batch and
    a replayed batch gives the same table.
    """

    def __init__(self, store: HistoryStore):
        self.store, self.spark = store, store.spark
        self.root = f"{store.root}/attributes"

    def _merged(self) -> tuple[int, str] | None:
        """Number of the last merged batch and the greatest stamp seen so far."""
        if not _exists(self.spark, f"{self.root}/merged"):
            return None
        log = self.spark.read.schema("batch_id long, seen_to string").parquet(f"{self.root}/merged")
        row = log.agg(F.max(F.struct("batch_id", "seen_to")).alias("last"), F.max("seen_to").alias("seen_to")).first()
        return row["last"]["batch_id"], row["seen_to"]

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/version-{batch_id % 2}"

    def result(self) -> DataFrame:
        """The current table."""
        merged = self._merged()
        if merged is None:
            return intervals.variant_attribute_history(self.spark.createDataFrame([], HISTORY_SCHEMA))
        return self.spark.read.parquet(self._folder(merged[0]))

    def handle_batch(self, rows: DataFrame, batch_id: int, force_rebuild: DataFrame | None = None) -> None:
        """Merge a batch of history rows; ``force_rebuild`` lists observations that it replaces."""
        merged = self._merged()
        if merged is not None and merged[0] >= batch_id:
            return
        if merged is None:
            table = intervals.variant_attribute_history(rows)
        else:
            points = series.collapse_snapshot(rows)
            replaced = force_rebuild if force_rebuild is not None else points.select(*KEY, STAMP).limit(0)
            touched = points.select(STAMP).unionByName(replaced.select(STAMP))
            first = touched.agg(F.min(STAMP).cast("string")).first()[0]
            late = first is not None and first <= (merged[1] or "")
            observed = series.key_complete(self.store.rows()) if late else None
            table = intervals.merged_intervals(self.result(), points, replaced, observed)
        table.write.mode("overwrite").parquet(self._folder(batch_id))
        seen_to = rows.agg(F.max(STAMP).cast("string").alias("seen_to"))
        seen_to.select(F.lit(batch_id).cast("long").alias("batch_id"), "seen_to").write.mode("append").parquet(
            f"{self.root}/merged"
        )
