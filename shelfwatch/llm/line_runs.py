"""Delete runs of lines that occurred earlier in the corpus.

Winnowing picks the line with the smallest hash of every window of successive
lines as a fingerprint.  Equal windows have the same smallest line, so a run that
occurs twice has a fingerprint in common wherever it stands.  Fingerprints that
occur once in the corpus are dropped, which ends the search for most lines.  The
others are joined with the first place where the lines around them stood, the
matches are extended both ways to whole runs, and the later copies are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored
from shelfwatch.llm.textarrays import Texts, mix, text_slices

#: Successive lines of a window; shorter repeated runs stay.
WINDOW_LINES = 2
#: A single line of this many words is a run of its own.
LONG_LINE_WORDS = 50


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Place of the smallest hash of each window, the last one of equals."""
    if len(hashes) < window:
        return np.zeros(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.arange(len(views)) + window - 1 - views.argmin(axis=1)


def _worded_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text number and number of words of every line, lines without a word included."""
    starts, ends, owner = texts.lines()
    words = texts.words()[0]
    return starts, ends, owner, np.searchsorted(words, ends) - np.searchsorted(words, starts)


def _fingerprints(docs: DataFrame, window: int, long_line: int) -> DataFrame:
    """``doc_id, content, mark, first, span, windows``: a row for each fingerprint.

    ``windows`` holds hashes of the successive windows of ``span`` lines that
    share the fingerprint ``mark``; the first of them starts at line ``first``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = Texts(batch.column("text"))
            starts, ends, owner, words = _worded_lines(texts)
            filled = words > 0
            lines, owner, words = texts.hashes(starts[filled], ends[filled]), owner[filled], words[filled]
            sizes = np.bincount(owner, minlength=texts.count)
            place = np.arange(len(lines)) - (np.cumsum(sizes) - sizes)[owner]

            minima = window_minima(lines, window)
            whole = np.flatnonzero(owner[: len(minima)] == owner[window - 1 :]) if len(minima) else minima
            sums = sum((mix(lines[whole + k], seed=5 + k) for k in range(window)), np.zeros(len(whole), np.uint64))
            heads = np.flatnonzero(np.append(True, np.diff(minima[whole]) != 0)[: len(whole)])
            alone = np.flatnonzero(words >= long_line)
            at = np.concatenate([whole[heads], alone])
            cuts = np.concatenate([heads, len(whole) + np.arange(len(alone) + 1)])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name).take(pa.array(owner[at])) for name in ("doc_id", "content")),
                    pa.array(lines[np.concatenate([minima[whole[heads]], alone])].view(np.int64)),
                    pa.array(place[at].astype(np.int32)),
                    pa.array(np.repeat([window, 1], [len(heads), len(alone)]).astype(np.int32)),
                    pa.ListArray.from_arrays(
                        pa.array(cuts.astype(np.int32)),
                        pa.array(np.concatenate([sums, mix(lines[alone], seed=4)]).view(np.int64)),
                    ),
                ],
                names=["doc_id", "content", "mark", "first", "span", "windows"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, content long, mark long, first int, span int, windows array<long>"
    return stored(docs.mapInArrow(read, schema), "line-fingerprints")


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("content"), "text")


def repeated_runs(docs: DataFrame, window: int = WINDOW_LINES, long_line: int = LONG_LINE_WORDS) -> DataFrame:
    """Later copies of runs of at least ``window`` lines, or of one line of ``long_line`` words.

    Returns ``doc_id, content, first_line, last_line, other_id, other_line``:
    where the copy stands, and where its lines stood first.  A run whose parts
    stood first in different places gives a row for each; such rows may overlap.
    Lines count from 0 and leave out lines without a word.  Documents come in
    the order of their ids, those without an id last.  Repeats within a document
    count too, but never lines of the first copy itself.

    Rows with the same id and text are one document; ``content``, a hash of the
    text, tells apart texts with the same id.  Null and empty texts have no lines.
    """
    prints = _fingerprints(_documents(docs), window, long_line)
    recurring = prints.groupBy("mark").agg(F.count("*").alias("times")).where("times > 1").select("mark")
    windows = prints.join(recurring, "mark").select(
        "doc_id", "content", "mark", "first", "span", F.posexplode("windows").alias("step", "window")
    )
    windows = windows.select("doc_id", "content", "mark", "window", "span", (F.col("first") + F.col("step")).alias("place"))
    windows = stored(windows, "recurring-lines")

    key = ["mark", "window"]
    here = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content", "place")
    earliest = windows.groupBy(*key).agg(F.min(here).alias("at"), F.count("*").alias("times")).where("times > 1")
    same_text = F.col("doc_id").eqNullSafe(F.col("at.doc_id")) & (F.col("content") == F.col("at.content"))
    behind = F.when(same_text, F.greatest("place", F.col("at.place") + F.col("span"))).otherwise(F.col("place"))
    later = (
        windows.join(earliest, key)
        .where(~same_text | (F.col("place") != F.col("at.place")))
        .select(
            "doc_id",
            "content",
            behind.alias("first_line"),
            (F.col("place") + F.col("span") - 1).alias("last_line"),
            F.col("at.doc_id").alias("other_id"),
            F.col("at.content").alias("other_content"),
            (F.col("place") - F.col("at.place")).alias("shift"),
        )
        .where("first_line <= last_line")
    )

    run = ["doc_id", "content", "other_id", "other_content", "shift"]
    along = Window.partitionBy(*run).orderBy("first_line", "last_line")
    reached = F.max("last_line").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_line") > reached + 1, F.lit(True)).cast("int")
    runs = later.withColumn("begins", begins).withColumn("number", F.sum("begins").over(along))
    runs = runs.groupBy(*run, "number").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
    other_line = (F.col("first_line") - F.col("shift")).alias("other_line")
    return runs.select("doc_id", "content", "first_line", "last_line", "other_id", other_line)


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES, long_line: int = LONG_LINE_WORDS) -> DataFrame:
    """One row per input row: ``doc_id, text, n_lines, n_deleted`` without later repeated runs.

    ``n_lines`` counts lines with a word, of which ``n_deleted`` are gone.  All
    other lines stay as they are, blank ones too, and every deleted line still
    stands where it occurred first.  A text that loses nothing comes back
    unchanged, also null.  An empty table gives an empty result and other
    columns are ignored.
    """
    runs = repeated_runs(docs, window, long_line)
    gone = runs.groupBy(F.col("doc_id").alias("run_id"), F.col("content").alias("run_content")).agg(
        F.flatten(F.collect_set(F.array("first_line", "last_line"))).alias("gone")
    )
    texts = _documents(docs)
    joined = texts.join(gone, texts["doc_id"].eqNullSafe(gone["run_id"]) & (F.col("content") == F.col("run_content")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = Texts(batch.column("text"))
            starts, ends, owner, words = _worded_lines(texts)
            n_lines = np.bincount(owner[words > 0], minlength=texts.count)
            bounds = np.searchsorted(owner, np.arange(texts.count + 1))
            kept, n_deleted = batch.column("text").to_pylist(), np.zeros(texts.count, np.int64)
            for k in np.flatnonzero(batch.column("gone").is_valid().to_numpy(zero_copy_only=False)).tolist():
                own = slice(bounds[k], bounds[k + 1])
                spans = batch.column("gone")[k].values.to_numpy().reshape(-1, 2)
                edges = np.zeros(n_lines[k] + 1, np.int64)
                np.add.at(edges, spans[:, 0], 1)
                np.add.at(edges, spans[:, 1] + 1, -1)
                deleted = np.cumsum(edges[:-1]) > 0
                stays = np.ones(bounds[k + 1] - bounds[k], bool)
                stays[np.flatnonzero(words[own] > 0)[deleted]] = False
                left = zip(starts[own][stays].tolist(), ends[own][stays].tolist())
                kept[k] = b"\n".join(texts.data[a:b].tobytes() for a, b in left).decode()
                n_deleted[k] = deleted.sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(n_lines.astype(np.int32)), pa.array(n_deleted.astype(np.int32))],
                names=["doc_id", "text", "n_lines", "n_deleted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "gone").mapInArrow(cut, f"doc_id {kind}, text string, n_lines int, n_deleted int")
