"""Exact deduplication against an index of live text digests.

Texts are equal when they match after all spaces, tabs and line breaks are
removed.  Each Spark partition of the digests keeps a cuckoo filter over the
digests it holds.  A digest that the filter does not know is new; a hit is
verified against the stored keys of its bucket.  Digests can be deleted again,
and a full filter is rebuilt at twice the size from the stored keys.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SLOTS = 4
_MOVES = 200

#: What happens to a digest, in this order: kept from an earlier run, retired, newly arrived.
_LIVE, _RETIRED, _ARRIVED = 0, 1, 2


class DigestIndex:
    """Live digests with a value each, behind a cuckoo filter of 16-bit fingerprints."""

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.slots = array("H", bytes(2 * _SLOTS * buckets))
        self.content: dict[int, list[tuple[bytes, tuple]]] = {}

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        home = int.from_bytes(digest[2:10], "little") % self.buckets
        return mark, home, self._other(home, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % self.buckets)

    def _slot(self, bucket: int, mark: int) -> int | None:
        start = bucket * _SLOTS
        for at in range(start, start + _SLOTS):
            if self.slots[at] == mark:
                return at
        return None

    def _settle(self, mark: int, bucket: int, other: int) -> bool:
        """Store a fingerprint, moving others to their second bucket when both are full."""
        for place in (bucket, other):
            at = self._slot(place, 0)
            if at is not None:
                self.slots[at] = mark
                return True
        for move in range(_MOVES):
            at = other * _SLOTS + move % _SLOTS
            self.slots[at], mark = mark, self.slots[at]
            other = self._other(other, mark)
            free = self._slot(other, 0)
            if free is not None:
                self.slots[free] = mark
                return True
        return False

    def get(self, digest: bytes) -> tuple | None:
        mark, home, other = self._places(digest)
        if self._slot(home, mark) is None and self._slot(other, mark) is None:
            return None
        return next((value for key, value in self.content.get(home, ()) if key == digest), None)

    def put(self, digest: bytes, value: tuple) -> None:
        """Insert a digest, or replace the value of a live one."""
        known = self.get(digest) is not None
        mark, home, other = self._places(digest)
        keys = self.content.setdefault(home, [])
        if known:
            keys[next(i for i, (key, _) in enumerate(keys) if key == digest)] = (digest, value)
            return
        keys.append((digest, value))
        if not self._settle(mark, home, other):
            self._grow()

    def delete(self, digest: bytes) -> None:
        if self.get(digest) is None:
            return
        mark, home, other = self._places(digest)
        at = self._slot(home, mark)
        self.slots[self._slot(other, mark) if at is None else at] = 0
        self.content[home] = [(key, value) for key, value in self.content[home] if key != digest]

    def _grow(self) -> None:
        items, buckets = list(self.items()), self.buckets
        settled = False
        while not settled:
            buckets *= 2
            self._clear(buckets)
            settled = True
            for digest, value in items:
                mark, home, other = self._places(digest)
                self.content.setdefault(home, []).append((digest, value))
                settled = settled and self._settle(mark, home, other)

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        for keys in self.content.values():
            yield from keys


def text_digests(docs: DataFrame) -> DataFrame:
    """``row, doc_id, digest, chars`` for each document, stored on shared storage.

    ``row`` is unique even for repeated rows.  A null text counts as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            digests = [
                hashlib.sha256(text.as_buffer().to_pybytes().translate(None, _WHITE_SPACE)).digest() for text in texts
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(row, row + len(texts)), pa.int64()),
                    batch.column("doc_id"),
                    pa.array(digests, pa.binary()),
                    pc.utf8_length(texts).cast(pa.int64()),
                ],
                names=["row", "doc_id", "digest", "chars"],
            )
            row += len(texts)

    schema = f"row long, doc_id {kind}, digest binary, chars long"
    return stored(docs.select("doc_id", "text").mapInArrow(digest, schema), "text-digests")


def _better(one: tuple, two: tuple) -> tuple:
    """The longer text stays, then the smaller id; a null id comes last."""
    rank = lambda v: (-v[1], v[2] is None, v[2], v[3])
    return one if rank(one) <= rank(two) else two


def _indexed(entries: DataFrame) -> DataFrame:
    """Run each partition's entries through a digest index and return what is live at the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        schema = None
        for batch in batches:
            schema = batch.schema
            steps, digests, *values = (column.to_pylist() for column in batch.columns)
            for step, digest, *value in zip(steps, digests, *values):
                if step == _RETIRED:
                    index.delete(digest)
                    continue
                held, value = index.get(digest), tuple(value)
                if held is not None:
                    value = (held[0] + value[0], *_better(held, value)[1:])
                index.put(digest, value)
        if schema is not None:
            rows = [(_ARRIVED, digest, *value) for digest, value in index.items()]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema
            )

    return entries.mapInArrow(run, entries.schema)


def digest_groups(digests: DataFrame, live: DataFrame | None = None, retired: DataFrame | None = None) -> DataFrame:
    """One row per live digest: ``digest, copies, chars, keep_id, keep_row``.

    ``digests`` comes from ``text_digests``.  ``live`` is an earlier result of
    this function to extend, and ``retired`` holds digests to delete from it.
    Copies are merged within each input partition before the shuffle, so a text
    that makes up a third of the corpus reaches its task as one row per
    partition.
    """
    arrived = digests.select(
        F.lit(_ARRIVED).alias("step"),
        "digest",
        F.lit(1).cast("long").alias("copies"),
        "chars",
        F.col("doc_id").alias("keep_id"),
        F.col("row").alias("keep_row"),
    )
    entries = _indexed(arrived)
    if live is not None:
        entries = entries.unionByName(live.withColumn("step", F.lit(_LIVE)))
    if retired is not None:
        gone = retired.select(F.lit(_RETIRED).alias("step"), "digest")
        entries = entries.unionByName(gone, allowMissingColumns=True)
    dealt = entries.repartition("digest").sortWithinPartitions("step")
    return _indexed(dealt).drop("step")


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stays for its text.

    Returns ``row, doc_id, keep_id, group_size, kept, digest``.  Of equal texts
    the one with the most characters stays, then the smallest ``doc_id``; of
    repeated rows exactly one.  Null and blank texts are equal to each other.
    An empty table gives an empty result, and other columns play no part.
    """
    digests = text_digests(docs)
    groups = digest_groups(digests).select("digest", "keep_id", "keep_row", F.col("copies").alias("group_size"))
    return digests.join(groups, "digest").select(
        "row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest"
    )
