"""Near-duplicate documents by order min-hash.

A document is the sequence of its five-word shingles, each labelled with how
often it has occurred before.  A sketch entry takes the three shingles with the
smallest hash values and keeps them in text order, so two documents agree in an
entry only if the same shingles come in the same order.  Documents that agree
in an entry are candidates.  They are compared by aligning the two shingle
sequences within a band, and documents linked by the accepted pairs form a
group.  Each candidate first meets the best-connected document of its bucket.
Of those that remain apart, only pairs that have enough shingles in common with
other groups are compared, so the work grows with the documents and not with the
pairs of a bucket.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.llm.storage import stored
from shelfwatch.llm.textarrays import Texts, mix, shingle_hashes, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Entries of a sketch, and shingles in an entry.
ENTRIES, MINIMA = 12, 3
#: Numbers of 64 bits that tell which shingles a text has in common with others.
PARITY_WORDS = 8

_NONE = np.uint64(2**64 - 1)


def labelled(shingles: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Make the shingles of each text unique by mixing in their occurrence number."""
    keys = mix(shingles + mix(texts.astype(np.uint64), seed=3))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
    starts = np.flatnonzero(first)
    occurrence = np.empty(len(keys), dtype=np.uint64)
    occurrence[order] = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return mix(shingles + occurrence * np.uint64(0xA24BAED4963EE407))


def order_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sketch of each text, a row of ``ENTRIES`` hashes, from labelled shingles in text order.

    Every text has at least one shingle.
    """
    starts = np.cumsum(sizes) - sizes
    result = np.empty((len(sizes), ENTRIES), dtype=np.uint64)
    for entry in range(ENTRIES):
        values = mix(shingles, seed=100 + entry)
        places = []
        for _ in range(MINIMA):
            least = np.minimum.reduceat(values, starts)
            hits = np.flatnonzero(values == np.repeat(least, sizes))
            at = hits[np.searchsorted(hits, starts)]
            places.append(np.where(least == _NONE, starts, at))
            values[at] = _NONE
        total = np.full(len(sizes), entry, dtype=np.uint64)
        for column in np.sort(np.stack(places), axis=0):
            total = mix(total + shingles[column])
        result[:, entry] = total
    return result


def aligned_similarity(one: np.ndarray, two: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of shingles that two documents have in the same order, of all their shingles.

    Both arrays hold labelled shingles, unique within a document.  The longest
    common subsequence is then the longest rising run of matched positions.  A
    match farther off the diagonal than an accepted pair allows is left out.
    """
    _, at_one, at_two = np.intersect1d(one, two, assume_unique=True, return_indices=True)
    band = (len(one) + len(two)) * (1 - least) / (1 + least)
    near = np.abs(at_one - at_two) <= band
    places = at_two[near][np.argsort(at_one[near])]
    common = len(places)
    if common > 1 and (np.diff(places) < 0).any():
        tails: list[int] = []
        for place in places.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        common = len(tails)
    return common / (len(one) + len(two) - common)


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 128-bit content key of each text, its number of shingles, and all labelled shingles."""
    texts = Texts(batch.column("text"))
    starts, ends, owner = texts.words()
    words = texts.hashes(starts, ends)
    first = np.searchsorted(owner, np.arange(texts.count))
    place = mix((np.arange(len(words)) - first[owner]).astype(np.uint64))
    content = np.zeros((texts.count, 2), dtype=np.uint64)
    for k in range(2):
        np.add.at(content[:, k], owner, mix(words ^ place, seed=20 + k))
    shingles, of = shingle_hashes(words, owner, texts.count, SHINGLE_WORDS)
    return content, np.bincount(of, minlength=texts.count), labelled(shingles, of)


def _keys(content: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in content], pa.binary())


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``row, doc_id, content, shingles, sketch`` per document, stored on shared storage."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            content, sizes, shingles = _arrays(batch)
            filled = sizes > 0
            sketches = np.zeros((0, ENTRIES), np.uint64)
            if filled.any():
                sketches = order_sketches(shingles, sizes[filled])
            bounds = np.concatenate([[0], np.cumsum(filled) * ENTRIES]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(sizes)), pa.int64()),
                    batch.column("doc_id"),
                    _keys(content),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(sketches.ravel().view(np.int64))),
                ],
                names=["row", "doc_id", "content", "shingles", "sketch"],
            )
            row += len(sizes)

    schema = f"row long, doc_id {kind}, content binary, shingles long, sketch array<long>"
    return stored(docs.select("doc_id", "text").mapInArrow(sketch, schema), "document-sketches")


def _shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row, labels`` for the wanted documents: their labelled shingles, eight bytes each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            content, sizes, shingles = _arrays(batch)
            ends = np.cumsum(sizes)
            shingles = shingles.astype("<u8")
            labels = pa.array([shingles[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())
            found = pa.RecordBatch.from_arrays(
                [batch.column("row"), labels], names=["row", "labels"]
            )
            same = [a == b for a, b in zip(_keys(content).to_pylist(), batch.column("content").to_pylist())]
            yield found.filter(pa.array(same))

    named = wanted.select("row", F.col("doc_id").alias("wanted_id"), "content")
    texts = docs.select("doc_id", "text")
    joined = texts.join(named, texts["doc_id"].eqNullSafe(named["wanted_id"])).select("row", "content", "text")
    found = joined.mapInArrow(read, "row long, labels binary")
    return stored(found, "document-shingles").dropDuplicates(["row"])


def _verified(pairs: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose documents are similar enough."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, twos = batch.column("a_labels"), batch.column("b_labels")
            similar = [
                aligned_similarity(np.frombuffer(one.as_buffer(), "<u8"), np.frombuffer(two.as_buffer(), "<u8"), similarity)
                >= similarity
                for one, two in zip(ones, twos)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    ones = labels.join(pairs.select(F.col("a").alias("row")), "row", "left_semi").toDF("a", "a_labels")
    twos = labels.join(pairs.select(F.col("b").alias("row")), "row", "left_semi").toDF("b", "b_labels")
    joined = pairs.join(ones, "a").join(twos, "b")
    return joined.select("a", "b", "a_labels", "b_labels").mapInArrow(align, "a long, b long")


def _shared_shingles(labels: DataFrame, texts: DataFrame) -> DataFrame:
    """``row, shared, parity``: how many shingles of each text occur in a text of another group, and which.

    ``texts`` has ``row`` and ``group``; the shingles are told apart in full, so
    the count is exact.  Each of these shingles flips one bit of ``parity``.
    """

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = [np.frombuffer(text.as_buffer(), "<u8") for text in batch.column("labels")]
            at = pa.array(np.repeat(np.arange(len(parts)), [len(part) for part in parts]))
            shingles = pa.array(np.concatenate(parts).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(at), batch.column("group").take(at), shingles], names=["row", "group", "shingle"]
            )

    found = labels.join(texts, "row").select("row", "group", "labels").mapInArrow(single, "row long, group long, shingle long")
    found = stored(found, "open-shingles")
    groups = found.groupBy("shingle").agg(F.min("group").alias("first"), F.max("group").alias("last"))
    between = groups.where("first != last").select("shingle")
    place = F.pmod(F.xxhash64("shingle"), F.lit(64 * PARITY_WORDS)).cast("int")
    common = found.join(between, "shingle").select("row", place.alias("place"))
    parity = [F.expr(f"bit_xor(if(place div 64 = {word}, shiftleft(1L, place % 64), 0L))") for word in range(PARITY_WORDS)]
    return common.groupBy("row").agg(F.count("*").alias("shared"), F.array(*parity).alias("parity"))


def _still_possible(members: DataFrame, groups: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of a bucket's texts in different groups that may be similar enough.

    A text has at most ``shared`` shingles in common with a text of another
    group, which bounds the size of any similar one: with ``c`` common shingles
    the sizes add up to at most ``c * (1 + similarity) / similarity``.  An edited
    copy has many shingles of its own, so hardly a pair passes in which both
    texts are edited.  The longer text of a pair looks for the shorter one in
    narrow classes of size, so pairs out of bounds are never formed.

    Two texts differ at least in the shingles that only one group has and in one
    more for each bit in which their ``parity`` differs.  This leaves out a
    heavily edited copy beside the many copies that lack other shingles than it
    does.  No similar pair is lost.
    """
    found = members.join(groups.withColumnRenamed("node", "row"), "row", "left")
    found = found.select("bucket", "row", "shingles", F.coalesce("component", "row").alias("group"))
    several = found.groupBy("bucket").agg(F.min("group").alias("first"), F.max("group").alias("last")).where("first != last")
    found = stored(found.join(several.select("bucket"), "bucket"), "open-buckets")
    shared = _shared_shingles(labels, found.select("row", "group").distinct())
    most = F.col("shared") * F.lit((1 + similarity) / similarity) - F.col("shingles") + F.lit(1e-6)
    found = stored(found.join(shared, "row").withColumn("most", most), "open-buckets")

    def size_class(size: str | Column) -> Column:
        return F.floor(F.log(size) * 40)

    least, largest = F.greatest(F.ceil(F.col("shingles") * similarity - 1e-6), F.lit(1)), F.least("most", "shingles")
    longer = found.where(largest >= least).select(
        "bucket", F.explode(F.sequence(size_class(least), size_class(largest))).alias("class"),
        F.col("row").alias("a"), F.col("group").alias("a_group"), F.col("shingles").alias("a_size"), F.col("most").alias("a_most"),
        (F.col("shingles") - F.col("shared")).alias("a_own"), F.col("parity").alias("a_parity"),
    )
    shorter = found.where("most >= shingles").select(
        "bucket", size_class("shingles").alias("class"),
        F.col("row").alias("b"), F.col("group").alias("b_group"), F.col("shingles").alias("b_size"), F.col("most").alias("b_most"),
        (F.col("shingles") - F.col("shared")).alias("b_own"), F.col("parity").alias("b_parity"),
    )
    unlike = sum((F.bit_count(F.col("a_parity")[i].bitwiseXOR(F.col("b_parity")[i])) for i in range(PARITY_WORDS)), F.col("a_own") + F.col("b_own"))
    allowed = (F.col("a_size") + F.col("b_size")) * F.lit((1 - similarity) / (1 + similarity)) + F.lit(1e-6)
    pairs = longer.join(shorter, ["bucket", "class"]).where(
        "a_group != b_group and b_size <= a_most and a_size <= b_most and (a_size > b_size or (a_size = b_size and a > b))"
    ).where(unlike <= allowed)
    return pairs.select("a", "b").distinct()


def _bucket_members(texts: DataFrame, similarity: float) -> DataFrame:
    """``bucket, row, shingles, links`` for texts that share a sketch entry with another text of like length.

    A text lies in two neighbouring length classes, so any two texts whose
    lengths allow the similarity meet in one of them.  ``links`` is the number
    of texts met in all buckets.
    """
    step = F.floor(F.log("shingles") / F.log(F.lit(1 / similarity)))
    entries = texts.select("row", "shingles", F.posexplode("sketch").alias("entry", "value"), F.array(step, step + 1).alias("classes"))
    members = entries.select("row", "shingles", F.explode("classes").alias("class"), "entry", "value").select(
        F.xxhash64("entry", "value", "class").alias("bucket"), "row", "shingles"
    )
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "bucket-members")
    return members.join(members.groupBy("row").agg(F.sum("size").alias("links")), "row").drop("size")


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with its group of near copies.

    Returns ``row, doc_id, group_id, group_size, kept``.  ``group_id`` is the
    smallest ``doc_id`` of the group (null ids last) and that document stays.
    Of repeated rows exactly one stays.  Texts with the same words are copies
    of each other, also texts without words; a text of fewer than five words is
    one shingle.  An empty table gives an empty result; other columns play no
    part.

    Candidates come from agreeing sketch entries: two documents at the least
    similarity that counts share one with a probability above 99.9 %.
    """
    sketches = sketch_documents(docs)
    copies = sketches.groupBy("content").agg(F.min("row").alias("first_row"))
    texts = sketches.join(copies.select(F.col("first_row").alias("row")), "row")
    members = stored(_bucket_members(texts.where("shingles > 0"), similarity), "bucket-members")
    wanted = texts.join(members.select("row").distinct(), "row")
    labels = _shingles_of(docs, wanted)
    hubs = members.groupBy("bucket").agg(F.max(F.struct("links", -F.col("row"))).alias("hub"))
    hubs = hubs.select("bucket", (-F.col("hub")["col2"]).alias("hub"))
    to_hubs = members.join(hubs, "bucket").where("row != hub").select(F.col("row").alias("a"), F.col("hub").alias("b")).distinct()
    good = stored(_verified(to_hubs, labels, similarity), "near-copy-links")
    more = _verified(_still_possible(members, connected_components(good), labels, similarity), labels, similarity)
    groups = connected_components(good.union(stored(more, "near-copy-links")))
    groups = groups.withColumnsRenamed({"node": "first_row"})
    named = (
        sketches.join(copies, "content")
        .join(groups, "first_row", "left")
        .select("row", "doc_id", F.coalesce("component", "first_row").alias("group"))
    )
    named = stored(named, "near-copy-groups")
    stay = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    best = named.groupBy("group").agg(stay.alias("stays"), F.count("*").alias("group_size"))
    return named.join(best, "group").select(
        "row", "doc_id", F.col("stays.doc_id").alias("group_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept")
    )
