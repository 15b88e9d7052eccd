"""Hard negatives for contrastive training, from exact integer scores.

Anchors and candidates are cut into blocks.  A task multiplies one block of
anchors with one block of candidates and keeps only each anchor's best rows.
Such short lists merge like heaps: the best of a whole table are the best among
the lists of its blocks.

The products are Strassen's: seven half-size products replace eight.  All
additions are exact integer ones, odd sizes are padded with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint_root

#: Vectors of one block.
BLOCK = 8192
#: Anchors whose scores with a block a task holds at once.
_STRIP = 256
#: Sides up to which matrices are multiplied directly.
_LEAF = 64

_LONG = "array<long>"


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer product; in floating point where every partial sum is exact there."""
    if a.size and b.size:
        largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
        if largest < 2**53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices (modulo 2**64, as integer arithmetic wraps)."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return _direct(a, b)
    padded = [(n + 1) // 2 for n in (rows, inner, columns)]
    a = np.pad(a, ((0, 2 * padded[0] - rows), (0, 2 * padded[1] - inner)))
    b = np.pad(b, ((0, 2 * padded[1] - inner), (0, 2 * padded[2] - columns)))
    r, k, c = padded
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * r, 2 * c), dtype=np.int64)
    product[:r, :c] = m1 + m4 - m5 + m7
    product[:r, c:] = m3 + m5
    product[r:, :c] = m2 + m4
    product[r:, c:] = m1 - m2 + m3 + m6
    return product[:rows, :columns]


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of the ``count`` highest allowed scores of each row; of equal ones the first column."""
    lowest = np.iinfo(np.int64).min
    rows = np.flatnonzero(allowed.any(axis=1))
    held, allowed = np.where(allowed[rows], scores[rows], lowest), allowed[rows]
    for _ in range(count):
        if not len(rows):
            return
        column = held.argmax(axis=1)
        at = np.arange(len(rows))
        found = allowed[at, column]
        yield rows[found], column[found]
        held[at, column], allowed[at, column] = lowest, False
        going_on = allowed.any(axis=1)
        rows, held, allowed = rows[going_on], held[going_on], allowed[going_on]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(sizes), int(sizes.max(initial=1))), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _ranked(df: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The best ``count`` rows of each group, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _block_pairs(anchors: DataFrame, candidates: DataFrame, block: int):
    """Both sides grouped so that each block of anchors meets each block of candidates once.

    The anchors' columns get names of their own.  Both sides stem from one
    table, and Spark may drop columns of the second side if it can't tell them apart.
    """

    def spread(df: DataFrame, own: str, others: str, own_blocks: int, other_blocks: int) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        return df.withColumn(own, number).withColumn(others, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    a, c = (-(-df.count() // block) or 1 for df in (anchors, candidates))
    left = spread(anchors, "anchor_block", "candidate_block", a, c)
    right = spread(candidates, "candidate_block", "anchor_block", c, a)
    left = left.withColumnsRenamed({name: f"own_{name}" for name in ("vec_id", "label", "vector")})
    keys = ["anchor_block", "candidate_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector with each component x as floor(256 * x).

    Rows with a null label, a null vector or a component that is null, infinite
    or not a number are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")).cast("long"))
    known = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    return known.select("vec_id", "label", whole.alias("vector"))


def _positives(anchors: DataFrame, vectors: DataFrame, count: int, block: int) -> DataFrame:
    """Each anchor's best rows of its own label: ``anchor_id``, ``positive_id``, ``positive_score``."""

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        a, b = _same_width(_matrix(left["own_vector"]), _matrix(right["vector"]))
        labels, of_right = left["own_label"].to_numpy(), right["label"].to_numpy()
        ids, right_ids = left["own_vec_id"].to_numpy(), right["vec_id"].to_numpy()
        found: list[tuple] = []
        for label in np.unique(labels):
            same = np.flatnonzero(of_right == label)
            mine = np.flatnonzero(labels == label)
            for start in range(0, len(mine) if len(same) else 0, _STRIP):
                strip = mine[start : start + _STRIP]
                scores = strassen(a[strip], b[same].T)
                others = ids[strip][:, None] != right_ids[same]
                for row, column in _best(scores, others, count):
                    found.append((ids[strip[row]], right_ids[same[column]], scores[row, column]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["anchor_id", "positive_id", "positive_score"])

    pairs = _block_pairs(anchors, vectors, block).applyInArrow(
        match, "anchor_id long, positive_id long, positive_score long"
    )
    return _ranked(pairs, ["anchor_id"], "positive_score", "positive_id", count).drop("rank")


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    block: int = BLOCK,
) -> DataFrame:
    """For each anchor and positive, rows of other labels that score nearly as high as the positive.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor``, a
    condition on the first two, picks the anchors.  A score is the inner product of two vectors after
    ``integer_vectors``.  An anchor's positives are its ``positives`` best other
    rows of the same label.  The result has the ``negatives`` best rows of other
    labels with a score from ``lowest`` to ``highest`` percent of the
    positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.  Of equal scores
    the smaller ``vec_id`` comes first; fewer rows are returned where there are
    no more.

    Rows that ``integer_vectors`` leaves out take no part.  A shorter vector
    counts as filled up with zeros.  Of rows with the same ``vec_id`` one is
    used.  An empty table gives an empty result; other columns are ignored.
    Every anchor is compared with every row, a block with a block at a time.
    """
    checkpoint_root(embeddings.sparkSession)
    order = Window.partitionBy("vec_id").orderBy("label", "vector")
    vectors = integer_vectors(embeddings).withColumn("copy", F.row_number().over(order)).where("copy = 1")
    vectors = vectors.select("vec_id", "label", "vector").checkpoint()
    anchors = vectors.where(is_anchor)
    found = _positives(anchors, vectors, positives, block)
    of_anchor = found.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives")
    )
    searching = (
        anchors.join(of_anchor, F.col("vec_id") == F.col("anchor_id"))
        .select("vec_id", "label", "vector", F.col("positives.positive_id").cast(_LONG).alias("positive_ids"),
                F.col("positives.positive_score").cast(_LONG).alias("positive_scores"))
        .checkpoint()
    )

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        a, b = _same_width(_matrix(left["own_vector"]), _matrix(right["vector"]))
        labels, of_right = left["own_label"].to_numpy(), right["label"].to_numpy()
        ids, right_ids = left["own_vec_id"].to_numpy(), right["vec_id"].to_numpy()
        listed = left["positive_ids"].combine_chunks()
        many = np.diff(listed.offsets.to_numpy())
        positive_ids, positive_scores = _matrix(left["positive_ids"]), _matrix(left["positive_scores"])
        found: list[tuple] = []
        for start in range(0, len(ids) if len(right_ids) else 0, _STRIP):
            strip = slice(start, start + _STRIP)
            scores = strassen(a[strip], b.T)
            others = labels[strip][:, None] != of_right
            for k in range(positive_ids.shape[1]):
                goal = positive_scores[strip, k][:, None]
                inside = others & (lowest * goal <= 100 * scores) & (100 * scores <= highest * goal)
                inside &= (many[strip] > k)[:, None]
                for row, column in _best(scores, inside, negatives):
                    at = start + row
                    found.append(
                        (ids[at], positive_ids[at, k], right_ids[column], positive_scores[at, k], scores[row, column])
                    )
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table(columns, names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    pairs = _block_pairs(searching, vectors, block).applyInArrow(
        match, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    ranked = _ranked(pairs, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
