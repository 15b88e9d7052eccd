"""Near-duplicate passages between documents, found with compact windows.

The minimum hash of any passage is the smallest hash of its five-word shingles.
A Cartesian tree over the hashes of a text groups all passages that share the
same minimum into one window: it reaches from the shingle with that hash to the
next smaller hash on either side.  Only windows that can hold a passage of the
least length are kept, a few per hundred words.  Windows of different documents
with the same minimum are joined.  Where the joined windows of enough hash
functions overlap, the passage is cut out and its similarity is verified.

Five common words alone often stand in otherwise different texts.  So passages are
also grouped by their minima under several hash functions at once.  Texts that
share such a group share wording all along the passage, and a document that merely
holds some of the same words elsewhere does not come between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored
from shelfwatch.llm.textarrays import Texts, mix, shingle_hashes, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
LEAST_WORDS = 50
#: Hash functions, and how many of them have to agree on a passage.
FUNCTIONS, AGREEING = 4, 2
#: Hash functions whose minima are also taken together; each set is numbered after the single functions.
TOGETHER = ((0, 1, 2),)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each stretch of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def compact_windows(hashes: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Text number, first, central and last place of each window of at least ``least`` hashes.

    ``hashes`` holds the hashes of all texts in a row.  A window's centre is its
    smallest hash.  Where a text has the same hash several times, only its
    widest window is returned.
    """
    empty = np.zeros(0, dtype=np.int64)
    if len(hashes) < least:
        return empty, empty, empty, empty
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    minima = _sliding(hashes, least, np.minimum)
    minima = np.where(owner[: len(minima)] == owner[least - 1 :], minima, np.uint64(0))
    edge = np.zeros(least - 1, dtype=np.uint64)
    centres = np.flatnonzero(_sliding(np.concatenate([edge, minima, edge]), least, np.maximum) == hashes)
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    stack: list[tuple[int, int, int]] = []
    text = -1

    def close(until: int) -> None:
        value, first, centre = stack.pop()
        held = found.get((text, value))
        if until - first >= least and (held is None or held[2] - held[0] < until - 1 - first):
            found[text, value] = (first, centre, until - 1)

    for centre, value, of in zip(centres.tolist(), hashes[centres].tolist(), owner[centres].tolist()):
        if of != text:
            while stack:
                close(int(starts[text] + sizes[text]))
            text, first = of, int(starts[of])
        else:
            first = stack[-1][2] + 1 if stack else int(starts[text])
        while stack and stack[-1][0] >= value:
            first = stack[-1][1]
            close(centre)
        stack.append((value, first, centre))
    while stack:
        close(int(starts[text] + sizes[text]))
    if not found:
        return empty, empty, empty, empty
    texts = np.array([text for text, _ in found])
    first, centre, last = np.array(list(found.values())).T - starts[texts]
    return texts, first, centre, last


def joint_windows(functions: list[np.ndarray], sizes: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Text number, key, first, central and last place of the passages that agree in all their minima.

    ``functions`` holds the hashes of all texts in a row, once for each hash
    function.  Successive passages of ``least`` hashes with the same minima
    form one window; its key stands for these minima.  The centre is the
    smallest hash of the first function.
    """
    count = len(functions[0]) - least + 1
    if count < 1:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    places = _sliding(np.arange(len(owner)), least, lambda a, b: np.where(functions[0][a] <= functions[0][b], a, b))
    key = functions[0][places]
    for hashes in functions[1:]:
        key = mix(key) + _sliding(hashes, least, np.minimum)
    whole = owner[:count] == owner[least - 1 :]
    new = np.append(True, (key[1:] != key[:-1]) | (owner[1:count] != owner[: count - 1]))
    begins = np.flatnonzero(new & whole)
    ends = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole)
    texts = owner[begins]
    start = (np.cumsum(sizes) - sizes)[texts]
    return texts, key[begins], begins - start, places[begins] - start, ends + least - 1 - start


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts(column)
    starts, ends, owner = texts.words()
    shingles, of = shingle_hashes(texts.hashes(starts, ends), owner, texts.count, SHINGLE_WORDS)
    return shingles, np.bincount(of, minlength=texts.count)


def _windows(docs: DataFrame, least: int, similarity: float) -> DataFrame:
    """``doc_id, function, minimum, first, centre, last`` for all windows of all documents."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, sizes = _shingles(batch.column("text"))
            starts = np.cumsum(sizes) - sizes
            functions = [mix(shingles, seed=200 + function) for function in range(FUNCTIONS)]
            found = []
            for hashes in functions:
                texts, first, centre, last = compact_windows(hashes, sizes, int(least * similarity))
                found.append((texts, hashes[starts[texts] + centre], first, centre, last))
            found += [joint_windows([functions[f] for f in chosen], sizes, least) for chosen in TOGETHER]
            for function, (texts, minimum, *places) in enumerate(found):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(texts)),
                        pa.array(np.full(len(texts), function, np.int32)),
                        pa.array(minimum.astype(np.uint64).view(np.int64)),
                        *(pa.array(place.astype(np.int32)) for place in places),
                    ],
                    names=["doc_id", "function", "minimum", "first", "centre", "last"],
                )

    schema = f"doc_id {kind}, function int, minimum long, first int, centre int, last int"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _dense_stretches(matched: np.ndarray, centre: int, share: float) -> list[tuple[int, int]]:
    """The widest stretch around a place with at least this share of matches, and the one with most to spare."""
    gain = np.concatenate([[0.0], np.cumsum(matched - share)])
    before, after = gain[: centre + 1], gain[centre + 1 :]
    best_after = np.maximum.accumulate(after[::-1])[::-1]
    reach = np.searchsorted(-best_after, -before, side="right")
    widest = int(np.where(reach > 0, reach - np.arange(len(before)), -len(gain)).argmax())
    stretches = []
    for start, end in ((widest, centre + int(reach[widest])), (int(before.argmin()), centre + 1 + int(after.argmax()))):
        inside = np.flatnonzero(matched[start:end])
        if len(inside):
            stretches.append((start + int(inside[0]), start + int(inside[-1]) + 1))
    return stretches


def matching_passages(
    one: np.ndarray, two: np.ndarray, matches: np.ndarray, similarity: float, least: int
) -> list[tuple[int, int, int, int, float]]:
    """Verified passages of one document in another, as shingle places ``start, end`` in both.

    ``matches`` has a row ``function, first, centre, last, shift`` for each pair
    of joined windows: where they overlap in the first document, and how far
    the passage lies behind its place in the second one.  A match of several
    functions at once needs no other to agree with it.
    """
    matches = matches[np.argsort(matches[:, 1] - matches[:, 3], kind="stable")]
    slack = int(least * (1 - similarity)) + 1
    found: list[tuple[int, int, int, int, float]] = []
    for function, first, centre, last, shift in matches.tolist():
        if any(a <= centre < b and abs(a - c - shift) <= slack for a, b, c, _, _ in found):
            continue
        if function < FUNCTIONS:
            overlap = np.minimum(matches[:, 3], last) - np.maximum(matches[:, 1], first) + 1
            agree = (overlap >= least - slack) & (np.abs(matches[:, 4] - shift) <= slack)
            if len(np.unique(matches[agree, 0])) < AGREEING:
                continue
        passage = _passage_around(one, two, first, centre, last, shift, similarity, least)
        while passage and (0 < first == passage[0] or passage[1] == last + 1 < len(one)):
            # A window ends where a minimum changes, which may be within the passage.
            width = last - first + 1
            first, last = max(first - width, 0), min(last + width, len(one) - 1)
            wider = _passage_around(one, two, first, centre, last, shift, similarity, least)
            if wider is None or wider[1] - wider[0] <= passage[1] - passage[0]:
                break
            passage = wider
        if passage:
            found.append(passage)
    return found


def _passage_around(
    one: np.ndarray, two: np.ndarray, first: int, centre: int, last: int, shift: int, similarity: float, least: int
) -> tuple[int, int, int, int, float] | None:
    """The verified passage that holds ``centre`` and lies between ``first`` and ``last``, if there is one."""
    slack = int(least * (1 - similarity)) + 1
    low, high = max(first - shift - slack, 0), last - shift + slack + 1
    other = two[low:high]
    matched = np.isin(one[first : last + 1], other)
    for start, end in _dense_stretches(matched, centre - first, 2 * similarity / (1 + similarity)):
        start, end = first + start, first + end
        places = np.flatnonzero(np.isin(other, one[start:end])) + low
        places = places[(places + shift >= start - slack) & (places + shift < end + slack)]
        if end - start < least or not len(places):
            continue
        begin, stop = int(places[0]), int(places[-1]) + 1
        left, right = np.unique(one[start:end]), np.unique(two[begin:stop])
        common = len(np.intersect1d(left, right, assume_unique=True))
        share = common / (len(left) + len(right) - common)
        if share >= similarity:
            return start, end, begin, stop, share
    return None


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words that nearly repeat one of another document.

    Returns ``doc_id, first_word, last_word, other_id, other_first_word,
    other_last_word, similarity``.  Each passage is matched with the documents
    of the smallest id that share its minimum under one function, or its minima
    under several.  So a passage in very many documents gives a few rows for
    each of them and not all pairs among them.  Words
    count from 0.  ``similarity`` is the share of common five-word shingles.
    Rows with the same id are one document, and rows without an id are left
    out.  Null, empty and short texts have no passages; other columns are
    ignored.
    """
    least = least_words - SHINGLE_WORDS + 1
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    places = ["first", "centre", "last"]
    earliest = F.min(F.struct("doc_id", *places)).over(Window.partitionBy("function", "minimum"))
    joined = _windows(docs, least, similarity).withColumn("other", earliest).where("doc_id != other.doc_id")
    shift = F.col("centre") - F.col("other.centre")
    joined = joined.withColumn("other_id", F.col("other.doc_id")).withColumn("shift", shift)
    match = F.array(
        "function",
        F.greatest("first", F.col("other.first") + F.col("shift")),
        "centre",
        F.least("last", F.col("other.last") + F.col("shift")),
        "shift",
    )
    functions = F.bit_or(F.expr("shiftleft(1, function)"))
    pairs = (
        joined.groupBy("doc_id", "other_id")
        .agg(F.collect_list(match).alias("matches"), functions.alias("functions"))
        .where((F.bit_count("functions") >= AGREEING) | (F.col("functions") >= 1 << FUNCTIONS))
        .select("doc_id", "other_id", F.flatten("matches").alias("matches"))
    )
    pairs = stored(pairs, "passage-candidates")
    wanted = pairs.select("doc_id").union(pairs.select("other_id")).distinct()
    texts = stored(_shingle_table(docs.join(wanted, "doc_id", "left_semi")), "passage-shingles")
    texts = texts.dropDuplicates(["doc_id"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "first_word", "last_word", "other_id", "other_first_word", "other_last_word", "similarity"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids = zip(*(batch.column(name).to_pylist() for name in ("doc_id", "other_id")))
            for k, (doc_id, other_id) in enumerate(ids):
                one, two = (np.frombuffer(batch.column(n)[k].as_buffer(), "<u4") for n in ("shingles", "other_shingles"))
                matches = batch.column("matches")[k].values.to_numpy(zero_copy_only=False).reshape(-1, 5)
                for a, b, c, d, share in matching_passages(one, two, matches, similarity, least):
                    more = SHINGLE_WORDS - 2
                    rows.append((doc_id, a, b + more, other_id, c, d + more, share))
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64()]
            types = [*types, *types, pa.float64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    both = pairs.join(texts, "doc_id").join(texts.toDF("other_id", "other_shingles"), "other_id")
    types = [kind, "long", "long", kind, "long", "long", "double"]
    return both.select("doc_id", "other_id", "matches", "shingles", "other_shingles").mapInArrow(
        verify, ", ".join(f"{n} {t}" for n, t in zip(names, types))
    )


def _shingle_table(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles``: each document's shingle hashes, four bytes each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, sizes = _shingles(batch.column("text"))
            ends = np.cumsum(sizes)
            small = (shingles >> np.uint64(32)).astype("<u4")
            rows = [small[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], names=["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(read, f"doc_id {kind}, shingles binary")
