"""Pack documents into training sequences, keeping their order.

The documents of a partition form one run of tokens.  Cuts may fall at the end
of a document, at the end of a sentence and, inside very long sentences, at
regular distances.  Dynamic programming picks the cuts with the least padding
plus penalties for documents cut in two.  The best predecessor of a cut is the
minimum over a sliding window of earlier cuts, kept in a monotone queue, so the
work is proportional to the number of possible cuts.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfwatch.llm.textarrays import text_slices
from shelfwatch.llm.tokens import TextTokenizer

SEQUENCE_TOKENS = 4096
#: Id written after each document.
SEPARATOR = 2
#: Cost of a cut, in tokens of padding: after a sentence, and within one.
SENTENCE_CUT, INNER_CUT = 8, 64
#: Distance of the possible cuts within a long sentence.
_INNER_STEP = 256
#: Tokens that are planned together; the last sequence of a plan starts the next one.
_PLANNED_TOKENS = 1 << 20


def possible_cuts(ids: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token positions at which a document may end a sequence, and their penalties.

    ``ids`` ends with the separator, whose position is free.
    """
    ends = np.flatnonzero(sentence_end[ids[:-1]]) + 1
    ends = ends[ends < len(ids) - 1]
    bounds = np.concatenate([[0], ends, [len(ids)]])
    gaps = np.diff(bounds)
    inner = [np.arange(bounds[i] + _INNER_STEP, bounds[i + 1], _INNER_STEP) for i in np.flatnonzero(gaps > _INNER_STEP)]
    inner = np.concatenate(inner) if inner else np.zeros(0, np.int64)
    cuts = np.concatenate([ends, inner, [len(ids)]])
    costs = np.concatenate([np.full(len(ends), SENTENCE_CUT), np.full(len(inner), INNER_CUT), [0]])
    order = np.argsort(cuts, kind="stable")
    return cuts[order], costs[order]


def best_cuts(cuts: list[int], costs: list[int], most: int) -> list[int]:
    """The positions that end a sequence, given possible ones that rise from above 0.

    Minimises, over all ways to cut, the padding up to ``most`` tokens plus the
    costs of the cuts used.  The last position always ends a sequence.
    Successive positions are at most ``most`` apart.
    """
    places, values, previous = [0, *cuts], [0], [0]
    window = deque([(0, 0)])
    for k in range(1, len(places)):
        place = places[k]
        while places[window[0][1]] < place - most:
            window.popleft()
        least, source = window[0]
        value = least + most - place + costs[k - 1]
        values.append(value)
        previous.append(source)
        key = value + place
        while window and window[-1][0] >= key:
            window.pop()
        window.append((key, k))
    chosen, k = [], len(places) - 1
    while k:
        chosen.append(places[k])
        k = previous[k]
    return chosen[::-1]


def _tail_sizes(size: int) -> list[int]:
    """Cut a short last sequence into powers of two, largest first, down to 64 tokens."""
    sizes = []
    while size >= 128 and size & (size - 1):
        part = 1 << (size.bit_length() - 1)
        sizes.append(part)
        size -= part
    return [*sizes, size]


class _Packer:
    """Sequences over a run of documents, planned in stretches of bounded length."""

    def __init__(self, most: int, first_sequence: int):
        self.most, self.sequence = most, first_sequence
        self.docs: list[tuple[object, int, np.ndarray, int]] = []  # id, start, ids from there on, all its tokens
        self.cuts: list[np.ndarray] = []
        self.costs: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: object, ids: np.ndarray, sentence_end: np.ndarray) -> None:
        cuts, costs = possible_cuts(ids, sentence_end)
        self.docs.append((doc_id, 0, ids, len(ids)))
        self.cuts.append(cuts + self.size)
        self.costs.append(costs)
        self.size += len(ids)

    def plan(self, last: bool) -> Iterator[tuple]:
        """Pieces of the finished sequences; the rest stays for the next plan unless this is the last."""
        if not self.size:
            return
        cuts, costs = np.concatenate(self.cuts), np.concatenate(self.costs)
        ends = best_cuts(cuts.tolist(), costs.tolist(), self.most)
        if last:
            start = ends[-2] if len(ends) > 1 else 0
            ends = [*ends[:-1], *(start + np.cumsum(_tail_sizes(ends[-1] - start))).tolist()]
        else:
            ends = ends[:-1]
        done = ends[-1] if ends else 0
        at = turn = begun = 0
        rest = []
        for doc_id, start, ids, tokens in self.docs:
            taken = 0
            while taken < len(ids) and at < done:
                piece = ids[taken : taken + ends[turn] - at]
                checksum = zlib.crc32(np.ascontiguousarray(piece, dtype="<u4").tobytes())
                yield doc_id, start + taken, len(piece), checksum, tokens, self.sequence, at - begun
                taken, at = taken + len(piece), at + len(piece)
                if at == ends[turn]:
                    turn, begun, self.sequence = turn + 1, at, self.sequence + 1
            if taken < len(ids):
                rest.append((doc_id, start + taken, ids[taken:], tokens))
        keep = cuts > done
        self.docs, self.cuts, self.costs = rest, [cuts[keep] - done], [costs[keep]]
        self.size -= done


def pack_documents(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document into sequences of at most ``most`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``ids_crc32`` of the piece's ids as little-endian 32-bit
    integers, ``doc_tokens``, ``sequence_id`` and the ``offset`` within the
    sequence.  Each document ends with a separator id, so a null or empty text
    is a piece of one token.  Pieces follow each other without a gap and each
    token lies in exactly one piece.  Repeated rows are packed as often as they
    occur, an empty table gives no pieces, and other columns are ignored.

    Every input partition is packed on its own, without a shuffle.  Its last
    sequence is cut into powers of two, which need no padding, down to a rest
    of fewer than 128 tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        sentence_end = tokenizer.sentence_ends()
        packer = _Packer(most, TaskContext.get().partitionId() << 32)
        id_type = None

        def rows(last: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.plan(last))) or [[]] * len(names)
            types = [id_type, *[pa.int64()] * (len(names) - 1)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in text_slices(batches):
            id_type = batch.column("doc_id").type
            ids, sizes = tokenizer.encode(batch.column("text"))
            ends = np.cumsum(sizes)
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), ends - sizes, ends):
                packer.add(doc_id, np.append(ids[start:end], np.uint32(SEPARATOR)), sentence_end)
                if packer.size >= _PLANNED_TOKENS:
                    yield rows(last=False)
        if id_type is not None:
            yield rows(last=True)

    schema = f"doc_id {kind}, " + ", ".join(f"{name} long" for name in names[1:])
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


_TOKENIZERS: dict[str, TextTokenizer] = {}


def _tokenizer(path: str) -> TextTokenizer:
    """The process's tokenizer for a file, with the words it has seen in earlier tasks."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = TextTokenizer(path)
    return _TOKENIZERS[path]


def default_tokenizer(folder: str | None = None) -> str:
    """Path of the word tokenizer in a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
