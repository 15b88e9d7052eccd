"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass, and the probability of a text is the product over its words.
Pieces never cross word borders, so each distinct word is scored once per task.

Training runs expectation maximisation on the word counts of at most
``training_documents`` texts per language: the expected piece counts of a
forward-backward pass give the next piece probabilities.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.textarrays import Texts, mix, text_slices

#: Label of texts without a letter.
UNDETERMINED = "und"
#: Texts per language that the piece probabilities are fitted on.
TRAINING_DOCUMENTS = 400

_WORD_START = "▁"
_LONGEST_RUN = 32
_UNKNOWN = 1
_UNKNOWN_PROBABILITY = 1e-7
_CACHED_WORDS = 200_000

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[ord("a") : ord("z") + 1] = True
_LETTERS[128:] = True


class Pieces:
    """The letter pieces of a vocabulary, found by the hash of their characters."""

    def __init__(self, pieces: Iterable[str]):
        kept = sorted({p for p in pieces if p.strip(_WORD_START).isalpha() and p == p.lower()})
        self.size = len(kept) + 2
        self.longest = max(map(len, kept), default=1)
        self.tables = []
        for length in range(1, self.longest + 1):
            ids = [i + 2 for i, p in enumerate(kept) if len(p) == length]
            codes = np.array([[ord(c) for c in kept[i - 2]] for i in ids], dtype=np.uint64).reshape(len(ids), length)
            keys = self._hash(codes)
            order = np.argsort(keys)
            self.tables.append((keys[order], np.array(ids, dtype=np.int32)[order]))

    @classmethod
    def from_model(cls, path: str) -> Pieces:
        """Read the pieces of a sentencepiece model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return cls(model.id_to_piece(list(range(model.get_piece_size()))))

    @staticmethod
    def _hash(codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes), dtype=np.uint64)
        for k in range(codes.shape[1]):
            total += mix(codes[:, k], seed=k)
        return total

    def lattice(self, words: list[str]) -> Lattice:
        """All pieces at all positions of the words; each word starts with the word mark."""
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        lengths = np.array([len(words[i]) + 1 for i in order], dtype=np.int64)
        width = int(lengths[0])
        codes = np.zeros((len(words), width), dtype=np.uint64)
        flat = np.frombuffer("".join(_WORD_START + words[i] for i in order).encode("utf-32-le"), dtype=np.uint32)
        codes[np.arange(width) < lengths[:, None]] = flat
        running = np.zeros_like(codes)
        found = []
        for length, (keys, ids) in enumerate(self.tables, 1):
            if length > width:
                break
            span = width - length + 1
            running[:, :span] += mix(codes[:, length - 1 :], seed=length - 1)
            here = np.zeros((len(words), span), dtype=np.int32)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, running[:, :span]), len(keys) - 1)
                here = np.where(keys[at] == running[:, :span], ids[at], 0).astype(np.int32)
            if length == 1:
                here[here == 0] = _UNKNOWN
            found.append(here)
        return Lattice(np.array(order), lengths, found)


@dataclass
class Lattice:
    """Piece numbers by length and start, for words in order of falling length."""

    order: np.ndarray
    lengths: np.ndarray
    found: list[np.ndarray]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of each word's beginnings; ``chances`` has a column per language."""
        width = int(self.lengths[0])
        ways = np.zeros((len(self.lengths), width + 1, chances.shape[1]))
        ways[:, 0] = 1.0
        for end in range(1, width + 1):
            rows = int(np.searchsorted(-self.lengths, -end, side="right"))
            for length in range(1, min(end, len(self.found)) + 1):
                ways[:rows, end] += ways[:rows, end - length] * chances[self.found[length - 1][:rows, end - length]]
        return ways

    def word_chances(self, chances: np.ndarray) -> np.ndarray:
        """Log-probability of each word, in the order in which the words were given."""
        ends = self.forward(chances)[np.arange(len(self.lengths)), self.lengths]
        result = np.empty_like(ends)
        result[self.order] = np.log(np.maximum(ends, 1e-300))
        return result

    def expected_counts(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each word counted ``weights`` times."""
        ways = self.forward(chances)[:, :, 0]
        width = int(self.lengths[0])
        rest = np.zeros_like(ways)
        rows = np.arange(len(self.lengths))
        rest[rows, self.lengths] = weights[self.order] / np.maximum(ways[rows, self.lengths], 1e-300)
        counts = np.zeros(len(chances))
        for start in range(width - 1, -1, -1):
            rows = int(np.searchsorted(-self.lengths, -(start + 1), side="right"))
            for length in range(1, min(width - start, len(self.found)) + 1):
                ids = self.found[length - 1][:rows, start]
                onward = chances[ids, 0] * rest[:rows, start + length]
                rest[:rows, start] += onward
                counts += np.bincount(ids, weights=onward * ways[:rows, start], minlength=len(counts))
        return counts


@dataclass
class LanguageModel:
    """Piece probabilities, one column per language."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray


def _parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Cut long runs of letters, with the number of the word that each part comes from."""
    parts, owner = [], []
    for i, word in enumerate(words):
        for start in range(0, len(word), _LONGEST_RUN):
            parts.append(word[start : start + _LONGEST_RUN])
            owner.append(i)
    return parts, np.array(owner, dtype=np.int64)


def fit_language_model(
    docs: DataFrame, pieces_path: str, training_documents: int = TRAINING_DOCUMENTS, rounds: int = 3
) -> LanguageModel:
    """Fit piece probabilities on texts with a known ``lang``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  Rows with a null text or
    language are ignored.  At most ``training_documents`` rows per language, in
    the order of a hash of their id, are used; only their word counts reach the
    driver.  Without any such row the model has no language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= training_documents)
    sample = known.select("doc_id", "lang", "text").join(
        F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]
    )
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counts = sample.select("lang", words.alias("word")).groupBy("lang", "word").count().toPandas()
    pieces = Pieces.from_model(pieces_path)
    languages = sorted(counts["lang"].unique())
    chances = np.zeros((pieces.size, len(languages)))
    for column, language in enumerate(languages):
        own = counts[counts["lang"] == language].sort_values("word")
        parts, owner = _parts(own["word"].tolist())
        weights = own["count"].to_numpy(dtype=float)[owner]
        lattice = pieces.lattice(parts)
        guess = np.full((pieces.size, 1), 1.0 / pieces.size)
        guess[0] = 0.0
        for _ in range(rounds):
            expected = lattice.expected_counts(guess, weights) + 0.01
            expected[0] = 0.0
            guess = np.maximum(expected / expected.sum(), _UNKNOWN_PROBABILITY)[:, None]
            guess[0], guess[_UNKNOWN] = 0.0, _UNKNOWN_PROBABILITY
        chances[:, column] = guess[:, 0]
    return LanguageModel(languages, pieces, chances)


class _WordScores:
    """Log-probabilities of the words seen so far, by their hash."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[int, int] = {}
        self.table = np.zeros((0, len(model.languages)))

    def look_up(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys, first, inverse = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.rows) + len(keys) > _CACHED_WORDS:
            self.rows, self.table = {}, self.table[:0]
        listed = keys.tolist()
        missing = [i for i, key in enumerate(listed) if key not in self.rows]
        if missing:
            raw = texts.data.tobytes()
            words = [raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in first[missing]]
            parts, owner = _parts(words)
            scores = np.zeros((len(words), self.table.shape[1]))
            for at in range(0, len(parts), 4_000):
                block = slice(at, at + 4_000)
                np.add.at(scores, owner[block], self.model.pieces.lattice(parts[block]).word_chances(self.model.chances))
            self.rows.update(zip((listed[i] for i in missing), range(len(self.table), len(self.table) + len(missing))))
            self.table = np.concatenate([self.table, scores])
        return self.table[np.array([self.rows[key] for key in listed], dtype=np.int64)][inverse]


def _has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def _judge(words: _WordScores, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of the most probable language of each text, -1 for none, and its share."""
    column = pc.fill_null(column, "")
    texts = Texts(pc.utf8_lower(column))
    starts, ends, owner = texts.runs(_LETTERS)
    count = len(words.model.languages)
    if not len(starts) or not count:
        return np.full(texts.count, -1), np.zeros(texts.count)
    each = words.look_up(texts, starts, ends)
    logs = np.stack([np.bincount(owner, weights=each[:, k], minlength=texts.count) for k in range(count)], axis=1)
    odds = np.exp(logs - logs.max(axis=1, keepdims=True))
    found = np.bincount(owner, minlength=texts.count) > 0
    plain = np.bincount(owner, weights=texts.data[starts] < 128, minlength=texts.count) > 0
    for i in np.flatnonzero(found & ~plain):
        found[i] = _has_letter(column[int(i)].as_py())
    return np.where(found, logs.argmax(axis=1), -1), np.where(found, 1.0 / odds.sum(axis=1), 0.0)


def score_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``.

    ``lang_pred`` is the most probable language of the whole text and ``score``
    its share among the model's languages.  A null, empty or letterless text,
    and every text under a model without languages, is ``und`` with score 0.
    Only ``text`` decides; other columns may be null and repeated rows stay
    repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordScores(shared.value)
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in text_slices(batches):
            best, share = _judge(words, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(share, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents, all columns kept, whose language is found with a score of at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordScores(shared.value)
        for batch in text_slices(batches):
            best, share = _judge(words, batch.column("text"))
            yield batch.filter(pa.array((best >= 0) & (share >= least)))

    return docs.mapInArrow(keep, docs.schema)


def default_pieces(folder: str | None = None) -> str:
    """Path of the piece vocabulary in a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
