"""Toxicity of documents by a weighted finite-state grammar of clauses.

A word alone says little: an insult may be denied, or quoted from someone else.
So three small transducers read a clause one after the other, and their
composition reads it in a single pass:

1. *scope* marks what follows a negation or a verb of speech,
2. *address* joins an attack with the person it is aimed at,
3. *verdict* names the clause: what kind of attack, aimed or not, and meant or
   only denied or reported.

Labelled documents teach two things: the weights of the clause kinds, and the
stems of further insults, so that other languages and new words are covered.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored
from shelfwatch.llm.textarrays import text_slices

#: Labelled documents that the model is fitted on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8000
#: Documents scored from here on count as toxic.
TOXIC = 0.5

INSULTS = (
    "bastard clown coward cretin degenerate disgusting dumb dumbass fool freak garbage idiot idiotic imbecile jerk "
    "liar loser lunatic moron moronic parasite pathetic pig repulsive scum stupid trash ugly vermin worthless wretch"
)
THREATS = "beat burn choke crush destroy hang hurt kill murder punch shoot slap stab strangle"
TARGETS = "he her him his she their them they you your yours yourself"
NEGATIONS = "ain't aren't cannot can't didn't doesn't don't isn't never no not wasn't won't"
SPEECH = "alleged alleges called calls claimed claims quoted quotes said says shouted told wrote"

_TAGS = {"insult": INSULTS, "threat": THREATS, "target": TARGETS, "negation": NEGATIONS, "speech": SPEECH}
_TAG = {word: tag for tag, words in _TAGS.items() for word in words.split()}
_TAG |= {f"{word}s": "insult" for word in INSULTS.split() if f"{word}s" not in _TAG}
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]+")

#: Letters of a learned stem.
_STEM = range(4, 9)
#: Different words that must stand before a learned stem in toxic documents; copies of a text count once.
_STEM_CONTEXTS = 5
#: How much more frequent a learned stem must be in toxic documents than in others.
_STEM_ODDS = 50


class Transducer:
    """A finite-state transducer: each symbol read moves the state and writes one symbol.

    ``moves`` maps (state, symbol) to (next state, symbol written).  What it
    doesn't list keeps the state and passes the symbol on.
    """

    def __init__(self, start: str | tuple, moves: dict):
        self.start, self.moves = start, moves

    def step(self, state: str | tuple, symbol: str) -> tuple[str | tuple, str]:
        return self.moves.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, symbols: tuple[str, ...]) -> Transducer:
        """The transducer that reads ``symbols`` as this one followed by ``other`` does."""
        start = (self.start, other.start)
        moves, unseen, seen = {}, [start], {start}
        while unseen:
            state = unseen.pop()
            for symbol in symbols:
                own, middle = self.step(state[0], symbol)
                others, written = other.step(state[1], middle)
                moves[state, symbol] = ((own, others), written)
                if (own, others) not in seen:
                    seen.add((own, others))
                    unseen.append((own, others))
        return Transducer(start, moves)

    def read(self, symbols: list[str]) -> str:
        """The last symbol written."""
        state, written = self.start, ""
        for symbol in symbols:
            state, written = self.step(state, symbol)
        return written


def _scope() -> Transducer:
    """Attacks after a negation are denied, those after a verb of speech reported."""
    moves = {("meant", "negation"): ("denied", ""), ("meant", "speech"): ("reported", "")}
    moves |= {("denied", "negation"): ("meant", ""), ("denied", "speech"): ("reported", "")}
    moves |= {("reported", "negation"): ("reported", ""), ("reported", "speech"): ("reported", "")}
    for attack in ("insult", "threat"):
        moves |= {(scope, attack): (scope, f"{scope} {attack}") for scope in ("denied", "reported")}
        moves["meant", attack] = ("meant", f"meant {attack}")
    return Transducer("meant", moves)


_SCOPED = tuple(f"{scope} {attack}" for scope in ("meant", "denied", "reported") for attack in ("insult", "threat"))


def _address() -> Transducer:
    """An attack is aimed once its clause also names a person, before or after it."""
    moves = {("open", "target"): ("person", "target"), ("person", "target"): ("person", "target")}
    for attack in _SCOPED:
        moves |= {("open", attack): (attack, attack), ("person", attack): ("person", f"aimed {attack}")}
        moves[attack, "target"] = ("person", f"aimed {attack}")
    return Transducer("open", moves)


#: Kinds of clauses, the gravest first.
KINDS = tuple(
    f"{aimed}{scope} {attack}"
    for scope in ("meant", "reported", "denied")
    for aimed in ("aimed ", "")
    for attack in ("threat", "insult")
)


def _verdict() -> Transducer:
    """Keep the gravest kind of attack that the clause has held so far."""
    moves = {}
    for place, kind in enumerate(("", *reversed(KINDS))):
        for other_place, other in enumerate(("", *reversed(KINDS))):
            gravest = kind if place >= other_place else other
            moves[kind, other] = (gravest, gravest)
        moves[kind, "target"] = (kind, kind)
    return Transducer("", moves)


_SYMBOLS = ("insult", "threat", "target", "negation", "speech")
GRAMMAR = _scope().then(_address(), _SYMBOLS).then(_verdict(), _SYMBOLS)


class Lexicon:
    """Tags of words, and where in a text attacks may stand.

    ``stems`` are beginnings of further words that count as insults.
    """

    def __init__(self, stems: frozenset[str] = frozenset()):
        self.stems = stems
        self.finder = ahocorasick.Automaton()
        for word in (*stems, *(word for word, tag in _TAG.items() if tag in ("insult", "threat"))):
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def tag(self, word: str) -> str | None:
        return _TAG.get(word) or ("insult" if any(word[:n] in self.stems for n in _STEM) else None)

    def clause_kinds(self, text: str | None) -> np.ndarray:
        """How many clauses of each kind a text has."""
        counts = np.zeros(len(KINDS))
        lower = (text or "").lower().replace("’", "'")
        clause_end = 0
        for last, length in self.finder.iter(lower):
            first = last - length + 1
            if first < clause_end or (first and lower[first - 1].isalpha()):
                continue
            start = max(clause_end, 1 + max(lower.rfind(mark, clause_end, first) for mark in ".!?;:\n"))
            stop = _CLAUSE_END.search(lower, last)
            end = stop.start() if stop else len(lower)
            tags = [tag for tag in map(self.tag, _WORD.findall(lower, start, end)) if tag]
            kind = GRAMMAR.read(tags)
            if kind:
                counts[KINDS.index(kind)] += 1
                clause_end = end
        return counts


class ClauseWeights:
    """Weights of the clause kinds in a logistic score.

    A document's features are the logarithms of its clause counts.  Before any
    fit, kinds that are meant weigh more than denied or reported ones.
    """

    def __init__(self) -> None:
        self.prior = np.array([3.0 if "meant" in kind else 0.5 for kind in KINDS] + [-2.0])
        self.weights = self.prior

    @staticmethod
    def _features(counts: np.ndarray) -> np.ndarray:
        return np.column_stack([np.log2(1 + counts), np.ones(len(counts))])

    def predict(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._features(counts) @ self.weights, -30, 30)))

    def fit(self, counts: np.ndarray, labels: np.ndarray, pull: float = 0.02, steps: int = 30) -> ClauseWeights:
        """Newton's method; ``pull`` draws kinds without examples back to their first weight."""
        features = self._features(counts)
        for _ in range(steps):
            scores = self.predict(counts)
            slope = features.T @ (scores - labels) + pull * (self.weights - self.prior)
            bend = (features * (scores * (1 - scores))[:, None]).T @ features + pull * np.eye(len(self.weights))
            self.weights = self.weights - np.linalg.solve(bend, slope)
        return self


class ToxicityModel:
    """A lexicon with learned stems, and the weights of the clause kinds."""

    def __init__(self, stems: frozenset[str] = frozenset(), weights: ClauseWeights | None = None):
        self.stems, self.weights = stems, weights or ClauseWeights()


def _words_with_stems(text: str) -> Iterator[tuple[str, str]]:
    """Each stem of each word that the lexicon doesn't list, with the word before."""
    before = ""
    for word in _WORD.findall(text.lower()):
        if word not in _TAG:
            for length in range(_STEM.start, min(len(word) + 1, _STEM.stop)):
                yield word[:length], before
        before = word


def _insult_stems(sample: DataFrame) -> frozenset[str]:
    """Stems that many contexts of toxic documents share and other documents hardly have."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(stem, zlib.crc32(before.encode())) for text in batch.column("text").to_pylist() for stem, before in _words_with_stems(text)}
            stems, words = zip(*sorted(found)) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array(words, pa.int64())], names=["stem", "before"])

    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic = sample.where("label = 1").select("text").mapInArrow(contexts, "stem string, before long")
    common = toxic.groupBy("stem").agg(F.count_distinct("before").alias("n")).where(F.col("n") >= _STEM_CONTEXTS)
    in_toxic = {row["stem"]: row["n"] for row in common.collect()}
    candidates = sample.sparkSession.sparkContext.broadcast(frozenset(in_toxic))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column("text").to_pylist():
                found.update({stem for stem, _ in _words_with_stems(text)} & candidates.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["stem", "n"]
            )

    others = sample.where("label = 0").select("text").mapInArrow(documents, "stem string, n long")
    elsewhere = {row["stem"]: row["n"] for row in others.groupBy("stem").agg(F.sum("n").alias("n")).collect()}
    chosen = {
        stem
        for stem, n in in_toxic.items()
        if n / sizes[1] >= _STEM_ODDS * (elsewhere.get(stem, 0) + 0.5) / sizes.get(0, 1)
    }
    return frozenset(stem for stem in chosen if not any(stem[:n] in chosen for n in range(_STEM.start, len(stem))))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on documents whose ``toxic`` label is 0 or 1.

    At most ``training_documents`` labelled rows are used, in the order of a
    hash of their id; only their frequent stems and clause counts reach the
    driver.  Without any label the model knows its listed words only.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(training_documents)
    )
    sample = stored(
        docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text"),
        "toxicity-sample",
    )
    stems = _insult_stems(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems)
        for batch in batches:
            counts = [lexicon.clause_kinds(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").cast(pa.int32()), pa.array(counts, pa.list_(pa.float64()))], names=["label", "counts"]
            )

    rows = sample.mapInArrow(count, "label int, counts array<double>").toPandas()
    if rows.empty:
        return ToxicityModel()
    table = np.column_stack([np.stack(rows["counts"]), rows["label"]])
    # A fixed order gives the same sums, and so the same weights, in every run.
    table = table[np.lexsort(table.T)]
    return ToxicityModel(stems, ClauseWeights().fit(table[:, :-1], table[:, -1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score``, ``predicted`` and ``clauses``.

    ``score`` is the probability, from the whole text alone, that the document
    is toxic, and ``predicted`` is 1 from ``TOXIC`` on.  ``clauses`` counts the
    matched clauses by kind.  A null or empty text has none.  Repeated rows get
    equal scores, an empty table gives an empty result and other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = Lexicon(shared.value.stems), shared.value.weights
        for batch in text_slices(batches):
            counts = np.stack([lexicon.clause_kinds(text.as_py()) for text in batch.column("text")])
            scores = weights.predict(counts)
            matched = [[(KINDS[k], int(row[k])) for k in np.flatnonzero(row)] for row in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= TOXIC).astype(np.int32)),
                 pa.array(matched, pa.map_(pa.string(), pa.int64()))],
                names=["doc_id", "score", "predicted", "clauses"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, predicted int, clauses map<string, long>"
    )
