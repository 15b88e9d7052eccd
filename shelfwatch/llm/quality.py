"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from the shape of its
text: how often each kind of character occurs, how long and how varied its
words are.  Gated attention weighs the passages, and the weighted sum of their
encodings is scored.  Only document labels are needed, so the model learns by
itself which passages decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.textarrays import Texts, mix, text_slices

PASSAGE_WORDS = 64
#: Labelled documents that the model is fitted on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 2000
#: Documents scored from here on count as good.
GOOD = 0.7

#: Kind of each byte: every ASCII mark is a kind of its own, then control
#: characters and spaces, digits, capitals, small letters and all else.
_KIND = np.zeros(256, dtype=np.int64)
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KIND[_MARKS] = np.arange(5, 5 + len(_MARKS))
_KIND[ord("0") : ord("9") + 1] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("a") : ord("z") + 1] = 3
_KIND[128:] = 4
_KINDS = 5 + len(_MARKS)
FEATURES = _KINDS + 5


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a slice, and the number of passages of each text (at least one)."""
    starts, ends, owner = texts.words()
    words = np.bincount(owner, minlength=texts.count)
    each = np.maximum(-(-words // PASSAGE_WORDS), 1)
    before = np.cumsum(each) - each
    first = np.cumsum(words) - words
    passage = before[owner] + (np.arange(len(starts)) - first[owner]) // PASSAGE_WORDS
    count = int(each.sum())
    features = np.zeros((count, FEATURES), dtype=np.float32)
    if not len(starts):
        return features, each
    lengths = ends - starts
    inside = np.repeat(passage, lengths)
    data = texts.data[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]
    kinds = np.bincount(inside * _KINDS + _KIND[data], minlength=count * _KINDS).reshape(count, _KINDS)
    total = np.maximum(np.bincount(passage, minlength=count), 1)
    features[:, :_KINDS] = np.sqrt(kinds / np.maximum(kinds.sum(axis=1), 1)[:, None])
    hashes = texts.hashes(starts, ends)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1]))
    _, one = np.unique(mix(hashes + mix(passage.astype(np.uint64), seed=3)), return_index=True)
    capital = _KIND[texts.data[starts]] == 2
    for k, values in enumerate((again, capital, lengths / 10.0)):
        features[:, _KINDS + k] = np.bincount(passage, weights=values, minlength=count) / total
    features[:, _KINDS + 3] = np.bincount(passage[one], minlength=count) / total
    features[:, _KINDS + 4] = np.log1p(total) / 4
    return features, each


class AttentionModel:
    """Encoder, gated attention over the passages of a bag, and a logistic score."""

    def __init__(self, features: int, units: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.weights = {
            "encode": draw.normal(0, features**-0.5, (features, units)),
            "encode_bias": np.zeros(units),
            "value": draw.normal(0, units**-0.5, (units, units)),
            "gate": draw.normal(0, units**-0.5, (units, units)),
            "attend": draw.normal(0, units**-0.5, units),
            "score": np.zeros(units),
            "score_bias": np.zeros(1),
        }

    def _forward(self, features: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        starts = np.cumsum(sizes) - sizes
        inputs = np.clip((features - self.mean) / self.scale, -8, 8)
        codes = np.tanh(inputs @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(codes @ w["value"]), 1 / (1 + np.exp(-(codes @ w["gate"])))
        logits = (value * gate) @ w["attend"]
        raised = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        attention = raised / np.repeat(np.add.reduceat(raised, starts), sizes)
        bags = np.add.reduceat(attention[:, None] * codes, starts, axis=0)
        scores = 1 / (1 + np.exp(-(bags @ w["score"] + w["score_bias"])))
        return locals()

    def predict(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of ``sizes`` successive passages."""
        return self._forward(features, sizes)["scores"]

    def fit(self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.02):
        """Fit by gradient descent with Adam on all bags at once."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 0.02
        w = self.weights
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            f = self._forward(features, sizes)
            error = (f["scores"] - labels) / len(labels)
            to_bags = np.repeat(error[:, None] * w["score"], sizes, axis=0)
            along = (to_bags * f["codes"]).sum(axis=1)
            weighted = np.repeat(np.add.reduceat(f["attention"] * along, f["starts"]), sizes)
            to_logits = f["attention"] * (along - weighted)
            to_value = to_logits[:, None] * w["attend"] * f["gate"] * (1 - f["value"] ** 2)
            to_gate = to_logits[:, None] * w["attend"] * f["value"] * f["gate"] * (1 - f["gate"])
            to_codes = f["attention"][:, None] * to_bags + to_value @ w["value"].T + to_gate @ w["gate"].T
            to_codes *= 1 - f["codes"] ** 2
            slopes = {
                "encode": f["inputs"].T @ to_codes,
                "encode_bias": to_codes.sum(axis=0),
                "value": f["codes"].T @ to_value,
                "gate": f["codes"].T @ to_gate,
                "attend": to_logits @ (f["value"] * f["gate"]),
                "score": f["bags"].T @ error,
                "score_bias": error.sum(keepdims=True),
            }
            for name, slope in slopes.items():
                slope = slope + 1e-5 * w[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope**2
                momentum = first[name] / (1 - 0.9**step)
                w[name] = w[name] - rate * momentum / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
        return self


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit a model on documents whose ``quality`` label is 0 or 1.

    At most ``training_documents`` labelled rows are used, in the order of a
    hash of their id; only their passage features reach the driver.  Without
    any label the model scores every text 0.5.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(training_documents)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features, sizes = passages(Texts(batch.column("text")))
            ends = np.cumsum(sizes)
            rows = [features[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("label").cast(pa.int32()), pa.array(rows, pa.binary())],
                names=["doc_id", "label", "features"],
            )

    rows = sample.mapInArrow(encode, "doc_id string, label int, features binary").toPandas()
    model = AttentionModel(FEATURES)
    if rows.empty:
        return model
    rows = rows.sort_values(["doc_id", "label", "features"])
    bags = [np.frombuffer(row, dtype=np.float32).reshape(-1, FEATURES) for row in rows["features"]]
    return model.fit(np.concatenate(bags).astype(float), np.array([len(b) for b in bags]), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` and ``predicted``.

    ``score`` is the probability, from the whole text alone, that the document
    is good, and ``predicted`` is 1 from ``GOOD`` on.  A null or empty text is
    a bag of one blank passage.  Repeated rows get equal scores, an empty table
    gives an empty result and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = shared.value.predict(*passages(Texts(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= GOOD).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
