"""Score document quality with attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded, gated attention
weighs the encodings, and the weighted mean is scored.  Only documents carry
labels; which passages matter is learned from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.langid import is_held_out

PASSAGE_BYTES = 512
TRAINING_DOCUMENTS = 6000
THRESHOLD = 0.3
ENCODING = 24
EPOCHS = 60

# Byte classes: white space, line feed, small letters, capitals, digits, then kinds of punctuation, other bytes.
_CLASSES = [b" \t\r\x0b\x0c", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"]
_CLASSES += [b".,;:", b"!?", b"'\"()-", b"|", b"#$%&*+/<=>@[\\]^_`{}~"]
_N_CLASSES = len(_CLASSES) + 2
_TO_CLASS = bytearray([_N_CLASSES - 2] * 128 + [_N_CLASSES - 1] * 128)
for _i, _members in enumerate(_CLASSES):
    for _b in _members:
        _TO_CLASS[_b] = _i
_TO_CLASS = bytes(_TO_CLASS)
N_FEATURES = _N_CLASSES**2 + 3


def passage_features(text: str | None) -> np.ndarray:
    """A row for each passage: class pairs, variety and length of words, size.

    A null or empty text has one passage whose features are all 0.
    """
    data = (text or "").encode()
    n = max(1, -(-len(data) // PASSAGE_BYTES))
    features = np.zeros((n, N_FEATURES), dtype=np.float32)
    if not data:
        return features
    classes = np.frombuffer(data.translate(_TO_CLASS), dtype=np.uint8).astype(np.int64)
    codes = classes[:-1] * _N_CLASSES + classes[1:] + np.arange(len(classes) - 1) // PASSAGE_BYTES * _N_CLASSES**2
    pairs = np.bincount(codes, minlength=n * _N_CLASSES**2).reshape(n, -1)
    features[:, :-3] = np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1))
    for i in range(n):
        words = data[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES].split()
        if words:
            size = min(PASSAGE_BYTES, len(data) - i * PASSAGE_BYTES)
            features[i, -3:] = len(set(words)) / len(words), size / len(words) / 10, size / PASSAGE_BYTES
    return features


class AttentionModel:
    """Gated attention over encoded passages, fitted by gradient descent (Adam)."""

    def __init__(self, seed: int = 7, encoding: int = ENCODING):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.weights = {
            "encode": draw(N_FEATURES, encoding),
            "encode_bias": np.zeros(encoding),
            "content": draw(encoding, encoding),
            "gate": draw(encoding, encoding),
            "attend": draw(encoding),
            "score": draw(encoding),
            "score_bias": np.zeros(1),
        }

    def _forward(self, x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (content * gate) @ w["attend"]
        a = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        a /= np.add.reduceat(a, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score_bias"], -30, 30)))
        return {"h": h, "content": content, "gate": gate, "a": a, "z": z, "score": score}

    def _gradients(self, x: np.ndarray, starts: np.ndarray, bag: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, starts, bag)
        h, content, gate, a = f["h"], f["content"], f["gate"], f["a"]
        error = (f["score"] - y) / len(y)
        to_z = (error[:, None] * w["score"])[bag]
        to_a = (h * to_z).sum(1)
        to_raw = a * (to_a - np.add.reduceat(a * to_a, starts)[bag])
        to_content = to_raw[:, None] * w["attend"] * gate * (1 - content**2)
        to_gate = to_raw[:, None] * w["attend"] * content * gate * (1 - gate)
        to_h = a[:, None] * to_z + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_h *= 1 - h**2
        return {
            "encode": x.T @ to_h,
            "encode_bias": to_h.sum(0),
            "content": h.T @ to_content,
            "gate": h.T @ to_gate,
            "attend": (content * gate).T @ to_raw,
            "score": f["z"].T @ error,
            "score_bias": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64) -> None:
        rng, step = np.random.default_rng(11), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for epoch in range(epochs):
            rate = 0.01 * (1 - epoch / epochs)
            order = rng.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen, step = order[at : at + batch], step + 1
                sizes = np.array([len(bags[i]) for i in chosen])
                starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(chosen)), sizes)
                found = self._gradients(np.concatenate([bags[i] for i in chosen]), starts, bag, labels[chosen])
                for k, g in found.items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    moved = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] -= rate * moved

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(b) for b in bags])
        starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
        return self._forward(np.concatenate(bags), starts, bag)["score"]


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit the model on about ``documents`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and quality (0 or 1); other values and nulls are
    left out.  Without any label the model scores by its starting weights.
    """

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([passage_features(text.as_py()).tobytes() for text in texts], pa.binary())

    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
    usable = usable.where("doc_id is not null and quality in (0, 1)").dropDuplicates(["doc_id"])
    share = documents / max(1, usable.count())
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The draw holds about ``documents`` short rows, so it goes to the texts rather than they to it.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    found = rows.select("doc_id", "quality", features("text").alias("features")).toPandas().sort_values("doc_id")
    model = AttentionModel()
    if len(found):
        bags = [np.frombuffer(f, dtype=np.float32).reshape(-1, N_FEATURES) for f in found["features"]]
        model.fit(bags, found["quality"].to_numpy(dtype=np.float64))
    return model


def score_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    The model learns from labels of documents that are not held out.  Every
    text gets a score from 0 to 1, null and empty ones that of an empty bag.
    """
    shared = spark.sparkContext.broadcast(train(docs, labels.where(~is_held_out()), documents))

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            scores = [shared.value.score([passage_features(text.as_py())])[0] for text in batch]
            yield pa.array(scores, pa.float64())

    found = docs.select("doc_id", is_held_out().alias("held_out"), scored("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
