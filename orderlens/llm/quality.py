"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages; only the document has a label.  Every passage of the whole
text is encoded by what characters it is made of and how well it compresses.  A gated
attention layer learns which passages tell about the document, and the weighted mean of
the passages' hidden states gives the score.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 1024
# Most labelled documents the model is trained on, chosen by hash over the whole table.
TRAINING_DOCS = 6_000
HIDDEN, GATE = 12, 8
STEPS, RATE = 400, 0.02
# Documents with at least this score are good.
THRESHOLD = 0.7

CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\x0b\x0c",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"|/\\<>[]{}_=~^`",
    b"#$%&*+@",
    bytes(range(128, 256)),
]
CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _number, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _number


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage of ``PASSAGE_BYTES``; an empty text is one empty passage."""
    data = (text or "").encode("utf-8", "replace")
    count = max(1, -(-len(data) // PASSAGE_BYTES))
    width = len(CLASSES) + 1
    cells = CLASS_OF[np.frombuffer(data, np.uint8)] + np.arange(len(data)) // PASSAGE_BYTES * width
    shares = np.bincount(cells, minlength=count * width).reshape(count, width).astype(float)
    sizes = np.maximum(shares.sum(axis=1, keepdims=True), 1)
    packed = [len(zlib.compress(data[i : i + PASSAGE_BYTES], 1)) for i in range(0, max(len(data), 1), PASSAGE_BYTES)]
    return np.hstack([np.sqrt(shares / sizes), np.array(packed)[:, None] / (sizes + 20), np.log(sizes)])


class AttentionModel:
    """Gated attention over passages; ``fit`` uses Adam on the whole training set."""

    def __init__(self, width: int, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.standard_normal(shape) / np.sqrt(shape[0])
        self.weights = [draw(width, HIDDEN), np.zeros(HIDDEN), draw(HIDDEN, GATE), draw(HIDDEN, GATE), draw(GATE, 1), draw(HIDDEN, 1), np.zeros(1)]
        self.mean, self.scale = np.zeros(width), np.ones(width)

    def _forward(self, rows: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> tuple:
        encode, bias, tanh_gate, sigmoid_gate, attend, judge, base = self.weights
        hidden = np.tanh(rows @ encode + bias)
        left, right = np.tanh(hidden @ tanh_gate), _sigmoid(hidden @ sigmoid_gate)
        raw = (left * right @ attend)[:, 0]
        raw = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        attention = raw / np.add.reduceat(raw, starts)[bag]
        pooled = np.add.reduceat(hidden * attention[:, None], starts)
        return hidden, left, right, attention, pooled, _sigmoid(pooled @ judge + base)[:, 0]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
        rows, starts, bag = _stack(bags)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        rows = (rows - self.mean) / self.scale
        momentum, energy = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, STEPS + 1):
            hidden, left, right, attention, pooled, score = self._forward(rows, starts, bag)
            _, _, tanh_gate, sigmoid_gate, attend, judge, _ = self.weights
            error = (score - labels)[:, None] / len(labels)
            to_pooled = (error @ judge.T)[bag]
            # Softmax: a passage gains attention by how far it is ahead of its document's mean.
            gain = (to_pooled * (hidden - pooled[bag])).sum(axis=1) * attention
            to_left, to_right = gain[:, None] * attend.T * right * (1 - left**2), gain[:, None] * attend.T * left * right * (1 - right)
            to_hidden = to_pooled * attention[:, None] + to_left @ tanh_gate.T + to_right @ sigmoid_gate.T
            to_input = to_hidden * (1 - hidden**2)
            slopes = [
                rows.T @ to_input,
                to_input.sum(axis=0),
                hidden.T @ to_left,
                hidden.T @ to_right,
                (left * right).T @ gain[:, None],
                pooled.T @ error,
                error.sum(axis=0),
            ]
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * self.weights[k]
                momentum[k] = 0.9 * momentum[k] + 0.1 * slope
                energy[k] = 0.999 * energy[k] + 0.001 * slope**2
                self.weights[k] = self.weights[k] - RATE * (momentum[k] / (1 - 0.9**step)) / (np.sqrt(energy[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        rows, starts, bag = _stack(bags)
        return self._forward((rows - self.mean) / self.scale, starts, bag)[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _stack(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x in bags])
    return np.vstack(bags), np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Learn ``labels.quality`` from at most ``TRAINING_DOCS`` labelled texts.

    Labels of held-out documents and null labels are left out.  None if the labels do not
    show both good and bad documents.
    """
    chosen = (
        labels.where(~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id", F.lit(4)), "doc_id", "quality")
        .limit(TRAINING_DOCS)
    )

    @F.pandas_udf("array<double>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: passages(text).ravel())

    # The chosen labels are few by construction, so they may go to every task.
    encoded = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", encode("text").alias("features")).toPandas()
    if encoded["quality"].nunique() < 2:
        return None
    encoded = encoded.sort_values(["doc_id", "quality"], ignore_index=True)
    width = passages("").shape[1]
    bags = [np.asarray(x).reshape(-1, width) for x in encoded["features"]]
    return AttentionModel(width).fit(bags, encoded["quality"].to_numpy(float))


def quality_score(model: AttentionModel | None, text: Column) -> Column:
    """The probability that a text is good; null and empty texts are judged as empty ones.

    Without a model nothing speaks against any text, so all score 1.
    """
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score([passages(text) for text in texts[i : i + 256]]) for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row."""
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(fit(docs, labels), F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
