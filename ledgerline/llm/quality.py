"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage of the whole text is encoded from its pairs of neighbouring character
classes and its repeated words; a gated attention, learned from labels of whole documents, weighs the passages, and
the weighted sum of their codes is scored. A long page with one decisive stretch of junk is thus judged by that stretch.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import row_blocks, text_buffer, words

TRAIN_DOCS = 4_000  # labelled documents that the model is fitted on at most
PASSAGE_BYTES = 1_000
THRESHOLD = 0.7
_CODES, _GATES, _STEPS, _RATE, _DECAY = 24, 16, 300, 0.01, 1e-4


def _character_classes() -> np.ndarray:
    kinds = np.full(256, 11, np.uint8)  # other symbols
    for kind, found in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n",
                                  b".", b",;:", b"!?", b"'\"-", b"()[]{}<>", b"|/\\_")):
        kinds[list(found)] = kind
    kinds[:9] = kinds[11:32] = 12
    kinds[128:192], kinds[192:] = 13, 14
    return kinds


_CLASSES = _character_classes()
FEATURES = 256 + 2


class Passages(NamedTuple):
    """Features of passages and the row of the document that each belongs to, in order; every row has one at least."""

    features: np.ndarray
    row: np.ndarray


def encode_passages(texts: pa.Array) -> Passages:
    """Cut whole texts into passages of ``PASSAGE_BYTES`` and measure each."""
    data, at = text_buffer(texts)
    sizes = np.diff(at)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    row = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(texts)), sizes)
    passage = first[owner] + (np.arange(len(data)) - at[owner]) // PASSAGE_BYTES
    kinds = _CLASSES[data].astype(np.int64)
    pairs = kinds * 16
    pairs[:-1] += kinds[1:]
    features = np.bincount(passage * 256 + pairs, minlength=len(row) * 256)[:len(row) * 256].reshape(-1, 256)
    length = np.maximum(features.sum(axis=1), 1)
    word_row, start, hashes = words(texts)
    place = passage[start] if len(start) else start
    repeated = np.zeros(len(hashes))
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (word_row[1:] == word_row[:-1])
    n_words = np.bincount(place, minlength=len(row))
    again = np.bincount(place, repeated, minlength=len(row)) / np.maximum(n_words, 1)
    return Passages(np.column_stack([np.sqrt(features / length[:, None]), again, n_words / length]).astype(np.float32),
                    row)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel(NamedTuple):
    """Weights of the encoder, the gated attention and the score."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: Passages, standard: bool = False) -> dict[str, np.ndarray]:
        """All layers' outputs; ``score`` has one value per document, ``attention`` one per passage."""
        w, row = self.weights, passages.row
        x = passages.features if standard else (passages.features - self.mean) / self.spread
        codes = np.tanh(x @ w["code"] + w["code_bias"])
        signal, gate = np.tanh(codes @ w["signal"]), _sigmoid(codes @ w["gate"])
        raised = np.exp(np.clip((signal * gate) @ w["weigh"], -30, 30))
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        attention = raised / np.add.reduceat(raised, starts)[row]
        pooled = np.add.reduceat(attention[:, None] * codes, starts)
        return {"x": x, "codes": codes, "signal": signal, "gate": gate, "attention": attention, "pooled": pooled,
                "starts": starts, "score": _sigmoid(pooled @ w["score"] + w["bias"][0])}


def fit_model(passages: Passages, labels: np.ndarray) -> AttentionModel:
    """Fit the model to labels 0 or 1, one per document, by gradient descent on the log loss (Adam)."""
    rng = np.random.default_rng(7)
    mean, spread = passages.features.mean(axis=0), passages.features.std(axis=0) + 0.01
    w = {"code": rng.normal(0, FEATURES ** -0.5, (FEATURES, _CODES)), "code_bias": np.zeros(_CODES),
         "signal": rng.normal(0, _CODES ** -0.5, (_CODES, _GATES)),
         "gate": rng.normal(0, _CODES ** -0.5, (_CODES, _GATES)), "weigh": rng.normal(0, 0.1, _GATES),
         "score": rng.normal(0, 0.1, _CODES), "bias": np.zeros(1)}
    passages = Passages((passages.features - mean) / spread, passages.row)
    model, row = AttentionModel(mean, spread, w), passages.row
    moved, scale = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    for step in range(1, _STEPS + 1):
        o = model.forward(passages, standard=True)
        miss = (o["score"] - labels) / len(labels)
        pooled = np.outer(miss, w["score"])[row]
        weight = (o["codes"] * pooled).sum(axis=1)
        weight = o["attention"] * (weight - np.add.reduceat(o["attention"] * weight, o["starts"])[row])
        gated = np.outer(weight, w["weigh"])
        signal = gated * o["gate"] * (1 - o["signal"] ** 2)
        gate = gated * o["signal"] * o["gate"] * (1 - o["gate"])
        codes = (o["attention"][:, None] * pooled + signal @ w["signal"].T + gate @ w["gate"].T) * (1 - o["codes"] ** 2)
        slopes = {"code": o["x"].T @ codes, "code_bias": codes.sum(axis=0), "signal": o["codes"].T @ signal,
                  "gate": o["codes"].T @ gate, "weigh": (o["signal"] * o["gate"]).T @ weight,
                  "score": o["pooled"].T @ miss, "bias": miss.sum(keepdims=True)}
        for name, slope in slopes.items():
            slope = slope + _DECAY * w[name]
            moved[name] = 0.9 * moved[name] + 0.1 * slope
            scale[name] = 0.999 * scale[name] + 0.001 * slope ** 2
            w[name] -= _RATE * (moved[name] / (1 - 0.9 ** step)) / (np.sqrt(scale[name] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> AttentionModel | None:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``train_docs`` labelled documents, picked by a hash of their id, are used, each whole; one task fits the model. Rows
    with a NULL id or label don't count; of repeated labels the lower one does. Returns None without any label.
    """
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("label").alias("label"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in row_blocks(batch["text"]):
                found = encode_passages(texts)
                for n, label in enumerate(batch["label"].slice(start, len(texts)).to_pylist()):
                    own = found.features[np.searchsorted(found.row, n):np.searchsorted(found.row, n, "right")]
                    yield pa.RecordBatch.from_pydict({"label": [label], "features": [own.tobytes()]})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            rows.sort(key=lambda row: row["features"])
            bags = [np.frombuffer(row["features"], np.float32).reshape(-1, FEATURES) for row in rows]
            passages = Passages(np.concatenate(bags), np.repeat(np.arange(len(bags)), list(map(len, bags))))
            made = fit_model(passages, np.array([row["label"] for row in rows], float))
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(made)]})

    measured = sample.mapInArrow(measure, "label long, features binary")
    rows = measured.repartition(1).mapInArrow(fit, "model binary").collect()  # one row: the model
    return pickle.loads(rows[0]["model"]) if rows else None


def _scores(model: AttentionModel | None, texts: pa.Array) -> np.ndarray:
    if model is None or not len(texts):
        return np.ones(len(texts))
    return np.concatenate([model.forward(encode_passages(block))["score"] for _, block in row_blocks(texts)])


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Score every whole text of ``docs``: ``doc_id`` and ``score`` from 0 to 1, higher for better text.

    NULL texts count as empty and get the score of an empty passage. Without a model every score is 1. Repeated rows
    are scored alike; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(_scores(model, batch["text"]), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AttentionModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(place)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
