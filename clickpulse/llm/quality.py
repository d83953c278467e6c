"""Text quality from random-indexing word vectors and a small network.

Every vocabulary entry has a sparse random index vector; the vector of a word
is its own index vector plus those of the words beside it in the training
texts. Words outside the vocabulary use the entry of their shape (``iner***``
and ``thor***`` are both ``a*``). A document is the mean of its word vectors
and of the products of neighbouring ones; a two-layer network, calibrated by a
temperature on texts it was not fitted to, gives the probability of good text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickpulse.llm.texts import Adam, keep_texts, score_texts

DIMENSIONS, NONZERO, HIDDEN = 64, 6, 24
VOCABULARY = 20_000
#: Bound on the labelled texts that vectors and network are fitted to.
SAMPLE_TEXTS = 4_000
CACHE_WORDS = 400_000
UPPER, LOWER, DIGIT, REPEAT = re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), re.compile(r"[^\W\d_A]+"), re.compile(r"\d+"), re.compile(r"(.)\1+", re.S)


def shape(word: str) -> str:
    """A word with its capitals as A, other letters as a, digits as 0, and repeats once."""
    return REPEAT.sub(r"\1", DIGIT.sub("0", LOWER.sub("a", UPPER.sub("A", word))))[:12]


class WordRows(dict):
    """Row of the vector table for each word; other words get the row of their shape, or row 0."""

    def __init__(self, rows: dict[str, int]):
        super().__init__(rows)
        self.rows = rows

    def __missing__(self, word: str) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
            self.update(self.rows)
        row = self[word] = self.rows.get("\0" + shape(word), 0)
        return row

    def of(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").decode("utf-8", "replace").split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@dataclass
class QualityModel:
    rows: dict[str, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0
    _lookup: WordRows | None = field(default=None, repr=False)

    def document_vectors(self, texts: list[bytes | None]) -> np.ndarray:
        self._lookup = self._lookup or WordRows(self.rows)
        out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
        for i, text in enumerate(texts):
            rows = self._lookup.of(text)
            if len(rows):
                found = self.vectors[rows]
                out[i, :DIMENSIONS] = found.mean(0)
                out[i, DIMENSIONS:] = np.einsum("ij,ij->j", found[1:], found[:-1]) * (DIMENSIONS**0.5 / len(rows))
        return out

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh(inputs @ w1 + b1) @ w2 + b2)[:, 0]

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of good quality for each text; null and empty texts count as no words."""
        return _sigmoid(self.logits(self.document_vectors(texts)).astype(float) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def word_vectors(texts: list[bytes], rng: np.random.Generator) -> tuple[dict[str, int], np.ndarray]:
    """Vocabulary (frequent words and all shapes) and its random-indexing vectors."""
    counts = Counter()
    for text in texts:
        counts.update(text.decode("utf-8", "replace").split())
    shapes = Counter()
    for word, n in counts.items():
        shapes["\0" + shape(word)] += n
    entries = [w for w, n in counts.most_common(VOCABULARY) if n > 4] + [s for s, _ in shapes.most_common(VOCABULARY)]
    rows = {w: i + 1 for i, w in enumerate(entries)}
    index = np.zeros((len(rows) + 1, DIMENSIONS), np.float32)
    places = rng.random(index.shape).argsort(1)[:, :NONZERO]
    np.put_along_axis(index, places, rng.choice([-1.0, 1.0], places.shape).astype(np.float32), 1)
    # A word also carries the index vector of its shape.
    own = index.copy()
    for word, row in rows.items():
        if not word.startswith("\0"):
            own[row] = 0.3 * own[row] + index[rows["\0" + shape(word)]]
    context, lookup = np.zeros_like(index), WordRows(rows)
    for text in texts:
        at = lookup.of(text)
        np.add.at(context, at[1:], own[at[:-1]])
        np.add.at(context, at[:-1], own[at[1:]])
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)
    vectors = own / np.linalg.norm(own, axis=1, keepdims=True) + 0.5 * context
    return rows, (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def train_quality_model(samples: list[tuple[bytes, int]], steps: int = 1500, seed: int = 5) -> QualityModel:
    """Fit to texts labelled 1 (good) or 0. Without both labels the share of 1 is the score of every text."""
    rng = np.random.default_rng(seed)
    rows, vectors = word_vectors([t for t, _ in samples], rng)
    layers = [
        rng.normal(0, 0.3, (2 * DIMENSIONS, HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
        rng.normal(0, 0.3, (HIDDEN, 1)).astype(np.float32), np.zeros(1, np.float32),
    ]
    model = QualityModel(rows, vectors, layers)
    target = np.array([label for _, label in samples], float)
    if len(set(target)) < 2:
        share = target.mean() if len(target) else 0.5
        layers[2][:], layers[3][:] = 0, np.log((share + 1e-3) / (1 - share + 1e-3))
        return model
    inputs = model.document_vectors([t for t, _ in samples])
    held = rng.random(len(target)) < 0.2
    fit = np.flatnonzero(~held)
    adam = Adam(layers, 0.01)
    for _ in range(steps):
        at = rng.choice(fit, 128)
        x, (w1, b1, w2, b2) = inputs[at], layers
        hidden = np.tanh(x @ w1 + b1)
        error = ((_sigmoid((hidden @ w2 + b2)[:, 0]) - target[at]) / len(at)).astype(np.float32)[:, None]
        back = error @ w2.T * (1 - hidden**2)
        adam.update([x.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(0)])
    if held.any():
        logits, truth = model.logits(inputs[held]), target[held]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
        model.temperature = float(min(np.geomspace(0.5, 8, 40), key=loss))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (probability of good quality) for every row of ``docs``, over its whole text."""
    return score_texts(docs, lambda texts: [pa.array(model.scores(texts))], "score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``least`` or more."""
    return keep_texts(docs, lambda texts: model.scores(texts) >= least)
