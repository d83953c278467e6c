"""Language identification with a small convolutional network over bytes.

A text is cut into fixed-length windows of UTF-8 bytes. Filters of two, three
and four bytes slide over each window, the largest response of each filter is
kept, and a softmax layer turns the responses into language probabilities,
which are averaged over the windows of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.texts import Adam, keep_texts, quotas, score_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 10
TAPS = max(WIDTHS)
UNKNOWN = "und"
#: Bound on the training sample: so many texts, one window of each.
SAMPLE_TEXTS = 12_000
#: Texts of each language among them, where there are so many.
LEAST_TEXTS = 300


@dataclass
class LanguageModel:
    languages: list[str]
    taps: np.ndarray  # response of each filter to each byte at each of its places
    dense: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        # Two neighbouring bytes are looked up at once: filters span two pairs.
        first, second, third, fourth = self.taps
        self._pairs = [(a[:, None, :] + b[None, :, :]).reshape(65536, -1) for a, b in ((first, second), (third, fourth))]

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)))
        for at in range(0, len(windows), 64):
            part = windows[at : at + 64].astype(np.int32)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            response = self._pairs[0][pairs[:, :-2]]
            response += self._pairs[1][pairs[:, 2:]]
            out[at : at + 64] = _softmax(np.maximum(response.max(1), 0) @ self.dense + self.bias)
        return out

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; ``und`` and 0 for texts that are null or have no letter."""
        usable = [t is not None and any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in texts]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        at = np.flatnonzero(usable)
        if not len(at) or not self.languages:
            return names, scores
        sizes = np.array([len(texts[i]) for i in at])
        counts = -(-sizes // WINDOW)
        windows = np.frombuffer(b"".join(texts[i].lower().ljust(n * WINDOW, b"\0") for i, n in zip(at, counts)), np.uint8)
        starts = np.append(0, np.cumsum(counts)[:-1])
        weights = np.full(counts.sum(), WINDOW, float)
        weights[starts + counts - 1] = sizes - (counts - 1) * WINDOW
        mean = np.add.reduceat(self.window_probabilities(windows.reshape(-1, WINDOW)) * weights[:, None], starts) / sizes[:, None]
        best = mean.argmax(1)
        scores[at] = np.minimum(mean[np.arange(len(at)), best], 1.0)
        for i, b in zip(at, best):
            names[i] = self.languages[b]
        return names, scores


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def sample_windows(labelled: DataFrame, most: int = SAMPLE_TEXTS) -> list[tuple[bytes, str]]:
    """One window from a random place of each of up to ``most`` texts, with its ``lang``.

    Every language has its part of the sample by :func:`~clickpulse.llm.texts.quotas`,
    so none is left out (with more than ``most`` languages, each has one text). Texts
    are drawn where they are read, a few more than needed, by a hash of doc_id.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int")
    cut = F.substring(F.col("text"), place + 1, F.lit(WINDOW)).cast("binary")
    usable = labelled.where("text is not null and lang is not null")
    sizes = dict(usable.groupBy("lang").count().collect())
    if not sizes:
        return []
    left = quotas(sizes, most, LEAST_TEXTS)
    shares = [(lang, min(1.0, (n + 4 * n**0.5 + 20) / sizes[lang])) for lang, n in left.items()]
    share = F.create_map(*(F.lit(x) for pair in shares for x in pair))[F.col("lang")]
    place_in_line = F.xxhash64("doc_id")
    drawn = usable.where(F.pmod(place_in_line, F.lit(1 << 31)) / (1 << 31) <= share)
    samples = []
    for r in sorted(drawn.select(place_in_line.alias("at"), "doc_id", cut.alias("cut"), "lang").collect(), key=lambda r: (r.at, r.doc_id or 0)):
        if left[r.lang]:
            left[r.lang] -= 1
            samples.append((bytes(r.cut)[:WINDOW], r.lang))
    return samples


def train_language_model(samples: list[tuple[bytes, str]], epochs: int = 4, seed: int = 7) -> LanguageModel:
    """Fit the network by gradient descent on windows and their languages. Without samples it knows no language."""
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in samples})
    filters = FILTERS_PER_WIDTH * len(WIDTHS)
    taps = rng.normal(0, 0.5, (TAPS, 256, filters)).astype(np.float32)
    inside = np.repeat(np.arange(TAPS)[:, None] < np.array(WIDTHS)[None, :], FILTERS_PER_WIDTH, axis=1)[:, None, :]
    taps *= inside
    dense, bias = rng.normal(0, 0.3, (filters, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    if not samples:
        return LanguageModel(languages, taps, dense, bias)
    bytes_ = np.frombuffer(b"".join(t.lower().ljust(WINDOW, b"\0") for t, _ in samples), np.uint8).reshape(-1, WINDOW)
    target = np.array([languages.index(lang) for _, lang in samples])
    adam = Adam([taps, dense, bias], 0.01)
    steps = max(epochs * len(samples) // 64, 150)
    for _ in range(steps):
        rows = rng.integers(0, len(samples), 64)
        x = bytes_[rows]
        response = sum(taps[k][x[:, k : WINDOW - TAPS + 1 + k]] for k in range(TAPS))
        peak = response.argmax(1)
        pooled = np.maximum(np.take_along_axis(response, peak[:, None, :], 1)[:, 0], 0)
        error = _softmax(pooled @ dense + bias)
        error[np.arange(64), target[rows]] -= 1
        error /= 64
        back = (error @ dense.T) * (pooled > 0)
        taps_gradient = np.zeros_like(taps)
        for k in range(TAPS):
            seen = np.take_along_axis(x, peak + k, 1)
            np.add.at(taps_gradient[k], (seen, np.arange(filters)[None, :]), back)
        adam.update([taps_gradient * inside, (pooled.T @ error).astype(np.float32), error.sum(0).astype(np.float32)])
    return LanguageModel(languages, taps, dense, bias)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, over its whole text."""

    def scorer(texts: list[bytes]) -> list[pa.Array]:
        names, scores = model.predict(texts)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return score_texts(docs, scorer, "lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in a known language with probability ``least`` or more."""

    def accept(texts: list[bytes]) -> np.ndarray:
        names, scores = model.predict(texts)
        return (scores >= least) & (np.array(names, object) != UNKNOWN)

    return keep_texts(docs, accept)
