"""Toxic spans by a linear-chain conditional random field.

Every token is tagged clean or toxic from its own word and the beginning of that
word (which stands for its inflections), from the words beside it, and from the
tag before. Forward-backward marginals give each token's
probability of being toxic; a document's score is the largest of them, and the
tokens above one half are its offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickpulse.llm.texts import Adam, score_texts

#: Bound on the labelled texts that the field is fitted to.
SAMPLE_TEXTS = 2_500
#: Texts of each label among them, where there are so many: a tenth, enough for words to stand out.
LEAST_TEXTS = 250
SEGMENT = 32
CACHE_WORDS = 400_000
#: Lengths of the word beginnings that are features of their own.
BEGINNINGS = (6, 5, 4)
NOT_LETTERS = re.compile(r"[\W\d_]+")
TOKEN = re.compile(rb"[^\x20\x09-\x0D]+")


@lru_cache(100_000)
def word_form(token: bytes) -> str:
    """The letters of a token in lower case, so that ``IDIOT!!`` and ``idiot,`` are one word."""
    return NOT_LETTERS.sub("", token.decode("utf-8", "replace").lower())


def traits(form: str) -> list[str]:
    """A word form and its beginnings (marked ``^``), most specific first; none for an empty form."""
    return [form, *("^" + form[:n] for n in BEGINNINGS if len(form) >= n)] if form else []


class Forms(dict):
    """Row of each token: that of its most specific known trait, or 0."""

    def __init__(self, features: dict[str, int]):
        super().__init__()
        self.features = features

    def __missing__(self, token: bytes) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        found = self[token] = next((self.features[t] for t in traits(word_form(token)) if t in self.features), 0)
        return found

    def of(self, text: bytes | None) -> np.ndarray:
        tokens = (text or b"").split()
        return np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens))


@dataclass
class ToxicityModel:
    features: dict[str, int]
    own: np.ndarray  # log-odds of toxic from the token's word, the word before and the word after
    before: np.ndarray
    after: np.ndarray
    chain: np.ndarray  # bias, toxic after clean, toxic after toxic
    _forms: Forms | None = field(default=None, repr=False)

    def marginals(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Toxic probability of every token of all texts in a row, and the number of tokens of each text."""
        self._forms = self._forms or Forms(self.features)
        rows = [self._forms.of(t) for t in texts]
        sizes = np.array([len(r) for r in rows], np.int64)
        flat = np.concatenate([np.zeros(0, np.int32), *rows])
        return forward_backward(self.emissions(flat, sizes), sizes, self.chain)[0], sizes

    def emissions(self, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        odds = self.own[flat] + self.chain[0]
        odds[1:] += self.before[flat[:-1]]
        odds[:-1] += self.after[flat[1:]]
        starts = np.cumsum(sizes)[:-1]
        starts = starts[(starts > 0) & (starts < len(flat))]
        for at in np.unique(starts):  # words of the neighbouring text don't count
            odds[at] -= self.before[flat[at - 1]]
            odds[at - 1] -= self.after[flat[at]]
        return odds

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, list[list[dict]]]:
        """Score of each text, and its spans as byte offsets; a text without tokens scores 0."""
        odds, sizes = self.marginals(texts)
        ends = np.cumsum(sizes)
        scores, spans = np.zeros(len(texts)), [[] for _ in texts]
        full = np.flatnonzero(sizes)
        if len(full):
            scores[full] = np.maximum.reduceat(odds, (ends - sizes)[full])
        for i in np.flatnonzero(scores >= 0.5):
            toxic = odds[ends[i] - sizes[i] : ends[i]] >= 0.5
            places = [m.span() for m, hit in zip(TOKEN.finditer(texts[i]), toxic) if hit]
            spans[i] = [{"start": a, "end": b} for a, b in places]
        return scores, spans


def _passed(ratio: np.ndarray, to_clean: tuple[float, float], to_toxic: tuple[float, float]) -> np.ndarray:
    """Log-odds after one step of the chain from log-odds ``ratio``."""
    return np.logaddexp(to_toxic[0], ratio + to_toxic[1]) - np.logaddexp(to_clean[0], ratio + to_clean[1])


def forward_backward(odds: np.ndarray, sizes: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal toxic probability and backward message of each token, for sequences stored one after the other.

    With two tags, forward and backward messages are log-odds. All sequences
    take a step together, longest first, so finished ones drop off the end.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, longest = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = len(sizes) - np.searchsorted(longest[::-1], np.arange(longest[0] if len(longest) else 0), side="right")
    forward, backward = odds.copy(), np.zeros_like(odds)
    clean_toxic, toxic_toxic = float(chain[1]), float(chain[2])
    for step in range(1, len(active)):
        at = starts[: active[step]] + step
        forward[at] += _passed(forward[at - 1], (0, 0), (clean_toxic, toxic_toxic))
    for step in range(len(active) - 1, 0, -1):
        at = starts[: active[step]] + step
        backward[at - 1] = _passed(odds[at] + backward[at], (0, clean_toxic), (0, toxic_toxic))
    return _sigmoid(forward + backward), backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def mark_tokens(samples: list[tuple[bytes, int]], toxic_share: float | None = None, error: float = 0.01) -> set[str]:
    """Word forms and beginnings that mark toxic texts, to turn text labels into token labels.

    One counts if texts with it are toxic so much more often than the samples at
    large that chance would do this to less than ``error`` of all of them, and
    if most texts with it are toxic. For the latter, samples that hold more
    toxic texts than there are (a share of ``toxic_share``) are weighted back.
    """
    seen, toxic = Counter(), Counter()
    for text, label in samples:
        forms = {trait for token in set(text.split()) for trait in traits(word_form(token))}
        seen.update(forms)
        if label:
            toxic.update(forms)
    share = min(max(sum(label for _, label in samples) / max(len(samples), 1), 1e-6), 1 - 1e-6)
    tested = sum(n > 2 for n in seen.values())
    rarer = 1.0 if toxic_share is None else toxic_share * (1 - share) / (share * max(1 - toxic_share, 1e-6))

    def surprise(k: int, n: int) -> float:
        """Chernoff bound on the log-chance of k or more toxic among n texts."""
        p = k / n
        return 0.0 if p <= share else -n * (p * np.log(p / share) + ((1 - p) * np.log((1 - p) / (1 - share)) if p < 1 else 0))

    return {f for f, k in toxic.items() if k * rarer > seen[f] - k and surprise(k, seen[f]) < np.log(error / max(tested, 1))}


def train_toxicity_model(sequences: Iterable[tuple[bytes, np.ndarray]], steps: int = 150, seed: int = 3) -> ToxicityModel:
    """Fit the field to texts whose tokens are labelled 1 (toxic) or 0.

    Segments around toxic tokens are all used, with as many clean ones (at least 500).
    """
    rng = np.random.default_rng(seed)
    toxic, clean = [], []
    for text, tags in sequences:
        tokens = text.split()
        for at in range(0, len(tokens), SEGMENT):
            part = (tokens[at : at + SEGMENT], np.asarray(tags[at : at + SEGMENT], float))
            (toxic if part[1].any() else clean).append(part)
    picked = toxic + [clean[i] for i in rng.permutation(len(clean))[: max(500, 3 * len(toxic))]]
    chosen = [([word_form(t) for t in tokens], tags) for tokens, tags in picked]
    counts = Counter(trait for forms, _ in chosen for f in forms for trait in traits(f))
    features = {f: i for i, f in enumerate((f for f, n in counts.most_common() if n > 2), 1)}
    size = len(features) + 1
    # Traits that a row stands for: its own and the beginnings of it; row 0 has none.
    member = np.zeros((size, 1 + len(BEGINNINGS)), np.int64)
    for f, row in features.items():
        known = [features[t] for t in [f, *(("^" + f.lstrip("^")[:n]) for n in BEGINNINGS if len(f.lstrip("^")) >= n)] if t in features]
        member[row, : len(set(known))] = sorted(set(known))
    model = ToxicityModel(features, np.zeros(size), np.zeros(size), np.zeros(size), np.array([-3.0, 0.0, 0.5]))
    if not toxic:
        model.chain[0] = -20.0
        return model
    lookup = Forms(features)
    sizes = np.array([len(forms) for forms, _ in chosen])
    flat = np.concatenate([lookup.of(b" ".join(tokens)) for tokens, _ in picked])
    weights = np.zeros(size)
    truth = np.concatenate([tags for _, tags in chosen])
    inner = np.ones(len(flat), bool)
    inner[np.cumsum(sizes)[:-1]] = False
    inner[0] = False
    at = np.flatnonzero(inner)
    adam = Adam([weights, model.before, model.after, model.chain], 0.15)
    for _ in range(steps):
        weights[0] = 0
        model.own = weights[member].sum(1)
        odds = model.emissions(flat, sizes)
        found, message = forward_backward(odds, sizes, model.chain)
        error = found - truth
        after_clean = (1 - found[at - 1]) * _sigmoid(model.chain[1] + odds[at] + message[at]) - (1 - truth[at - 1]) * truth[at]
        after_toxic = found[at - 1] * _sigmoid(model.chain[2] + odds[at] + message[at]) - truth[at - 1] * truth[at]
        gradient = lambda rows, err: np.bincount(rows, err, size) / len(flat)
        adam.update([
            sum(gradient(member[flat, k], error) for k in range(member.shape[1])) + 1e-5 * weights,
            gradient(flat[at - 1], error[at]) + 1e-4 * model.before,
            gradient(flat[at], error[at - 1]) + 1e-4 * model.after,
            np.array([error.sum(), after_clean.sum(), after_toxic.sum()]) / len(flat) + 1e-4 * model.chain * [0, 1, 1],
        ])
    return model


def fit_to_texts(samples: list[tuple[bytes, int]], toxic_share: float | None = None) -> ToxicityModel:
    """Fit to whole texts labelled toxic (1) or clean (0): marking words label the tokens.

    ``toxic_share`` is that of all texts, if the samples have another. The bias
    needs no correction for it: the field is fitted to a fixed number of clean
    segments for each toxic one.
    """
    marks = mark_tokens(samples, toxic_share)
    return train_toxicity_model((t, np.array([label and any(m in marks for m in traits(word_form(w))) for w in t.split()])) for t, label in samples)


def tag_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and the offending ``spans`` (UTF-8 byte offsets) for every row of ``docs``.

    Null, empty and blank texts score 0 and have no spans.
    """

    def scorer(texts: list[bytes]) -> list[pa.Array]:
        scores, spans = model.score(texts)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(scores), pa.array(spans, kind)]

    return score_texts(docs, scorer, "score double, spans array<struct<start:int,end:int>>")
