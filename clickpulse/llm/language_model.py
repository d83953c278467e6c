"""Probability of texts under a lattice of segmentations.

A word can come about as a whole, with the frequency it has in the training
texts, or as a stem with up to three marks behind it. A stem, in turn, is one of
the training words or spelled in pieces of an existing vocabulary, in any
segmentation. A forward recursion in log space adds up all of them. The
vocabulary's own scores are the starting weights of the pieces; one expectation
step over all distinct training stems turns them into probabilities. Pieces
never cross words, so each distinct stem of the corpus passes the lattice once,
however often it occurs.

Each language of the training texts has word frequencies of its own, which fall
back on those of all texts. The probability of a text is the sum over the
languages it may be in; its own language label is not looked at. The words that
a text has used so far raise their own chance to come again.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.pieces import SPACE, UNIGRAM, load_model
from clickpulse.llm.texts import small_batches
from clickpulse.session import materialize, new_run_dir

#: Weight of the vocabulary's own scores, in pieces.
PRIOR_PIECES = 500.0
#: Part of each training word's count that goes to composed words, and of each stem's to spelled stems.
DISCOUNT = 0.6
#: The marks behind a stem: up to three of the 32 in ASCII.
MARKS = r".([!-/:-@\[-`{-~]{1,3})$"
MOST_MARKS = 1 + 32 + 32**2 + 32**3
#: Weight of the corpus against the text so far, in tokens.
CORPUS_TOKENS = 600.0
#: Languages with frequencies of their own; the texts of all others are counted together.
MOST_LANGUAGES = 15
BLOCK_BYTES = 16_000_000
BLOCKS_PER_TASK = 1 << 20
CODED = "block long, kind int, place int, word binary, n array<int>, doc_id long, held_out boolean, places binary"
#: Repeated words of one text that are weighed at once.
WORDS_AT_ONCE = 1 << 20


def starting_weights(model: bytes) -> dict[str, float]:
    """Log-probability of each piece from the vocabulary's scores; bytes are written ``<0x..>``.

    Scores of a unigram model are log-probabilities. Those of a merge list are
    ranks, to which Zipf's law gives probabilities. Bytes share the least one.
    """
    pieces = load_model(model)
    scores = pieces.scores
    weight = {p: math.exp(s) if pieces.kind == UNIGRAM else 1 / (2 - s) for p, s in scores.items()}
    least = min(weight.values())
    weight |= {f"<0x{b:02X}>": least / 256 for b in range(256)}
    total = sum(weight.values())
    return {p: math.log(w / total) for p, w in weight.items()}


class Lattice:
    """Sums over all segmentations of words, reusing the states of shared prefixes."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.longest = max(map(len, weights))
        self.states, self.before = [0.0], ""

    def _bytes(self, char: str) -> float:
        return sum(self.weights[f"<0x{b:02X}>"] for b in char.encode())

    def log_probability(self, word: str) -> float:
        weights, states, longest = self.weights, self.states, self.longest
        del states[len(os.path.commonprefix((self.before, word))) + 1 :]
        self.before = word
        for end in range(len(states), len(word) + 1):
            total = None
            for start in range(end - longest if end > longest else 0, end):
                if (weight := weights.get(word[start:end])) is not None:
                    x = states[start] + weight
                    if total is None:
                        total = x
                    elif x > total:
                        total = x + math.log1p(math.exp(total - x))
                    else:
                        total += math.log1p(math.exp(x - total))
            if word[end - 1] not in weights:  # a character outside the vocabulary is spelled in bytes
                x = states[end - 1] + self._bytes(word[end - 1])
                total = x if total is None else float(np.logaddexp(total, x))
            states.append(total)
        return states[-1]

    def add_expected(self, word: str, times: float, counts: dict[str, float]) -> None:
        """Share ``times`` occurrences of the word among the pieces of its segmentations."""
        self.log_probability(word)
        weights, states = self.weights, self.states
        share = [0.0] * len(word) + [times]
        for end in range(len(word), 0, -1):
            if share[end] < 1e-6 * times:
                continue
            for start in range(end - self.longest if end > self.longest else 0, end):
                piece = word[start:end]
                if (weight := weights.get(piece)) is not None:
                    part = share[end] * math.exp(states[start] + weight - states[end])
                    counts[piece] += part
                    share[start] += part
            if word[end - 1] not in weights:
                part = share[end] * math.exp(states[end - 1] + self._bytes(word[end - 1]) - states[end])
                share[end - 1] += part
                for b in word[end - 1].encode():
                    counts[f"<0x{b:02X}>"] += part


def _marked(word: bytes) -> str:
    return SPACE + word.decode("utf-8", "replace")


class Places(dict):
    """Numbers words in the order they come."""

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        return place


def main_languages(docs: DataFrame, held_out: Column, language: Column) -> dict[str, int]:
    """The most frequent languages of the training texts, with their numbers of texts."""
    named = docs.where(~held_out).groupBy(language.cast("string").alias("language")).count().where("language is not null")
    return dict(map(tuple, named.orderBy(F.desc("count"), "language").limit(MOST_LANGUAGES).collect()))


def _lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def code_texts(docs: DataFrame, held_out: Column, language: Column, languages: list[str]) -> DataFrame:
    """Texts as numbered words, in blocks that each have their own list of words.

    Rows of kind 0 hold a word of a block with its training counts, first in
    texts of no listed language, then in those of each. Rows of kind 1 hold a
    document. A word is then looked up once per block, not per occurrence.
    """
    width = len(languages) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() * BLOCKS_PER_TASK
        kinds = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("place", pa.int32()), ("word", pa.binary()), ("n", pa.list_(pa.int32())), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("places", pa.binary())])
        for batch in small_batches(batches, 1, BLOCK_BYTES):
            places, coded = Places(), []
            for text in batch.column(1):
                words = (text.as_py() or b"").lower().split()
                coded.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
            training = [c * width + k for c, held, k in zip(coded, batch.column(2).to_pylist(), batch.column(3).to_pylist()) if not held]
            counts = np.bincount(np.concatenate([np.zeros(0, np.int32), *training]), minlength=len(places) * width)
            n, m = len(places), batch.num_rows
            nulls = lambda size, kind: pa.nulls(size, kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), pa.array(np.zeros(n, np.int32)), pa.array(np.arange(n, dtype=np.int32)), pa.array(list(places), pa.binary()), _lists(counts.astype(np.int32).reshape(n, width)), nulls(n, pa.int64()), nulls(n, pa.bool_()), nulls(n, pa.binary())],
                schema=kinds,
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(m, block)), pa.array(np.ones(m, np.int32)), nulls(m, pa.int32()), nulls(m, pa.binary()), nulls(m, pa.list_(pa.int32())), batch.column(0), batch.column(2), pa.array([c.tobytes() for c in coded], pa.binary())],
                schema=kinds,
            )
            block += 1

    number = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), language.cast("string"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), held_out, F.coalesce(number, F.lit(0)).cast("int"))
    path = new_run_dir(docs.sparkSession, "language-model") + "/coded"
    rows.mapInArrow(run, CODED).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(CODED).parquet(path)


def count_words(coded: DataFrame, width: int) -> DataFrame:
    """Distinct words with their stems and marks, written once.

    ``parts`` has the training tokens by language and ``n`` their sum;
    ``forms`` is the number of different training words with the same stem.
    """
    sums = [F.sum(F.col("n")[k]) for k in range(width)]
    words = coded.where("kind = 0").groupBy("word").agg(F.array(*sums).alias("parts"))
    marks = F.regexp_extract(F.right(F.col("word").cast("string"), F.lit(4)), MARKS, 1)
    words = words.withColumn("n", F.expr("aggregate(parts, 0L, (a, x) -> a + x)")).withColumn("marks", marks)
    words = words.withColumn("stem", F.substring("word", F.lit(1), F.length("word") - F.length("marks")))
    # A stem has at most MOST_MARKS words, so no group outgrows its task.
    return materialize(words.withColumn("forms", F.count_if(F.col("n") > 0).over(Window.partitionBy("stem"))))


def piece_weights(words: DataFrame, model: bytes) -> tuple[dict[str, float], float]:
    """Log-probabilities of the pieces and of the end of a stem, from all distinct training stems.

    What comes back to the driver is bounded by the size of the vocabulary.
    """
    start = starting_weights(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = Lattice(start), defaultdict(float)
        for batch in batches:
            stems = defaultdict(float)  # the words of a stem add up to one
            for stem, forms in zip(*(c.to_pylist() for c in batch.columns)):
                stems[_marked(stem)] += 1 / forms
            for stem in sorted(stems):
                lattice.add_expected(stem, stems[stem], counts)
                counts[""] += stems[stem]
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.float64())], ["piece", "n"])

    found = words.where("n > 0").select("stem", "forms").mapInArrow(run, "piece string, n double").groupBy("piece").agg(F.sum("n")).collect()
    counts = dict(map(tuple, found))
    total = sum(counts.values()) + PRIOR_PIECES + 1
    weights = {p: math.log((counts.get(p, 0.0) + PRIOR_PIECES * math.exp(w)) / total) for p, w in start.items()}
    return weights, math.log((counts.get("", 0.0) + 1) / total)


def _discounted(counts: np.ndarray, total: np.ndarray | float, rest: np.ndarray | float) -> np.ndarray:
    """Log-probability of what was counted, less the discount, plus what it falls back on."""
    return np.logaddexp(np.log(np.maximum((counts - DISCOUNT) / (total + 1), 1e-300)), rest)


class TextScorer:
    """Adds up the texts of a block from the counts and weights of its words.

    ``weights`` has the log-probability of each word in each language, ``ends``
    that of the end of a text and ``prior`` that of the language itself.
    """

    def __init__(self, counts: np.ndarray, weights: np.ndarray, ends: np.ndarray, prior: np.ndarray):
        self.counts = np.column_stack([counts > 0, np.log10(counts + 0.1)])
        self.weights = weights + math.log(CORPUS_TOKENS)
        self.chances = np.exp(self.weights)
        self.start = prior + ends + math.log(CORPUS_TOKENS)

    def add(self, at: np.ndarray) -> tuple[int, float, float, float]:
        """Words, known words, summed log-counts and log10 probability of one text, from the places of its words."""
        known, counts = self.counts[at].sum(0).tolist()
        ordered = np.sort(at)
        new = np.ones(len(at), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        first = np.flatnonzero(new)
        before = (np.arange(len(at)) - first[np.cumsum(new) - 1])[~new]
        repeated = ordered[~new]
        total = self.start + self.weights[ordered[new]].sum(0)
        for i in range(0, len(repeated), WORDS_AT_ONCE):
            part = slice(i, i + WORDS_AT_ONCE)
            total = total + np.log(before[part, None] + self.chances[repeated[part]]).sum(0)
        score = np.logaddexp.reduce(total) - np.log(np.arange(len(at) + 1) + CORPUS_TOKENS).sum()
        return len(at), known, counts, score / math.log(10)


def score_probability(docs: DataFrame, held_out: Column, model: bytes, language: Column | None = None) -> DataFrame:
    """Log-probability of every text of ``docs`` (``doc_id``, ``text``), learned from the rows that are not ``held_out``.

    ``model`` is the content of a SentencePiece model file. ``language`` names
    the language of a training text, where it is known; without it, all texts
    are counted together. Only A-Z is lower-cased; words are separated by ASCII
    white space, and an end token closes each text. Returns per row ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    counts) and ``score`` (under the lattice). Null texts count as empty and
    have only the end token.
    """
    held_out, language = F.coalesce(held_out, F.lit(False)), F.lit(None) if language is None else language
    languages = main_languages(docs, held_out, language)
    width = len(languages) + 1
    coded = code_texts(docs, held_out, language, list(languages))
    words = count_words(coded, width)
    training_texts = coded.where("kind = 1 and not held_out").count()
    part_sizes = [f(F.col("parts")[k]) for f in (lambda n: F.count_if(n > 0), lambda n: F.coalesce(F.sum(n), F.lit(0))) for k in range(width)]
    stems = F.coalesce(F.sum(1 / F.col("forms")), F.lit(0.0))  # the words of a stem add up to one
    known_words, known_stems, word_tokens, *by_language = words.where("n > 0").agg(F.count("*"), stems, F.coalesce(F.sum("n"), F.lit(0)), *part_sizes).first()
    marks = dict(words.where("n > 0").groupBy("marks").count().collect())  # at most MOST_MARKS
    weights, word_end = piece_weights(words, model)
    tokens = word_tokens + training_texts
    known = known_words + (training_texts > 0)
    scale = math.log10(tokens + 0.1 * (known + 1))
    composed = math.log((DISCOUNT * known + 1) / (tokens + 1))
    spelled = math.log((DISCOUNT * known_stems + 1) / (known_words + 1)) + word_end

    # What the discount takes from the words of a language goes to the frequencies of all texts.
    texts_in = np.array([training_texts - sum(languages.values()), *languages.values()])
    known_in, tokens_in = np.array(by_language).reshape(2, width) + [texts_in > 0, texts_in]
    shared = np.log((DISCOUNT * known_in + 1) / (tokens_in + 1))
    text_end = math.log(max(training_texts - DISCOUNT, 0.1) / (tokens + 1))

    ends, prior = _discounted(texts_in, tokens_in, text_end + shared), np.log((texts_in + 1) / (training_texts + width))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(weights)
        for batch in batches:
            _, parts, n, behind, stem, forms = batch.columns
            marked = list(map(_marked, stem.to_pylist()))
            found = np.zeros(len(marked))
            for i in sorted(range(len(marked)), key=marked.__getitem__):
                found[i] = lattice.log_probability(marked[i])
            found = _discounted(forms.to_numpy(), known_words, found + spelled)
            found += np.log([(marks.get(m, 0) + 0.1) / (known_words + 0.1 * MOST_MARKS) for m in behind.to_pylist()])
            found = _discounted(n.to_numpy(), tokens, found + composed)
            yield pa.RecordBatch.from_arrays([batch.column(0), parts, pa.array(found.astype(np.float32))], ["word", "parts", "weight"])

    # Counts are mostly zero and small when compressed, so the weights in each language follow from them only after the shuffle.
    weighed = words.mapInArrow(weigh, "word binary, parts array<long>, weight float")
    looked_up = coded.where("kind = 0").select("block", "kind", "place", "word").join(weighed, "word").select(
        "block", "kind", "place", "parts", "weight", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("boolean").alias("held_out"), F.lit(None).cast("binary").alias("places")
    )
    texts = coded.where("kind = 1").select("block", "kind", "place", F.lit(None).cast("array<long>").alias("parts"), F.lit(None).cast("float").alias("weight"), "doc_id", "held_out", "places")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, scorer = None, [], None  # the words of the current block
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(kinds) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(a, b - a)
                if blocks[a] != block:
                    block, parts, scorer = blocks[a], [], None
                if kinds[a] == 0:
                    parts.append((part.column(3).flatten().to_numpy().reshape(-1, width), part.column(4).to_numpy()))
                    continue
                if scorer is None:
                    counts, found = map(np.concatenate, zip((np.zeros((0, width)), np.zeros(0)), *parts))
                    scorer = TextScorer(counts.sum(1), _discounted(counts, tokens_in, found[:, None] + shared), ends, prior)
                out = np.array([scorer.add(np.frombuffer(p.as_py(), np.int32)) for p in part.column(7)])
                size = out[:, 0].astype(np.int64) + 1
                seen = out[:, 1].astype(np.int64) + (training_texts > 0)
                base = out[:, 2] + math.log10(training_texts + 0.1) - size * scale
                yield pa.RecordBatch.from_arrays(
                    [part.column(5), part.column(6), pa.array(size), pa.array(seen), pa.array(np.full(len(size), tokens)), pa.array(base), pa.array(out[:, 3])],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    rows = looked_up.unionByName(texts).repartition("block").sortWithinPartitions("block", "kind", "place")
    return rows.mapInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
