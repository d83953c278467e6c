"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

Each batch of texts is cut into marked words (a run of spaces, written ``▁``,
with the characters after it), which no piece of the vocabulary crosses. The
distinct words are visited in sorted order, which is a depth-first walk of
their trie: the forward pass of a word starts from the states already computed
for the prefix it shares with the word before.

For a UNIGRAM model the forward score is the sum of piece scores; the result can
differ from that of the sentencepiece library. For a BPE
model a piece may follow another only if merging the two joined texts gives
back exactly that pair; a sequence whose neighbours all pass is the BPE
encoding, so one path survives and equals what merging the whole word gives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from clickpulse.llm.texts import small_batches

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, CONTROL, BYTE = 1, 3, 6
UNKNOWN_PENALTY = 10.0
#: Encoded words a task keeps for later batches.
CACHE_WORDS = 600_000
#: Judged pairs of pieces that a task keeps.
CACHE_PAIRS = 500_000
BATCH_BYTES = 1_000_000
#: Rows of ids decoded in one go.
DECODE_ROWS = 200


@lru_cache(maxsize=2)
def load_model(content: bytes) -> PieceModel:
    """One model per worker process, which keeps its encoded words from task to task."""
    return PieceModel(content)


class PieceModel:
    """Vocabulary of a SentencePiece model file, with encoding and decoding.

    Models with text normalisation, user-defined symbols or pieces that cross
    word marks are refused, since their results would differ.
    """

    def __init__(self, content: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(content)
        norm, train = proto.normalizer_spec, proto.trainer_spec
        self.kind = train.model_type
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or self.kind not in (UNIGRAM, BPE):
            raise ValueError("only UNIGRAM and BPE models without text normalisation are supported")
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece of this model crosses a word mark")
        if any(p.type not in (NORMAL, 2, CONTROL, BYTE) for p in proto.pieces) or not train.byte_fallback:
            raise ValueError("user-defined symbols and models without byte fallback are not supported")
        # Each piece, and each single byte, as the four bytes of its id.
        self.coded: dict[str | int, bytes] = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.coded |= {int(p.piece[3:5], 16): i.to_bytes(4, "little") for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.longest = max(map(len, self.ids))
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                sizes.setdefault(piece[-3:], set()).add(len(piece))
        self.endings = {end: (*sorted(found, reverse=True), 2, 1) for end, found in sizes.items()}  # lengths of the pieces that end so
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.surfaces = pa.array(
            [
                bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b""
                for p in proto.pieces
            ],
            pa.binary(),
        )
        self.word = self._word_pattern()
        self._characters = len(proto.pieces)  # characters outside the vocabulary are numbered from here
        self._pairs: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}

    def _word_pattern(self) -> re.Pattern:
        """Cut at word marks and where letters meet other characters, as far as no piece spans such a place."""
        alone = re.compile(r"[^\W\d_]")
        mixed = [p for p in self.ids if alone.search(p) and not re.fullmatch(r"[^\W\d_]+", p.lstrip(SPACE))]
        apart = "".join(sorted({c for p in mixed for c in alone.findall(p)}))  # letters that pieces join with other characters
        letter = rf"[^\W\d_{re.escape(apart)}]"
        if any(re.search(rf"{letter}(?!{letter})[^{SPACE}]|(?!{letter})[^{SPACE}]{letter}", p) for p in self.ids):
            return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        return re.compile(rf"{SPACE}*{letter}+|{SPACE}*(?:(?!{letter})[^{SPACE}])+|{SPACE}+")

    def marked_words(self, text: str) -> list[str]:
        return self.word.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Piece ids of each text, as little-endian 32-bit integers."""
        cut = [self.marked_words(t) for t in texts]
        if len(self._words) > CACHE_WORDS:
            self._words = {}
        if len(self._pairs) > CACHE_PAIRS:
            self._pairs = {}
        self._encode_words(sorted(set().union(*cut).difference(self._words)))
        return [b"".join(map(self._words.__getitem__, words)) for words in cut]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of piece ids; a null list gives an empty text."""
        found = self.surfaces.take(ids.flatten())
        cuts = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(found), 0).to_numpy()))
        cuts = cuts[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))]
        data = memoryview(found.buffers()[2] or b"")
        return [bytes(data[a:b]).removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]

    def _encode_words(self, ordered: list[str]) -> None:
        forward = self._best if self.kind == UNIGRAM else self._merged
        states: list = [(0, "")]  # for each prefix: score (BPE: number of the last piece), last piece
        before = ""
        for word in ordered:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            forward(word, states)
            self._words[word] = self._walk_back(word, states)
            before = word

    def _best(self, word: str, states: list) -> None:
        for end in range(len(states), len(word) + 1):
            best = (-math.inf, "")
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                score = self.scores.get(piece, self.unknown if start == end - 1 else -math.inf)
                if (score := states[start][0] + score) > best[0]:
                    best = (score, piece)
            states.append(best)

    def _merged(self, word: str, states: list) -> None:
        ids, pairs, endings = self.ids, self._pairs, self.endings
        numbers = self._characters + 0x110000
        for end in range(len(states), len(word) + 1):
            for size in endings.get(word[end - 3 : end], (2, 1)) if end > 2 else range(end, 0, -1):
                if size > end:
                    continue
                piece = word[end - size : end]
                number = ids.get(piece) or (self._characters + ord(piece) if size == 1 else None)
                if number:
                    before = states[end - size]
                    pair = before[0] * numbers + number
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.merge(before[1] + piece) == [p for p in (before[1], piece) if p]
                    if fits:
                        states.append((number, piece))
                        break

    def merge(self, text: str) -> list[str]:
        """BPE by definition: join the best-scored neighbours (the first of equals) until none fit."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            if (best := max(joined)) == -math.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _walk_back(self, word: str, states: list) -> bytes:
        out, end, coded = [], len(word), self.coded
        while end:
            piece = states[end][1]
            out.append(coded.get(piece) or b"".join(coded[b] for b in piece.encode()))
            end -= len(piece)
        out.reverse()
        return b"".join(out)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` for every row of ``docs``.

    ``model`` is the content of a SentencePiece model file. A null or empty text
    has no tokens; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in small_batches(batches, 1, BATCH_BYTES):
            coded = pieces.encode(t or "" for t in batch.column(1).to_pylist())
            counts = np.fromiter((len(c) // 4 for c in coded), np.int32, len(coded))
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(counts)], ["doc_id", "token_ids", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens int")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """The columns of ``encode_texts`` with the decoded ``text``; null token_ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODE_ROWS):
                part = batch.slice(at, DECODE_ROWS)
                texts = pa.array(pieces.decode(part.column(1)), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "text"])

    rows = encoded.select("doc_id", "token_ids", "n_tokens")
    return rows.mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens int, text string")
