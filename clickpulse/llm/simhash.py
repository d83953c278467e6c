"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's 64-bit fingerprint is the majority vote, bit by bit, of the XXH64
hashes of its word shingles. All pairs of fingerprints within ``max_bits``
differing bits are found by a generalised pigeonhole search: the 64 bits are
split into parts, part i gets a threshold t_i, and since the thresholds leave
no way for two close fingerprints to exceed every one of them, each close pair
agrees up to t_i bits on some part. Bits that tend to agree share a part, and
the thresholds (unequal, some parts unused) are those with the lowest expected
work. The plan changes the cost only, never the links found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.llm.components import connected_components
from clickpulse.llm.texts import small_side
from clickpulse.session import materialize

BITS = 64
SHINGLE_SEED = 42
#: Shingles of a text whose votes are added up in one go.
VOTES_AT_ONCE = 1 << 16
#: Rows of one signature that are compared in one go; larger groups are cut into tiles.
TILE_ROWS = 8192
#: Cost of comparing one candidate pair, in units of moving one signature row.
PAIR_COST = 0.05


def text_fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of one UTF-8 text, as an unsigned 64-bit number.

    Only A-Z is lower-cased; words are separated by ASCII white space. A text of
    fewer words than a shingle counts as one shingle; no words (or null) gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SHINGLE_SEED)
    shingles = map(b" ".join([b"%b"] * shingle_words).__mod__, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes, votes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.zeros(BITS)
    for at in range(0, n, VOTES_AT_ONCE):
        part = np.fromiter(islice(hashes, VOTES_AT_ONCE), np.uint64)
        votes += np.ones(len(part), np.float32) @ _bits(part).astype(np.float32)  # whole numbers, exact up to 2**24 of them
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row of ``docs``."""
    return _with_fingerprint(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), shingle_words)


def _with_fingerprint(rows: DataFrame, shingle_words: int) -> DataFrame:
    """The first column of ``rows`` as it is, and ``fp`` of the UTF-8 text in the second."""
    kept = rows.schema[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [kept.name, "fp"])

    return rows.mapInArrow(run, StructType([kept, StructField("fp", LongType())]))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` or fewer differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``fp`` and ``component_id``, the
    smallest doc_id reachable over links. Null, empty and blank texts have
    fingerprint 0 and are linked like any other; so are rows with a null or
    repeated doc_id. component_id is null in a group without any doc_id.
    """
    prints, groups = _groups(docs, shingle_words, max_bits)
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def _groups(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows; and of each one its group (``near``) with the smallest doc_id there.

    Fingerprints are linked, not ids, which may be null or stand for several texts.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    plan = plan_parts(*bit_moments(distinct), max_bits)
    linked = connected_components(close_pairs(distinct.select("fp", F.col("fp").alias("rep")), plan, max_bits))
    members = distinct.join(linked, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("component", "fp").alias("near"))
    several = members.groupBy("near").agg(F.min("first_id").alias("smallest"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = members.join(small_side(several), "near", "left").select("fp", "near", F.coalesce("smallest", "first_id").alias("component_id"))
    return prints, groups


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs``, all columns, of each group of near copies: that with the smallest doc_id.

    Rows are judged one by one. Where an id is null or repeated, it doesn't tell
    which row is meant, so those rows are looked up by their fingerprint.
    """
    prints, groups = _groups(docs, shingle_words, max_bits)
    unclear = materialize(prints.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("id")))
    later = prints.join(groups, "fp").where("doc_id != component_id").select(F.col("doc_id").alias("id"))
    if unclear.isEmpty():
        later = small_side(later)
        return docs.join(later, docs["doc_id"] == later["id"], "left_anti")
    settled, unclear = small_side(later.union(unclear).distinct()), small_side(unclear)
    clear = docs.join(settled, docs["doc_id"].eqNullSafe(settled["id"]), "left_anti")
    rows = docs.join(unclear, docs["doc_id"].eqNullSafe(unclear["id"]), "left_semi").select(F.struct(*docs.columns).alias("row"), F.col("text").cast("binary"))
    first = _with_fingerprint(rows, shingle_words).join(groups, "fp").where(F.col("row.doc_id").eqNullSafe(F.col("component_id")))
    one = first.groupBy("near").agg(F.min_by("row", F.struct("fp", F.xxhash64("row.text"))).alias("row"))
    return clear.unionByName(one.select("row.*"))


def _bits(fp: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(fp).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_moments(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set, over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            n += len(bits)
            both += bits.T @ bits
        cells = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], ["cell", "n"])

    cells = distinct.select("fp").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        flat[cell] = n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def _group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of near-equal size, correlated bits together."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(left, key=lambda b: (related[b, sorted(left)].sum(), -b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _ball(width: int, radius: int) -> int:
    return sum(math.comb(width, r) for r in range(radius + 1))


def plan_parts(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, for the lowest expected work.

    The thresholds of the used parts satisfy sum(t_i + 1) = max_bits + 1. For
    each number of parts, dynamic programming allots that sum; the expected
    candidates of a part come from how often each of its bits is set.
    """
    p = np.diag(both) / max(n, 1)
    agree = p**2 + (1 - p) ** 2
    best: tuple[float, list] = (math.inf, [])
    for parts in range(1, max_bits + 2):
        groups = _group_bits(n, both, parts)
        plans = {0: (0.0, [])}  # allotted sum -> cost, chosen parts
        for group in groups:
            far = np.array([1.0])  # chance of each distance on this part
            for b in group:
                far = np.convolve(far, [agree[b], 1 - agree[b]])
            new = dict(plans)
            for used, (cost, chosen) in plans.items():
                for t in range(max_bits + 1 - used):
                    rows = n * _ball(len(group), (t + 1) // 2)
                    seen = _ball(len(group), t // 2)  # the same pair meets under up to so many signatures
                    total = cost + rows + PAIR_COST * n * n / 2 * far[: t + 1].sum() * seen
                    if total < new.get(used + t + 1, (math.inf,))[0]:
                        new[used + t + 1] = (total, [*chosen, (group, t)])
            plans = new
        best = min(best, plans.get(max_bits + 1, best), key=lambda x: x[0])
    return best[1]


def _flips(group: list[int], radius: int) -> np.ndarray:
    return np.array([sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(group, r)], np.uint64)


def close_pairs(distinct: DataFrame, plan: list[tuple[list[int], int]], max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all representatives within ``max_bits`` bits.

    Each fingerprint is written under every value of a part within half the
    part's threshold (one bit further where the threshold is odd), so two that agree up to the threshold meet under a common value.
    Meeting fingerprints are compared in full. Groups of close fingerprints
    come back as stars, not as all pairs. A value shared by more than
    ``TILE_ROWS`` fingerprints is cut into tiles, and each pair of tiles is
    compared on its own.
    """
    masks = [np.uint64(sum(1 << b for b in group)) for group, _ in plan]
    flips = [_flips(group, (t + 1) // 2) for group, t in plan]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                piece = batch.slice(at, 2000)
                fp = piece.column(0).to_numpy().view(np.uint64)
                for part, (mask, flip) in enumerate(zip(masks, flips)):
                    value = ((fp & mask)[:, None] ^ flip[None, :]).ravel().view(np.int64)
                    rows = np.repeat(np.arange(len(fp)), len(flip))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(value), part, np.int32)), pa.array(value), piece.column(0).take(pa.array(rows)), piece.column(1).take(pa.array(rows))],
                        ["part", "value", "fp", "rep"],
                    )

    signed = distinct.where("rep is not null").select("fp", "rep").mapInArrow(sign, "part int, value long, fp long, rep long")
    tiles = (
        signed.groupBy("part", "value").count().where(F.col("count") > TILE_ROWS)
        .select("part", "value", F.ceil(F.col("count") / (TILE_ROWS // 2)).cast("int").alias("tiles"))
    )
    own = F.pmod(F.xxhash64("fp"), F.coalesce("tiles", F.lit(1))).cast("int")
    tiled = (
        signed.join(tiles, ["part", "value"], "left")
        .select("part", "value", "fp", "rep", own.alias("own"), F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)).alias("other"))
        .select("part", "value", F.least("own", "other").alias("t1"), F.greatest("own", "other").alias("t2"), "fp", "rep")
    )
    keys = ["part", "value", "t1", "t2"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in range(6)])
            rows = np.concatenate([*kept, rows])
            last = len(rows) - 1 - np.argmin((rows[::-1, :4] == rows[-1, :4]).all(1)) if len(rows) and not (rows[:, :4] == rows[-1, :4]).all() else -1
            kept = [rows[last + 1 :]]  # the last signature may go on in the next batch
            yield _stars(rows[: last + 1], max_bits)
        if kept:
            yield _stars(kept[0], max_bits)

    return tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def _stars(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Compare rows of equal signature (sorted; columns 0-3) and join the close ones into stars."""
    fp, rep = np.ascontiguousarray(rows[:, 4]).view(np.uint64), rows[:, 5]
    n = len(rows)
    new = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(1)) + 1 if n else np.array([], int)
    end = np.repeat(np.append(new, n), np.diff(np.concatenate([[0], new, [n]]))) if n else new
    labels, at, step = np.arange(n), np.arange(n), 1
    left, right = [], []
    while len(at := at[at + step < end[at]]):
        close = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
        left.append(close)
        right.append(close + step)
        step += 1
        if sum(map(len, left)) > 4_000_000:
            labels = join_labels(labels, np.concatenate(left), np.concatenate(right))
            left, right = [], []
    if left:
        labels = join_labels(labels, np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(rep[labels] != rep)
    pairs = np.unique(np.column_stack([rep[moved], rep[labels[moved]]]), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels (each the smallest index of its group) after joining ``left[i]`` with ``right[i]``."""
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, labels[left], low)
        np.minimum.at(new, labels[right], low)
        new = new[new]
        while (new != (jumped := new[new])).any():
            new = jumped
        if (new == labels).all():
            return labels
        labels = new
