"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of vectors in whole numbers. Rows are kept by column,
and each anchor reads the columns in descending order of its own components.
After each few columns the smallest and largest contribution that the rest can
still make bound every row's score, and rows that can no longer fall into a
wanted range of scores are dropped. What is left at the end has its exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import materialize

#: Rows and anchors that a task compares.
SLICE_ROWS, SLICE_ANCHORS = 32_768, 8_192
#: Columns that are read between two looks at the bounds.
STEP = 8


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """Usable rows with their vectors in whole numbers, one for each vec_id."""
    x = F.transform(F.col("embedding").cast("array<double>"), lambda c: c * scale)
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.select("vec_id", "label", x.alias("v")).where("vec_id is not null and label is not null and v is not null").where(finite)
    return rows.select("vec_id", "label", F.transform("v", lambda c: F.floor(c).cast("double")).alias("v"))


def scan(anchor: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, bottom: float, top: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the rows of ``columns`` that score from ``bottom`` to ``top``.

    ``low`` and ``high`` bound each column. Without a bottom, rows that ``most``
    others are sure to beat may be left out.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack([anchor * low, anchor * high]), axis=0)[:, order]
    rest = np.cumsum(np.hstack([ends, np.zeros((2, 1))])[:, ::-1], axis=1)[:, ::-1]  # what columns k and later can add
    at, scores = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for k in range(0, len(order), STEP):
        read = order[k : k + STEP]
        part = columns[read] if len(at) == columns.shape[1] else columns[np.ix_(read, at)]
        scores = scores + anchor[read] @ part
        least, more = rest[:, min(k + STEP, len(order))]
        bar = bottom
        if bottom == -np.inf and len(at) > most:
            bar = np.partition(scores, len(at) - most)[len(at) - most] + least
        keep = (scores + more >= bar) & (scores + least <= top)
        if not keep.all():
            at, scores = at[keep], scores[keep]
    return at, scores


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    """The vectors of a column as rows; they have one length."""
    flat = table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _in_slices(points: DataFrame, anchors: DataFrame, extra: list[str]):
    """Both sides cut into slices, each slice of rows beside each slice of anchors; vectors of different length never meet."""
    slices, parts = (max(1, -(-side.count() // size)) for side, size in ((points, SLICE_ROWS), (anchors, SLICE_ANCHORS)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    other = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["size", "slice", "part"]
    rows = points.select(F.size("v").alias("size"), own(slices).alias("slice"), other(parts).alias("part"), "vec_id", "label", "v")
    asked = anchors.select(F.size("v").alias("size"), own(parts).alias("part"), other(slices).alias("slice"), "vec_id", "label", "v", *extra)
    return rows.groupBy(*key).cogroup(asked.groupBy(*key))


def _best(points: DataFrame, anchors: DataFrame, most: int, same_label: bool, ranges: list[str]) -> DataFrame:
    """``anchor_id``, ``other_id`` and ``score`` of each slice's best rows for each anchor.

    Those are the ``most`` best of the anchor's label, or of each of the ranges
    of scores (columns of equally long arrays, ``bottoms`` and ``tops``) among
    the other labels.
    """

    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if rows.num_rows and asked.num_rows:
            rows = rows.sort_by([("label", "ascending"), ("vec_id", "ascending")])  # so the first of equal scores has the smaller id
            labels, ids, columns = rows.column("label").to_numpy(), rows.column("vec_id").to_numpy(), np.ascontiguousarray(_matrix(rows, "v").T)
            low, high = columns.min(1), columns.max(1)
            bounds = [asked.column(c).to_pylist() for c in ranges] or [[[-np.inf]] * asked.num_rows, [[np.inf]] * asked.num_rows]
            for anchor_id, label, vector, bottoms, tops in zip(asked.column("vec_id").to_pylist(), asked.column("label").to_pylist(), _matrix(asked, "v"), *bounds):
                a, b = np.searchsorted(labels, [label, label + 1])
                span = slice(a, b) if same_label else slice(None)
                if same_label and a == b:
                    continue
                at, scores = scan(vector, columns[:, span], low, high, min(bottoms), max(tops), most + 1)
                other, label_of = ids[span][at], labels[span][at]
                fit = (other != anchor_id) & ((label_of == label) == same_label)
                other, scores = other[fit], scores[fit]
                order = np.lexsort((other, -scores))
                wanted = np.zeros(len(order), bool)
                for bottom, top in zip(bottoms, tops):
                    inside = np.flatnonzero((scores[order] >= bottom) & (scores[order] <= top))[:most]
                    wanted[inside] = True
                chosen = order[wanted]
                found.append((np.full(len(chosen), anchor_id), other[chosen], scores[chosen].astype(np.int64)))
        columns_out = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else ((), (), ()))]
        return pa.table([pa.array(c, pa.int64()) for c in columns_out], ["anchor_id", "other_id", "score"])

    return _in_slices(points, anchors, ranges).applyInArrow(run, "anchor_id long, other_id long, score long")


def _ranked(pairs: DataFrame, key: list[str], most: int) -> DataFrame:
    """The ``most`` best pairs of each key with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "other_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score nearly as high.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Components are multiplied by ``scale`` and rounded down. The
    positives of an anchor are the best other rows of its label, as many as
    asked for. A negative scores at least ``least_percent`` of the positive and
    at most as much as it. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; equal scores rank
    by the smaller id. Anchors without positives or negatives give no row.

    Rows without an id, a label or a vector, and those with a null or non-finite
    component, take no part. Of rows that repeat an id, the one with the smallest
    label and vector counts. Vectors are compared with those of their own length.
    Scores are exact below 2**53.
    """
    usable = whole_vectors(embeddings, scale)
    points = materialize(usable.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("x")).select("vec_id", F.col("x.label").cast("long").alias("label"), "x.v"))
    anchors = points.where(is_anchor)
    close = _ranked(_best(points, anchors, positives, True, []), ["anchor_id"], positives)
    close = materialize(close.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")).where("positive_score >= 0"))
    range_of = F.struct((F.col("positive_score") * least_percent / 100.0 - 1e-6).alias("bottom"), F.col("positive_score").cast("double").alias("top"))
    ranges = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(range_of).alias("r"))  # at most ``positives`` each
    asked = anchors.join(ranges, "vec_id").select("vec_id", "label", "v", F.col("r.bottom").alias("bottoms"), F.col("r.top").alias("tops"))
    near = _best(points, materialize(asked), negatives, False, ["bottoms", "tops"])
    fits = (F.col("score") * 100 >= F.col("positive_score") * least_percent) & (F.col("score") <= F.col("positive_score"))
    ranked = _ranked(close.join(near, "anchor_id").where(fits), ["anchor_id", "positive_id"], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
