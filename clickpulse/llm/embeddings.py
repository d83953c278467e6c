"""Near-duplicate embeddings by exhaustive, early-stopping cosine comparison.

Vectors are turned onto their principal axes, which keeps every cosine and puts
most of the length into the leading coordinates. They are compared tile by
tile: the leading coordinates first, with the rest bounded by the product of
the remaining lengths, and a pair is given up as soon as that bound stays below
the threshold. What is left is decided on the original vectors in double
precision, so no link is lost and none is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.simhash import join_labels
from clickpulse.session import materialize

#: Expected vectors of a tile; a task compares two tiles.
TILE_ROWS = 4096
#: Vectors that the principal axes are fitted to.
AXES_ROWS = 10_000
STRIP = 256
LEADING = (12, 32)
ROUNDING = 1e-9


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per different usable vector: ``rep`` (smallest vec_id), ``copies`` and ``v``."""
    usable = F.size("v") > 0
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("v", lambda x: x != 0)
    plain = F.transform("v", lambda x: x + F.lit(0.0))  # -0.0 and 0.0 are one value
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("v is not null")
    return rows.where(usable & finite & nonzero).withColumn("v", plain).groupBy("v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))


def unit_rows(column: pd.Series) -> np.ndarray:
    rows = np.array(column.tolist(), float)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthonormal axes by falling share of the squared length of the vectors; one column each.

    They are fitted to a sample of up to about ``AXES_ROWS`` vectors of the most
    common length, since they steer only the cost of a comparison.
    """
    lengths = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return np.zeros((0, 0))
    share = int(min(1.0, AXES_ROWS / lengths["count"]) * (1 << 31))
    sample = vectors.where((F.size("v") == lengths["size"]) & (F.pmod(F.xxhash64("rep"), F.lit(1 << 31)) <= share)).select("v").toPandas()
    unit = unit_rows(sample["v"]) if len(sample) else np.eye(lengths["size"])
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1].copy()


def with_tile_pairs(vectors: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """Each vector once per pair of tiles that it takes part in.

    Linked vectors lie within a fixed distance, so with cells of that width
    along the first axis only a cell and the next one need comparing. (Vectors of
    another length than the axes all go to cell 0.) Cells are
    cut into tiles by a hash, as many as their number of vectors asks for.
    """
    width = max((2 - 2 * threshold) ** 0.5, 0.05) * (1 + 1e-9)
    first = [float(a) for a in axes[:, 0]]
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    dot = F.aggregate(F.zip_with("v", F.array(*map(F.lit, first)), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    placed = materialize(vectors.withColumn("cell", F.floor(F.coalesce(dot / norm, F.lit(0.0)) / width).cast("int")))
    tiles = {r.cell: -(-r.n // TILE_ROWS) for r in placed.groupBy("cell").agg(F.count("*").alias("n")).collect()}  # at most 2 / width + 2 rows
    counts = F.create_map(*(F.lit(x) for cell, n in tiles.items() for x in (cell, n)))
    own = F.pmod(F.xxhash64("rep"), counts[F.col("cell")])

    def partners(step: int):
        """Pairs (lower cell, its tile, the tile in the same or next cell) with the tiles of the cell ``step`` away."""
        there = F.sequence(F.lit(0).cast("long"), F.coalesce(F.try_element_at(counts, F.col("cell") + step), F.lit(0)).cast("long") - 1)
        there = F.when(F.coalesce(F.try_element_at(counts, F.col("cell") + step), F.lit(0)) > 0, there).otherwise(F.array().cast("array<bigint>"))
        if step == 0:
            return F.transform(there, lambda t: F.struct(F.col("cell").alias("cell"), F.lit(0).alias("next"), F.least(t, own).alias("t1"), F.greatest(t, own).alias("t2")))
        low, mine_first = (F.col("cell"), True) if step > 0 else (F.col("cell") - 1, False)
        return F.transform(there, lambda t: F.struct(low.alias("cell"), F.lit(1).alias("next"), (own if mine_first else t).alias("t1"), (t if mine_first else own).alias("t2")))

    pairs = F.concat(partners(0), partners(1), partners(-1))
    return placed.select("rep", "copies", "v", F.col("cell").alias("own_cell"), own.alias("own_tile"), F.explode(pairs).alias("pair")).select(
        "rep", "copies", "v", F.size("v").alias("size"), "pair.*", ((F.col("own_cell") == F.col("pair.cell")) & (F.col("own_tile") == F.col("pair.t1"))).alias("left_side")
    )


def compare_tiles(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with cosine >= threshold, a strip of ``left`` at a time."""
    turned_left, turned_right = left @ axes, right @ axes
    stages = [k for k in LEADING if k < left.shape[1]]
    rest = lambda x, k: np.sqrt(np.maximum((x[:, k:] ** 2).sum(1), 0))
    for at in range(0, len(left), STRIP):
        strip = turned_left[at : at + STRIP]
        if stages:
            k = stages[0]
            bound = np.column_stack([strip[:, :k], rest(strip, k)]) @ np.column_stack([turned_right[:, :k], rest(turned_right, k)]).T
            i, j = np.nonzero(bound >= threshold - ROUNDING)
        else:
            i, j = (x.ravel() for x in np.indices((len(strip), len(right))))
        for chunk in range(0, len(i), 200_000):
            a, b = i[chunk : chunk + 200_000], j[chunk : chunk + 200_000]
            for k in stages[1:]:
                near = np.einsum("ij,ij->i", strip[a, :k], turned_right[b, :k]) + rest(strip, k)[a] * rest(turned_right, k)[b] >= threshold - ROUNDING
                a, b = a[near], b[near]
            linked = np.einsum("ij,ij->i", left[at + a], right[b]) >= threshold
            yield at + a[linked], b[linked]


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all rows of ``embeddings`` (``vec_id``, ``embedding``) whose cosine is ``threshold`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest vec_id reachable) and ``kept``. Null,
    empty and zero vectors and those with null or non-finite components link
    with nothing, and so do vectors of different length. Equal vectors are compared once
    and counted as often as they occur.
    """
    found = materialize(distinct_vectors(embeddings))
    axes = principal_axes(found)
    if not len(axes):
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        unit, copies, rep = unit_rows(rows["v"]), rows["copies"].to_numpy(), rows["rep"].to_numpy()
        same_tile = key[2] == 0 and key[3] == key[4]
        own_axes = axes if unit.shape[1] == len(axes) else np.eye(unit.shape[1])
        side = np.ones(len(rows), bool) if same_tile else rows["left_side"].to_numpy()
        left, right = np.flatnonzero(side), np.flatnonzero(side if same_tile else ~side)
        links, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
        if len(left) and len(right):
            for i, j in compare_tiles(unit[left], unit[right], own_axes, threshold):
                i, j = left[i], right[j]
                apart = i != j
                i, j = i[apart], j[apart]
                links += np.bincount(i, copies[j], len(rows)).astype(np.int64)
                if not same_tile:
                    links += np.bincount(j, copies[i], len(rows)).astype(np.int64)
                labels = join_labels(labels, i, j)
        hit = links > 0
        return pd.DataFrame({"rep": rep[hit], "links": links[hit], "to": rep[labels][hit]})

    pairs = with_tile_pairs(found, axes, threshold)
    partial = materialize(pairs.groupBy("size", "cell", "next", "t1", "t2").applyInPandas(run, "rep long, links long, to long"))
    totals = partial.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(partial.select(F.col("rep").alias("a"), F.col("to").alias("b")))
    judged = (
        found.join(totals, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    rows = embeddings.select("vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0)).alias("v"))
    return rows.join(judged, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
