"""Items that the same users bought or viewed.

A user with n items adds to n * n / 2 pairs, so rows of pairs would soon outgrow
the events. Instead, items with enough users are dealt into blocks, and a task
counts the shared users of all pairs between two blocks in one matrix of fixed
size. It gets each user's items of the two blocks as a list, and returns the
pairs that enough users share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import materialize

#: Expected items of a block; a task holds a matrix of two blocks.
CHUNK = 8192
#: Blocks that fewer items are dealt into, for enough tasks, and the items worth a block of their own.
SPREAD, SMALL_CHUNK = 8, 1024
#: Rows of the matrix that are returned at a time.
STRIP = 256
#: Rows with more pairs are counted one by one, the others together.
FEW_PAIRS = 256
COUNTED = "behavior string, i int, j int, slot_a int, slot_b int, users long"


def _add_users(shared: np.ndarray, starts: np.ndarray, left: np.ndarray, ends: np.ndarray, right: np.ndarray) -> None:
    """Count one more user for all pairs of a left and a right item of each row; rows are given by their offsets."""
    n_left, n_right = np.diff(starts), np.diff(ends)
    many = n_left * n_right > FEW_PAIRS
    for row in np.flatnonzero(many):
        shared[left[starts[row] : starts[row + 1], None], right[ends[row] : ends[row + 1]]] += 1
    # The pairs of all other rows are listed together: each left item as often as its row has right ones.
    times = np.repeat(np.where(many, 0, n_right), n_left)
    first = np.repeat(ends[:-1], n_left) - (np.cumsum(times) - times)
    a = np.repeat(left[starts[0] : starts[-1]].astype(np.int64), times)
    b = right[np.repeat(first, times) + np.arange(len(a))]
    np.add.at(shared.reshape(-1), a * shared.shape[1] + b, 1)


def _count_shared(least: dict[str, int], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function over user lists sorted by behaviour and blocks: the pairs with ``least`` users."""

    def found(tile: tuple, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
        behavior, i, j = tile
        for top in range(0, width, STRIP):
            a, b = np.nonzero(shared[top : top + STRIP] >= least[behavior])
            a += top
            if i == j:
                a, b = a[a < b], b[a < b]
            if len(a):
                tiles = [pa.array([value] * len(a), kind) for value, kind in ((behavior, pa.string()), (i, pa.int32()), (j, pa.int32()))]
                counts = [pa.array(c, kind) for c, kind in ((a, pa.int32()), (b, pa.int32()), (shared[a, b], pa.int64()))]
                yield pa.RecordBatch.from_arrays([*tiles, *counts], ["behavior", "i", "j", "slot_a", "slot_b", "users"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, shared = None, np.zeros((width, width), np.int32)
        for batch in batches:
            if not batch.num_rows:
                continue
            i, j, kind = (c.to_numpy() for c in (batch.column("i"), batch.column("j"), batch.column("behavior").dictionary_encode().indices))
            cuts = np.flatnonzero((np.diff(i) != 0) | (np.diff(j) != 0) | (np.diff(kind) != 0)) + 1
            (starts, left), (ends, right) = ((c.offsets.to_numpy().astype(np.int64), c.values.to_numpy()) for c in (batch.column("left"), batch.column("right")))
            for top, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                own = batch.column("behavior")[top].as_py(), int(i[top]), int(j[top])
                if own != tile:
                    if tile:
                        yield from found(tile, shared)
                        shared[:] = 0
                    tile = own
                _add_users(shared, starts[top : end + 1], left, ends[top : end + 1], right)
        if tile:
            yield from found(tile, shared)

    return run


def _blocks_of_users(used: DataFrame) -> DataFrame:
    """Each user's items as one row for every two blocks that hold some of them."""
    blocks = used.groupBy("behavior", "user_id", "block").agg(F.collect_list("slot").alias("slots"))
    lists = blocks.groupBy("behavior", "user_id").agg(F.collect_list(F.struct("block", "slots")).alias("blocks"))
    meets = lambda a, b: (a.block < b.block) | ((a.block == b.block) & (F.size(a.slots) > 1))
    couple = lambda a, b: F.struct(a.block.alias("i"), b.block.alias("j"), a.slots.alias("left"), b.slots.alias("right"))
    couples = F.transform("blocks", lambda a: F.transform(F.filter("blocks", lambda b: meets(a, b)), lambda b: couple(a, b)))
    return lists.select("behavior", F.inline(F.flatten(couples)))


def pairs_by_shared_users(events: DataFrame, least_users: int = 2, one_in: int = 10_000) -> DataFrame:
    """Pairs of items that enough users share, counted apart for each behaviour in ``events``.

    Enough is ``least_users`` and one in ``one_in`` of the behaviour's users.
    Returns ``behavior``, ``item_a`` < ``item_b`` and ``users``. Repeated events
    change nothing. There must be only a few behaviours.
    """
    used = materialize(events.select("behavior", "user_id", "item_id").distinct())
    users = used.select("behavior", "user_id").distinct().groupBy("behavior").count().collect()
    enough = {row.behavior: max(least_users, -(-row["count"] // one_in)) for row in users}
    least = F.lit(least_users)
    for behavior, n in enough.items():
        least = F.when(F.col("behavior") == behavior, n).otherwise(least)
    popular = materialize(used.where("item_id is not null").groupBy("behavior", "item_id").count().where(F.col("count") >= least).drop("count"))
    most = max((row["count"] for row in popular.groupBy("behavior").count().collect()), default=0)
    blocks = max(-(-most // CHUNK), min(SPREAD, -(-most // SMALL_CHUNK)), 1)

    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    in_block = Window.partitionBy("behavior", "block").orderBy("item_id")
    slots = materialize(popular.withColumn("block", block).withColumn("slot", (F.row_number().over(in_block) - 1).cast("int")))
    width = (slots.agg(F.max("slot")).first()[0] or 0) + 1

    lists = _blocks_of_users(used.join(slots, ["behavior", "item_id"]))
    tasks = max(1, len(enough) * blocks * (blocks + 1) // 2)
    dealt = lists.repartition(tasks, "behavior", "i", "j").sortWithinPartitions("behavior", "i", "j")
    pairs = dealt.mapInArrow(_count_shared(enough, width), COUNTED)
    for side, at in (("a", "i"), ("b", "j")):
        items = slots.select("behavior", F.col("block").alias(at), F.col("slot").alias(f"slot_{side}"), F.col("item_id").alias(side))
        pairs = pairs.join(items, ["behavior", at, f"slot_{side}"])
    return pairs.select("behavior", F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"), "users")
