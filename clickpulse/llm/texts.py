"""Shared steps for operators that read whole texts in vectorised Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.session import materialize

#: Text bytes a task handles in one go.
BATCH_BYTES = 8_000_000
#: Rows of a few numbers (some 20 MB) that may be copied to every task.
BROADCAST_ROWS = 1_000_000


def small_batches(batches: Iterable[pa.RecordBatch], column: int, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``column`` add up to about ``most`` bytes; one longer text stays whole."""
    for batch in batches:
        texts = batch.column(column)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + batch.num_rows + 1] if batch.num_rows else np.zeros(1, int)
        group = (offsets[1:] - offsets[0]) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def score_texts(docs: DataFrame, scorer: Callable[[list[bytes]], list[pa.Array]], schema: str) -> DataFrame:
    """``doc_id`` and the columns of ``schema`` that ``scorer`` gives for the UTF-8 texts, one row per row of ``docs``.

    A null text reaches the scorer as None. Only doc_id and text are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found = scorer(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["doc_id", *(c.split()[0] for c in schema.split(", "))])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, f"doc_id long, {schema}")


def keep_texts(docs: DataFrame, accept: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text ``accept`` takes, with all columns as they were."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            yield batch.filter(pa.array(accept(batch.column(at).cast(pa.binary()).to_pylist())))

    return docs.mapInArrow(run, docs.schema)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def some_rows(rows: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` rows, chosen by a hash of doc_id, so at random and repeatably.

    A share of all rows is filtered where they are read, so tasks send the
    driver no more than it keeps, however many tasks there are.
    """
    share = min(1.0, 1.1 * most / max(rows.count(), 1))
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) < int(share * (1 << 31)) + 1)
    return drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def quotas(sizes: dict, most: int, least: int) -> dict:
    """How many rows of each class (``sizes`` has their numbers) make up a sample of about ``most``.

    The sample follows the sizes, but has ``least`` rows of a rare class, or all
    of them. With many classes that minimum is an equal share, one row at least.
    """
    floor = {k: min(n, max(1, min(least, most // len(sizes)))) for k, n in sizes.items()}
    fixed: dict = {}
    while free := {k: n for k, n in sizes.items() if k not in fixed}:
        share = min(1.0, (most - sum(fixed.values())) / sum(free.values()))
        low = {k: floor[k] for k, n in free.items() if n * share < floor[k]}
        if not low:
            return fixed | {k: int(n * share) for k, n in free.items()}
        fixed |= low
    return fixed


def small_side(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A side of a join with narrow rows, marked for copying to all tasks if it has up to ``most`` of them.

    The rows are written once and counted; a larger side is joined by a shuffle.
    """
    written = materialize(rows)
    return F.broadcast(written) if written.count() <= most else written


def join_groups(rows: DataFrame, facts: DataFrame, key: str, hot_keys: int = 1000) -> DataFrame:
    """All ``rows``, with the columns of ``facts`` (one row a key) where there is one.

    A key that holds more than one in ``hot_keys`` of the rows would fill a task
    of its own. There are at most that many, so their facts are copied to all
    tasks, and only the other rows are shuffled. ``rows`` are read several times
    and ``key`` is never null.
    """
    sizes = materialize(rows.groupBy(key).agg(F.count("*").alias("n")))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(sizes.where(F.col("n") > max(total / hot_keys, 1)).select(key))
    few = rows.join(hot, key, "left_anti").join(facts, key, "left")
    return few.unionByName(rows.join(hot, key, "left_semi").join(F.broadcast(facts.join(hot, key, "left_semi")), key, "left"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, least: int = 0) -> list[tuple[bytes, int]]:
    """Texts and labels of up to ``most`` labelled documents, for fitting on the driver.

    The choice is by a hash of the id, so it is random and repeatable. Rows
    without a label or a text are left out. With ``least``, each label gets its
    part by :func:`quotas`.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
    )
    sizes = dict(chosen.groupBy("label").count().collect()) if least else {}
    parts = [some_rows(chosen.where(F.col("label") == k), n) for k, n in quotas(sizes, most, least).items()]
    chosen = reduce(DataFrame.union, parts) if parts else some_rows(chosen, most)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")  # at most ``most`` rows
    found = rows.where("text is not null").select("doc_id", "text", "label").collect()
    return [(bytes(r.text), r.label) for r in sorted(found, key=lambda r: r.doc_id)]


class Adam:
    """Gradient steps of the Adam method on a list of arrays, in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for w, g, m, v in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.999**self.step)) + 1e-8)
