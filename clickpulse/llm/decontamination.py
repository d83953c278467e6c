"""Finding benchmark items inside training documents.

An item leaked if a document contains at least ``threshold`` of its distinct
word shingles. The items are partitioned by size; each size class has its own
MinHash sketch, the shingles with the smallest hashes, just long enough that a
document holding the required share of the item must hold one of them. That
makes candidates certain however long the document is; each is then verified
on all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.texts import small_side
from clickpulse.session import materialize


def words(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingle_hashes(word_hashes: Column, n: int) -> Column:
    starts = F.slice(word_hashes, F.lit(1), F.greatest(F.size(word_hashes) - (n - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.xxhash64(first, *(F.get(word_hashes, i + k) for k in range(1, n))))


def _shingle_texts(tokens: Column, n: int) -> Column:
    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - (n - 1), F.lit(0)))
    return F.transform(starts, lambda _, i: F.array_join(F.slice(tokens, i + 1, F.lit(n)), " "))


def item_sketches(items: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """MinHash sketch of each item: ``item_id`` and ``h``.

    An item of n shingles may miss (1 - threshold) n of them and still count, so
    one more than that many smallest hashes always meet; n is rounded up to the
    end of its size class (powers of two).
    """
    hashed = items.select("item_id", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("w"))
    hashes = hashed.select("item_id", F.explode(F.array_distinct(_shingle_hashes(F.col("w"), shingle_words))).alias("h")).distinct()
    n = F.count("*").over(Window.partitionBy("item_id"))
    class_end = F.pow(2, F.floor(F.log2("n")) + 1) - 1
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("h"))
    return (
        hashes.select("item_id", "h", n.alias("n"), rank.alias("rank"))
        .where(F.col("rank") <= F.floor(F.lit(1 - threshold) * class_end + 1e-9) + 1)
        .select("item_id", "h")
    )


def _document(docs: DataFrame) -> Column:
    """What tells documents apart: the id, which may be null or repeated, and the text. Never null, so it can be joined on."""
    return F.struct(docs["doc_id"], F.md5(F.coalesce(docs["text"], F.lit("")).cast("binary")).alias("text_md5"))


def find_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Documents that contain a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns one row per leak: ``doc_id``, ``item_id``, ``shared`` and
    ``shingles`` (of the item), ``containment``. Null and empty texts and items
    shorter than one shingle leak nowhere. Each row is judged by its own text, also
    where its id is null or repeated; rows that are equal in both count once.
    """
    return _leaks(docs, items, shingle_words, threshold).select("doc.doc_id", "item_id", "shared", "shingles", "containment")


def _leaks(docs: DataFrame, items: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """The leaks with ``doc`` as :func:`_document` gives it."""
    docs = docs.select(_document(docs).alias("doc"), "text")
    sketch = small_side(item_sketches(items, shingle_words, threshold))
    hashed = docs.select("doc", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("w"))
    shingled = hashed.select("doc", F.explode(_shingle_hashes(F.col("w"), shingle_words)).alias("h"))
    candidates = materialize(shingled.join(sketch, "h").select("doc", "item_id").distinct())

    item_words = items.select("item_id", words(F.col("text")).alias("w"))
    item_shingles = item_words.select("item_id", F.explode(_shingle_texts(F.col("w"), shingle_words)).alias("shingle")).distinct()
    sizes = item_shingles.groupBy("item_id").agg(F.count("*").alias("shingles"))
    suspects = docs.join(small_side(candidates.select("doc").distinct()), "doc", "left_semi").select("doc", words(F.col("text")).alias("w"))
    doc_shingles = suspects.select("doc", F.explode(F.array_distinct(_shingle_texts(F.col("w"), shingle_words))).alias("shingle"))
    shared = doc_shingles.join(item_shingles, "shingle").distinct().groupBy("doc", "item_id").agg(F.count("*").alias("shared"))
    return (
        shared.join(candidates, ["doc", "item_id"], "left_semi")
        .join(sizes, "item_id")
        .where(F.col("shared") >= F.col("shingles") * threshold - 1e-9)
        .select("doc", "item_id", "shared", "shingles", (F.col("shared") / F.col("shingles")).alias("containment"))
    )


def drop_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns, whose text contains no benchmark item."""
    leaks = small_side(_leaks(docs, items, shingle_words, threshold).select("doc").distinct())
    return docs.join(leaks, _document(docs) == leaks["doc"], "left_anti")
