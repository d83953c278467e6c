"""Rearranging texts so that a model learns to fill in a missing middle.

A text is a run of units, by default its lines. Two cuts between units, drawn
from the document's id, split it into prefix, middle and suffix. A regular
expression that is made for each row, with counted possessive groups for the
first two parts, matches the whole text once, and its groups are put out in the
new order. Possessive groups never step back, so long texts take linear time
and no stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its end, or what follows the last line end.
LINE = r"[^\n]*+\n|[^\n]++"
#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, unit: str = LINE) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``suffix_first`` percent of those with the suffix in front.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each row: ``doc_id``, ``text`` (null becomes empty), ``n`` (units),
    ``form`` and ``output``. The form is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain`` for a text left as it is: an
    empty one, one that holds a mark or bytes that are no UTF-8, and those beyond
    the rate. Rows that repeat an id get the same draws. ``unit`` must match
    every character of a text.
    """
    first, second, plain, order = draws(F.col("doc_id"), seed)
    n = F.col("n")
    cut_a, cut_b = F.least(first % (n + 1), second % (n + 1)), F.greatest(first % (n + 1), second % (n + 1))
    left_alone = (F.col("text") == "") | F.col("text").rlike(ANY_MARK) | ~F.is_valid_utf8("text") | (plain % 100 >= rate)
    group = lambda count: F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))
    whole = F.concat(F.lit(r"(?s)\A"), group(cut_a), group(cut_b - cut_a), F.lit(r"(.*)\z"))
    arranged = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))
        .withColumn("form", F.when(left_alone, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm"))
        .withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", whole, arranged)))
    )


def part_lengths(output: Column, form: Column) -> tuple[Column, Column]:
    """Characters of the prefix and of the middle of a rearranged text; null if it is plain."""
    at = lambda mark: F.instr(output, mark)
    after_prefix = F.when(form == "psm", at(SUFFIX)).when(form == "spm", at(MIDDLE))
    middle = F.when(form != "plain", F.length(output) - at(MIDDLE) - (len(MIDDLE) - 1))
    return (after_prefix - at(PREFIX) - len(PREFIX)).cast("long"), middle.cast("long")


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given."""
    part = F.split(output, ANY_MARK)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
