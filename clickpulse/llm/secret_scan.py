r"""Finding credentials in every version of every text, without reading any text twice.

A ledger remembers which content has been scanned with which rule. Content is
addressed by the SHA-256 of its bytes, and a rule by a digest of its pattern, so
copies, renamed files and versions that come back cost nothing, and a new or
changed rule makes old content be read again for that rule alone. Findings are
joined back to every row that holds the content.

The ledger is a Parquet table: ``blob``, ``rule``, ``start``, ``end``. A row
without a start says that the content was scanned; the others are findings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.texts import join_groups, small_side
from clickpulse.session import materialize
from clickpulse.sinks.files import read_written

LEDGER = "blob binary, start long, end long, rule string"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``value`` has at least ``least`` characters, left to right without overlap."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"


# A run of one class of characters has a length of its own, so there the pattern itself can ask for it.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def blob_id(text: Column) -> Column:
    """Address of a text's content; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _lengths(rule: Rule) -> Callable[[Column, Column], Column]:
    def measure(gap: Column, match: Column) -> Column:
        value = match if rule.value == 0 else F.regexp_extract(match, rule.pattern, rule.value)
        return F.struct(F.lit(rule.version).alias("rule"), F.length(gap).alias("gap"), F.length(match).alias("length"), (F.length(value) >= rule.least).alias("found"))

    return measure


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows of ``texts``: ``blob``, ``text`` and ``todo``, the places of the rules to apply.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    part = "struct<rule:string,gap:int,length:int,found:boolean>"
    parts = []
    for k, rule in enumerate(rules):
        due = F.array_contains("todo", F.lit(k).cast("tinyint"))
        texts = texts.withColumn(f"m{k}", F.when(due, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))))

        hits = F.when(F.size(f"m{k}") > 0, F.zip_with(F.split("text", rule.pattern), f"m{k}", _lengths(rule)).cast(f"array<{part}>"))
        scanned = F.when(due, F.array(F.struct(F.lit(rule.version), F.lit(None), F.lit(None), F.lit(None)).cast(part)))
        parts += [F.coalesce(x, F.array().cast(f"array<{part}>")) for x in (scanned, hits)]
    rows = texts.select("blob", F.posexplode(F.concat(*parts)).alias("place", "part")).select("blob", "place", "part.*")
    so_far = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    placed = rows.withColumn("end", end).where("found or gap is null")  # after the sum: dropped matches count as text
    return placed.select("blob", F.when(F.col("gap").isNotNull(), F.col("end") - F.col("length")).alias("start"), F.when(F.col("gap").isNotNull(), F.col("end")).alias("end"), "rule")


def scan_versions(versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """All rows of ``versions`` with the secrets in their ``text``.

    Every other column of ``versions`` (a path, a revision, an id) is kept, and
    ``spans`` is added: an array of ``kind``, ``start`` and ``end`` (characters,
    end exclusive) by start and then by the order of ``rules``. Null and empty
    texts have no spans. Repeated rows stay. Only content that the ledger at
    ``ledger_path`` doesn't know under a rule is scanned, once however often it
    occurs, and noted there. A run that is stopped half-way leaves the ledger as
    it was. A column of ``versions`` named ``spans`` is replaced.
    """
    spark = versions.sparkSession
    known = read_written(spark, ledger_path, LEDGER)
    addressed = versions.drop("spans", "_blob").withColumn("_blob", blob_id(F.col("text")))
    rows = materialize(addressed.drop("text"))
    scanned = known.where("start is null").groupBy("blob").agg(F.collect_set("rule").alias("rules"))
    blobs = rows.select(F.col("_blob").alias("blob")).distinct().join(scanned, "blob", "left")
    missing = F.array_compact(F.array(*(F.when(~F.coalesce(F.array_contains("rules", rule.version), F.lit(False)), F.lit(k).cast("tinyint")) for k, rule in enumerate(rules))))
    unseen = blobs.select("blob", missing.alias("todo")).where(F.size("todo") > 0)
    texts = addressed.groupBy(F.col("_blob").alias("blob")).agg(F.first(F.coalesce("text", F.lit(""))).alias("text"))
    _scan(texts.join(small_side(unseen), "blob"), rules).write.mode("append").partitionBy("rule").parquet(ledger_path)

    kinds = F.create_map(*(F.lit(x) for k, rule in enumerate(rules) for x in (rule.version, k)))
    names = F.array(*(F.lit(rule.kind) for rule in rules))
    span = F.struct("start", kinds[F.col("rule")].alias("order"), "end")
    found = (
        read_written(spark, ledger_path, LEDGER).where(F.col("start").isNotNull() & F.col("rule").isin([rule.version for rule in rules]))
        .groupBy(F.col("blob").alias("_blob")).agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    named = F.transform("spans", lambda s: F.struct(F.get(names, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    nothing = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return join_groups(rows, found, "_blob").withColumn("spans", F.coalesce(named, nothing)).drop("_blob")
