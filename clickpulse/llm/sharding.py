"""Even shards through a fixed number of virtual slots.

Records hash into slots once and for all; a small versioned map says which
shard holds each slot. Growing or evening out the shards edits the map, and
only the records of the edited slots move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.session import materialize

#: Slots of the map; also the bound on its rows.
SLOTS = 4096
RECORD_OVERHEAD = 16


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of each document; a null text counts as empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        virtual_slot(F.col("doc_id").cast("long"), slots).alias("virtual_slot"),
    )


def edit_slot_map(slot_sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the map: ``version``, ``virtual_slot``, ``shard``.

    ``slot_sizes`` has ``virtual_slot`` and ``bytes``. Without a ``current`` map
    every slot is dealt out; otherwise each shard keeps slots up to its fair
    share, largest first, and only the rest moves. Slots to deal go, largest
    first, to the shard with the fewest bytes at that point. The fold runs over
    one row that holds at most the fixed number of slots.
    """
    sized = slot_sizes.select("virtual_slot", F.col("bytes").cast("long").alias("bytes"))
    if current is None:
        placed = sized.withColumns({"old": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        last = current.select("virtual_slot", F.when(F.col("shard") < shards, F.col("shard")).alias("old"), "version")
        placed = last.join(sized, "virtual_slot", "full").withColumn("bytes", F.coalesce("bytes", F.lit(0)))
    held = Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    one = placed.withColumn("held", F.sum("bytes").over(held)).agg(
        F.collect_list(F.struct("virtual_slot", "bytes", "old", "held")).alias("all"),
        (F.sum("bytes") / shards).alias("share"),
        (F.max("version") + 1).alias("version"),
    )
    stays = lambda s: s["old"].isNotNull() & (s["held"] <= F.col("share"))
    dealt = F.array_sort(F.transform(F.filter("all", lambda s: ~stays(s)), lambda s: F.struct((-s["bytes"]).alias("minus"), s["virtual_slot"].alias("virtual_slot"))))
    split = one.select(
        "version",
        F.transform(F.filter("all", stays), lambda s: F.struct(s["virtual_slot"], s["old"].alias("shard"), s["bytes"])).alias("kept"),
        dealt.alias("dealt"),
    )
    kept_bytes = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda i: F.aggregate("kept", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(s["shard"] == i, s["bytes"]).otherwise(0)),
    )

    def deal(state: Column, slot: Column) -> Column:
        shard = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        loads = F.transform(state["loads"], lambda load, i: F.when(i == shard, load - slot["minus"]).otherwise(load))
        return F.struct(loads.alias("loads"), F.concat(state["out"], F.array(F.struct(slot["virtual_slot"], shard.alias("shard")))).alias("out"))

    start = F.struct(kept_bytes.alias("loads"), F.expr("cast(array() as array<struct<virtual_slot:int,shard:int>>)").alias("out"))
    out = F.concat(F.aggregate("dealt", start, deal)["out"], F.transform("kept", lambda s: F.struct(s["virtual_slot"], s["shard"])))
    return split.select("version", F.inline(out)).select(F.col("version").cast("int").alias("version"), "virtual_slot", "shard")


def save_slot_map(slot_map: DataFrame, path: str) -> None:
    """Append one version of the map to the table at ``path``."""
    slot_map.write.mode("append").parquet(path)


def latest_slot_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest version in the table at ``path``."""
    stored = spark.read.schema("version int, virtual_slot int, shard int").parquet(path)
    return stored.join(stored.agg(F.max("version").alias("version")), "version")


def shard_documents(docs: DataFrame, shards: int, map_path: str) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    The first call creates the slot map at ``map_path``; later calls edit it.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``position`` (0 and
    up without gaps in each shard), ``virtual_slot`` and ``map_version``. Rows
    with equal or null doc_ids share a slot; equal rows are placed one by one.
    """
    spark = docs.sparkSession
    records = materialize(sized_records(docs))
    slots = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    current = latest_slot_map(spark, map_path) if _exists(spark, map_path) else None
    save_slot_map(edit_slot_map(slots, shards, current), map_path)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = latest_slot_map(spark, map_path).join(slots, "virtual_slot").withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id")
    return (
        records.withColumn("in_slot", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(placed.select("virtual_slot", "shard", "first", "version")), "virtual_slot")  # at most SLOTS rows
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("in_slot")).alias("position"), "virtual_slot", F.col("version").alias("map_version"))
    )


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
