"""Profiles of what producers send: behaviour values, and the fields of payloads."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.functions import payload as P
from clickpulse.operators.decoding import rows_where

HOUR_US = 3_600_000_000


def behavior_profile(events: DataFrame, allowed=settings.COUNTED_BEHAVIORS) -> DataFrame:
    """Each distinct behaviour string (exact bytes), its row count, and whether it is counted."""
    counts = events.filter(F.col("behavior").isNotNull()).groupBy("behavior").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.withColumn("counted", F.col("behavior").isin(*allowed))


def _arrival_order(micros: Column, offset: Column) -> Column:
    """A number that orders records by ``micros``, a time within an hour, then by offset; nulls come first."""
    all_offsets = F.lit(Decimal(2 * 10**19))  # more than there are 64-bit offsets
    return F.coalesce(micros, F.lit(0)).cast("decimal(10,0)") * all_offsets + F.coalesce(offset.cast("decimal(20,0)"), F.lit(Decimal(-(10**19))))


def payload_fields(messages: DataFrame) -> DataFrame:
    """Fields and JSON types in the payloads of each UTC hour of arrival, with the first record of each.

    Payloads that are not one JSON object are skipped; fields inside of others
    don't count. ``is_new`` tells that no earlier hour has the field with that type.

    Spark compares numbers in a hash table of the groups, but sorts all its input
    to find the least of structs. So the first record of each topic partition is
    found by a number, and only those few are compared as structs.
    """
    text, parsed = F.col("_text"), F.col("_json")
    staged = messages.withColumn("_text", P.payload_text(F.col("value"))).withColumn("_json", P.parse_payload(text))
    staged = staged.withColumns({"_object": F.try_variant_get(parsed, "$[0]", "variant"), "_is_object": P.is_object(text, parsed)})
    objects = rows_where(staged, F.col("_is_object"), ["kafka_partition", "kafka_offset", "broker_ts", "_object"])
    fields = objects.lateralJoin(messages.sparkSession.tvf.variant_explode(F.col("_object").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = F.when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind)).when(kind == "VOID", "null").otherwise("number")
    micros = F.unix_micros("broker_ts")
    hour = F.floor(micros / HOUR_US)
    found = fields.select(
        hour.alias("hour"), F.col("key").alias("field"), named.alias("json_type"), "broker_ts", "kafka_partition", "kafka_offset",
        _arrival_order(micros - hour * HOUR_US, F.col("kafka_offset")).alias("place"),
    )
    parts = found.groupBy("hour", "field", "json_type", "kafka_partition").agg(
        F.count("*").alias("records"), F.min("broker_ts").alias("broker_ts"), F.min_by("kafka_offset", "place").alias("kafka_offset")
    )
    first = F.min(F.struct("broker_ts", "kafka_partition", "kafka_offset"))
    counts = parts.groupBy("hour", "field", "json_type").agg(F.sum("records").alias("records"), first.alias("first"))
    first_hour = F.min("hour").over(Window.partitionBy("field", "json_type"))
    return counts.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "field", "json_type", "records",
        F.col("first.kafka_partition").alias("first_partition"), F.col("first.kafka_offset").alias("first_offset"), (F.col("hour") == first_hour).alias("is_new"),
    )
