"""Second chance for rejected records whose event is intact but wrapped or differently dated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import payload as P
from clickpulse.operators.decoding import EVENT_FIELDS, with_decoded

# yyyy-MM-dd and HH:mm:ss, joined by a space or T; then a fraction, and Z or an offset after at most one space.
_LOOSE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?(?: ?(Z|[+-][0-9]{2}:[0-9]{2}))?\z"


def loose_event_time(text: Column) -> Column:
    """The UTC instant of a time written in any of the accepted layouts, else null.

    A fraction of a second is dropped; a time without a zone is UTC.
    """
    date, time, zone = (F.regexp_extract(text, _LOOSE_TIME, i) for i in (1, 2, 3))
    return F.when(date != "", F.concat(date, F.lit(" "), time, F.when(zone == "", "Z").otherwise(zone)).try_cast("timestamp"))


def unwrapped(value: Column) -> Column:
    """JSON text of the event inside a payload.

    An array of one element stands for that element; then an object without any
    event field but with an object under ``event`` stands for that object.
    """
    text = P.payload_text(value)
    parsed = P.parse_payload(text)
    part = lambda v, path: F.try_variant_get(v, path, "variant")
    is_array = F.regexp_like(text, F.lit(r"^[ \t\r\n]*\["))
    one = part(parsed, "$[0][0]").isNotNull() & part(parsed, "$[0][1]").isNull()
    whole = F.when(P.is_alone(text, parsed), F.when(~is_array, part(parsed, "$[0]")).when(one, part(parsed, "$[0][0]")))
    bare = F.coalesce(*(part(whole, f"$.{name}") for name in EVENT_FIELDS)).isNull()
    wrapped = bare & F.schema_of_variant(part(whole, "$.event")).startswith("OBJECT")
    return F.to_json(F.when(F.coalesce(wrapped, F.lit(False)), part(whole, "$.event")).otherwise(whole))


def repair_rejected(rejected: DataFrame) -> DataFrame:
    """Rejected records with what a repair makes of them.

    ``rejected`` has ``kafka_partition``, ``kafka_offset``, ``error`` and
    ``value``. All four are kept; the typed event fields are added, and
    ``repaired`` tells whether they are valid now.
    """
    inner = rejected.withColumnRenamed("error", "first_error").withColumn("inner", unwrapped(F.col("value")))
    again = with_decoded(inner, "inner", loose_event_time)
    return again.select(
        "kafka_partition", "kafka_offset", F.col("first_error").alias("error"), "value", *EVENT_FIELDS, F.col("error").isNull().alias("repaired")
    )
