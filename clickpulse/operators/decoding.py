"""Decoding and validating raw topic records.

``with_decoded`` adds the five typed event fields and an ``error`` column to
every record.  ``error`` is null for a valid record; otherwise it is
``not_json`` (null, empty, malformed or non-object payload) or the name of the
first field, in declaration order, that is missing or breaks its rule.  The
decoded fields are null whenever ``error`` is set, so nothing downstream can
use a half-decoded record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import payload as P

GATE_MESSAGE = "undecodable record"
EVENT_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def with_decoded(messages: DataFrame, value_col: str = "value", event_time: Callable[[Column], Column] = P.event_time) -> DataFrame:
    """Add ``error`` and the typed fields ``user_id`` .. ``ts`` to each record; ``event_time`` reads the text of ``ts``."""
    staged = messages.withColumn("_text", P.payload_text(F.col(value_col))).withColumn(
        "_json", P.parse_payload(F.col("_text"))
    )
    parsed = F.col("_json")
    staged = staged.withColumns({f"_{name}_text": P.field_text(parsed, name) for name in P.INT_FIELDS})
    fields = {
        **{name: P.int_field(parsed, name, F.col(f"_{name}_text")) for name in P.INT_FIELDS},
        "behavior": P.string_field(parsed, "behavior"),
        "ts_text": P.string_field(parsed, "ts"),
    }
    staged = staged.withColumns({f"_{name}": expr for name, expr in fields.items()})
    staged = staged.withColumn("_ts", event_time(F.col("_ts_text")))
    error = F.when(~P.is_object(F.col("_text"), parsed), F.lit(P.ERROR_NOT_JSON))
    for name in P.FIELD_ORDER:
        error = error.when(F.col(f"_{name}").isNull(), F.lit(name))
    staged = staged.withColumn("error", error)
    valid = F.col("error").isNull()
    return staged.select(
        *[c for c in messages.columns],
        "error",
        *[F.when(valid, F.col(f"_{name}")).alias(name) for name in EVENT_FIELDS],
    )


def rows_where(df: DataFrame, condition, columns) -> DataFrame:
    """Keep the rows meeting ``condition``, projected to ``columns``.

    Written as a generator (each row yields a list of zero or one element)
    rather than a filter: Catalyst pushes a filter below the projections
    that compute its condition and inlines them, which would parse each
    payload once per field reference.  A generator is a barrier, so the
    payload is parsed exactly once per record.
    """
    kept = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(kept))


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Valid records only, as typed events next to the ``keep`` columns."""
    decoded = with_decoded(messages)
    return rows_where(decoded, F.col("error").isNull(), [*keep, *EVENT_FIELDS])


def rejected_messages(
    messages: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")
) -> DataFrame:
    """Records that fail decoding, with the reason and the raw payload."""
    decoded = with_decoded(messages)
    return rows_where(decoded, F.col("error").isNotNull(), [*keep, "error", "value"])


def strict_decode(messages: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Decode and stop the job at the first record that fails.

    Every output column depends on the check, so column pruning cannot drop
    it even when later steps read only some fields; apply this before any
    behaviour filter so that a bad record stops the job even when the filter
    would have dropped it.
    """
    decoded = with_decoded(messages)
    message = F.concat(
        F.lit(f"{GATE_MESSAGE}: partition "),
        F.col("kafka_partition").cast("string"),
        F.lit(" offset "),
        F.col("kafka_offset").cast("string"),
        F.lit(" field "),
        F.col("error"),
    )
    gate = F.when(F.col("error").isNotNull(), F.raise_error(message))
    return decoded.select(
        *[F.coalesce(gate, F.col(c)).alias(c) for c in keep],
        *[F.coalesce(gate, F.col(name)).alias(name) for name in EVENT_FIELDS],
    )


def event_time_text(messages: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Each object payload whose ``ts`` is a JSON string: the text and its UTC instant."""
    staged = messages.withColumn("_text", P.payload_text(F.col("value"))).withColumn(
        "_json", P.parse_payload(F.col("_text"))
    )
    parsed = F.col("_json")
    staged = staged.withColumn("_has_ts", P.is_object(F.col("_text"), parsed) & P.field_is_string(parsed, "ts"))
    staged = staged.withColumn("ts_text", P.field_text(parsed, "ts"))
    staged = staged.withColumn("ts", P.event_time(F.col("ts_text")))
    return rows_where(staged, F.col("_has_ts"), [*keep, "ts_text", "ts"])


def error_summary(messages: DataFrame) -> DataFrame:
    """Rejected records per partition and reason."""
    rejected = rejected_messages(messages, keep=("kafka_partition",))
    return rejected.groupBy("kafka_partition", "error").agg(F.count(F.lit(1)).alias("n"))


def error_rate_by_hour(messages: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: records, undecodable records and their share."""
    decoded = with_decoded(messages)
    hour = F.window("broker_ts", "1 hour")
    rates = decoded.groupBy(hour.alias("h")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("error").isNotNull()).alias("invalid"),
    )
    return rates.select(
        F.col("h.start").alias("hour_start"),
        "records",
        "invalid",
        (F.col("invalid") / F.col("records")).alias("invalid_share"),
    )
