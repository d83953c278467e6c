"""Decoding a wire payload into typed event fields, as column expressions.

A payload is one UTF-8 JSON object with five required fields:
``user_id``, ``item_id`` and ``category_id`` (32-bit integers; a quoted
integer or a number with a zero fraction is accepted), ``behavior`` (a JSON
string) and ``ts`` (a string ``yyyy-MM-dd HH:mm:ss`` naming a real time, read
as UTC).  The JSON is parsed once per row into a VARIANT and every field is
read from it, so decoding stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field order of the event; the first field that fails names the error.
FIELD_ORDER = ("user_id", "item_id", "category_id", "behavior", "ts")
INT_FIELDS = ("user_id", "item_id", "category_id")

ERROR_NOT_JSON = "not_json"

# An integer in decimal, optionally with a zero fraction ("12", "-3", "12.0").
_INTEGRAL_TEXT = r"^(-?[0-9]+)(?:\.0+)?\z"
# The only accepted event-time layout: yyyy-MM-dd HH:mm:ss, every part padded.
_EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# JSON insignificant whitespace before the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"


def payload_text(value: Column) -> Column:
    """Bytes to text as UTF-8; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_payload(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null when it is not valid JSON.

    Spark's parser ignores what follows a complete value, so the text is parsed
    as the first element of an array that ends with a hash of the text: only a
    single value leaves that hash in second place (see ``is_object``).
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_alone(text: Column, parsed: Column) -> Column:
    """True when the text is one JSON value and nothing else."""
    return F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(text)


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    starts = text.startswith("{") | F.regexp_like(text, F.lit(_OBJECT_START))
    return F.coalesce(is_alone(text, parsed) & starts, F.lit(False))


def field_variant(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$[0].{name}", "variant")


def field_is_string(parsed: Column, name: str) -> Column:
    """True when the field exists and is a JSON string."""
    return F.coalesce(F.schema_of_variant(field_variant(parsed, name)) == "STRING", F.lit(False))


def int_field(parsed: Column, name: str, text: Column) -> Column:
    """The field, whose ``field_text`` is ``text``, as INT, or null when missing, null,
    fractional, boolean, non-numeric text or outside 32 bits.

    Most ids are plain decimal text, which reads back as it was. The others go
    through a function of an array, which keeps the code that Spark generates for
    every record small enough for the JVM to compile.
    """
    plain = text.try_cast("int")
    unusual = F.transform(F.array(field_variant(parsed, name)), _unusual_int)
    return F.when(plain.cast("string") == text, plain).when(text.isNotNull(), F.get(unusual, F.lit(0)))


def _unusual_int(value: Column) -> Column:
    text, number = (F.try_variant_get(value, "$", kind) for kind in ("string", "double"))
    # A number written with an exponent (1e7) is stored as a double.
    whole = F.when((F.schema_of_variant(value) != "STRING") & (number == F.floor(number)), number.cast("decimal(38,0)").try_cast("int"))
    # The integer part of integral text; '' (no match) casts to null.
    return F.when(text.contains("E"), whole).otherwise(F.regexp_extract(text, _INTEGRAL_TEXT, 1).try_cast("int"))


def field_text(parsed: Column, name: str) -> Column:
    """The field's value as text, whatever its JSON type."""
    return F.try_variant_get(parsed, f"$[0].{name}", "string")


def string_field(parsed: Column, name: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(field_is_string(parsed, name), field_text(parsed, name))


def event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC instant, else null.

    The pattern check admits only the exact layout; the cast then reads it
    with Spark's own timestamp parser, and the explicit ``Z`` zone makes the
    result independent of the session time zone.  Impossible dates and times
    (30 February, hour 24, second 60) give null.
    """
    return F.when(
        F.regexp_like(text, F.lit(_EVENT_TIME_TEXT)),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def event_time_text_utc(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone.

    Built from epoch seconds: the date part from the day number and the time
    part from the seconds of that day, so no zone conversion is involved.
    """
    seconds = F.unix_seconds(ts)
    day = F.floor(seconds / F.lit(86_400))
    of_day = seconds - day * F.lit(86_400)

    def two(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor(of_day / 60) % 60),
        F.lit(":"),
        two(of_day % 60),
    )
