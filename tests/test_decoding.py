"""Decoding and validation against a brute-force Python decoder."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import decoding
from clickpulse.plans import topic
from clickpulse.schemas import MESSAGE_SCHEMA
from tests import brute
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_decode_and_validate_match_brute_force(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    msgs = brute.decoded(brute.read_messages(tables_dir))
    good = Counter()
    bad = Counter()
    summary = Counter()
    for m, error, event in msgs:
        if error is None:
            good[(m["kafka_partition"], m["kafka_offset"], event["user_id"], event["item_id"],
                  event["category_id"], event["behavior"], event["ts"])] += 1
        else:
            bad[(m["kafka_partition"], m["kafka_offset"], error, m["value"])] += 1
            summary[(m["kafka_partition"], error)] += 1
    assert_same_rows(spark_rows(topic.decode_events(spark, tables_dir)), good, "decode_events")
    assert_same_rows(spark_rows(topic.validate_events(spark, tables_dir)), bad, "validate_events")
    got = spark_rows(topic.message_error_summary(spark, tables_dir))
    assert_same_rows(got, Counter({(p, e, n): 1 for (p, e), n in summary.items()}), "message_error_summary")


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_event_time_utc_matches_brute_force(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    expected = Counter()
    for m in brute.read_messages(tables_dir):
        obj = brute.load_object(m["value"])
        if obj is None or not isinstance(obj.get("ts"), str):
            continue
        expected[(m["kafka_partition"], m["kafka_offset"], obj["ts"], brute.parse_ts(obj["ts"]))] += 1
    assert_same_rows(spark_rows(topic.event_time_utc(spark, tables_dir)), expected, "event_time_utc")


# Payloads made up for this test: one valid event changed in one way each.
BASE = '{"user_id":1,"item_id":2,"category_id":3,"behavior":"pv","ts":"2024-01-01 00:00:05"}'
CASES = [
    (BASE, None),
    ('{"user_id":1,"item_id":2,"category_id":3,"behavior":"pv","ts":"2024-01-01 00:00:05","x":[1]}', None),
    (BASE.replace('"item_id":2', '"item_id":"2"'), None),
    (BASE.replace('"item_id":2', '"item_id":2.0'), None),
    (BASE.replace('"item_id":2', '"item_id":2.5'), "item_id"),
    (BASE.replace('"item_id":2', '"item_id":true'), "item_id"),
    (BASE.replace('"item_id":2', '"item_id":null'), "item_id"),
    (BASE.replace('"item_id":2', '"item_id":2147483648'), "item_id"),
    (BASE.replace('"item_id":2', '"item_id":-2147483648'), None),
    (BASE.replace('"item_id":2', '"item_id":"12a"'), "item_id"),
    (BASE.replace('"item_id":2', '"item_id":""'), "item_id"),
    (BASE.replace('"user_id":1,', ""), "user_id"),
    (BASE.replace('"user_id":1', '"user_id":"x"').replace('"ts":"2024-01-01 00:00:05"', '"ts":5'), "user_id"),
    (BASE.replace('"behavior":"pv"', '"behavior":7'), "behavior"),
    (BASE.replace('"behavior":"pv"', '"behavior":{"k":"pv"}'), "behavior"),
    (BASE.replace('"behavior":"pv"', '"behavior":null'), "behavior"),
    (BASE.replace('"behavior":"pv"', '"behavior":""'), None),
    (BASE.replace("00:00:05", "00:00:05.250"), "ts"),
    (BASE.replace("2024-01-01 00:00:05", "2024-01-01T00:00:05"), "ts"),
    (BASE.replace("00:00:05", "00:00:05Z"), "ts"),
    (BASE.replace("2024-01-01", "2024-1-01"), "ts"),
    (BASE.replace("2024-01-01", "2023-02-30"), "ts"),
    (BASE.replace("00:00:05", "24:00:00"), "ts"),
    ("{bad", "not_json"),
    ("{'user_id':1}", "not_json"),
    ("[" + BASE + "]", "not_json"),
    ("null", "not_json"),
    ("", "not_json"),
    (None, "not_json"),
    ('{"event":' + BASE + "}", "user_id"),
    ('{"user_id":1,"user_id":1,"item_id":2,"category_id":3,"behavior":"pv","ts":"2024-01-01 00:00:05"}', "not_json"),
]


def test_decoder_cases(spark):
    rows = [
        ("user_behavior", 0, i, None, None, None if payload is None else bytearray(payload.encode()))
        for i, (payload, _) in enumerate(CASES)
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r["kafka_offset"]: r["error"] for r in decoding.with_decoded(df).collect()}
    for i, (payload, error) in enumerate(CASES):
        assert got[i] == error, (payload, got[i], error)
        assert brute.decode(None if payload is None else payload.encode())[0] == error, payload


def test_invalid_utf8_inside_a_string_is_replaced(spark):
    raw = b'{"user_id":1,"item_id":2,"category_id":3,"behavior":"\xffpv","ts":"2024-01-01 00:00:05"}'
    df = spark.createDataFrame([("t", 0, 0, None, None, bytearray(raw))], MESSAGE_SCHEMA)
    row = decoding.decode_events(df).collect()[0]
    assert row["behavior"] == "�pv"


def test_decoded_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("t", 0, 0, None, None, bytearray(BASE.encode()))], MESSAGE_SCHEMA)
    ms = decoding.decode_events(df).select(F.unix_millis("ts")).collect()[0][0]
    assert ms == 1704067205000


def test_strict_gate_stops_on_a_record_the_filter_would_drop(spark):
    bad = BASE.replace('"user_id":1', '"user_id":"x"').replace('"pv"', '"cart"')
    rows = [("t", 0, 0, None, None, bytearray(BASE.encode())), ("t", 0, 1, None, None, bytearray(bad.encode()))]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    gated = decoding.strict_decode(df).filter(F.col("behavior") == "pv").select("item_id")
    with pytest.raises(Exception, match="undecodable record"):
        gated.collect()


def test_strict_decode_stop_report(spark, sf001):
    report = topic.strict_decode_stop(spark, sf001).collect()
    assert len(report) == 1
    assert report[0]["stopped"] is True
    assert "undecodable record" in report[0]["message"]
    msgs = brute.decoded(brute.read_messages(sf001))
    first = min((m["kafka_partition"], m["kafka_offset"], e) for m, e, _ in msgs if e is not None)
    assert (report[0]["kafka_partition"], report[0]["kafka_offset"], report[0]["error"]) == first


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_encoded_events_decode_back_to_the_rows(spark, request, dataset):
    from clickpulse.plans import backfill
    from clickpulse.operators import filtering
    from clickpulse.sources.tables import read_behavior_log

    tables_dir = request.getfixturevalue(dataset)
    encoded = backfill.encode_wire_events(spark, tables_dir)
    as_messages = encoded.select(
        F.lit("user_behavior").alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.lit(0).cast("long").alias("kafka_offset"),
        F.current_timestamp().alias("broker_ts"),
        F.col("message_key").cast("binary").alias("message_key"),
        F.col("value").cast("binary").alias("value"),
    )
    decoded = decoding.decode_events(as_messages, keep=())
    original = filtering.drop_incomplete(read_behavior_log(spark, tables_dir))
    assert_same_rows(spark_rows(decoded), spark_rows(original), "round trip")
    keys = encoded.select((F.col("message_key") == F.get_json_object("value", "$.item_id")).alias("k"))
    assert keys.filter(~F.col("k")).count() == 0
