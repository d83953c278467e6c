"""Plain-Python statements of the topic jobs, used as brute-force references.

They read the tables with pyarrow and follow the decoding rule record by
record, independently of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

INT_FIELDS = ("user_id", "item_id", "category_id")
ORDER = ("user_id", "item_id", "category_id", "behavior", "ts")
_INTEGRAL = re.compile(r"-?[0-9]+(\.0+)?")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
_MISSING = object()


class _Duplicate(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def _as_int(v):
    if isinstance(v, bool) or v is None or v is _MISSING:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if not math.isfinite(v) or not v.is_integer():
            return None
        n = int(v)
    elif isinstance(v, str):
        if not _INTEGRAL.fullmatch(v):
            return None
        n = int(v.split(".")[0])
    else:
        return None
    return n if -(2**31) <= n < 2**31 else None


def parse_ts(text: str):
    if not isinstance(text, str) or not _TS.fullmatch(text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def load_object(value):
    if value is None:
        return None
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject)
    except (ValueError, _Duplicate):
        return None
    return obj if isinstance(obj, dict) else None


def _reject(_):
    raise ValueError("non-standard JSON constant")


def decode(value):
    """(error, event) for one payload; event is a dict when error is None."""
    obj = load_object(value)
    if obj is None:
        return "not_json", None
    event = {}
    for name in INT_FIELDS:
        n = _as_int(obj.get(name, _MISSING))
        if n is None:
            return name, None
        event[name] = n
    behavior = obj.get("behavior", _MISSING)
    if not isinstance(behavior, str):
        return "behavior", None
    event["behavior"] = behavior
    ts = parse_ts(obj.get("ts", _MISSING))
    if ts is None:
        return "ts", None
    event["ts"] = ts
    return None, event


def read_messages(tables_dir: str) -> list[dict]:
    table = pq.read_table(os.path.join(tables_dir, "behavior_messages.parquet"))
    rows = table.to_pylist()
    for r in rows:
        r["broker_us"] = int(r["broker_ts"].timestamp() * 1_000_000) if r["broker_ts"] else None
    return rows


def decoded(messages):
    out = []
    for m in messages:
        error, event = decode(m["value"])
        out.append((m, error, event))
    return out


def window_starts(us: int, size_ms=60_000, slide_ms=30_000):
    ms = us // 1000
    first = (ms // slide_ms) * slide_ms
    return [first - k * slide_ms for k in range(size_ms // slide_ms)]


def window_counts(events, time_key="ts"):
    """events: iterable of dicts with item_id, behavior and time in micros."""
    acc = defaultdict(lambda: [0, 0])
    for e in events:
        if e["behavior"] not in ("buy", "pv"):
            continue
        for start in window_starts(e[time_key]):
            c = acc[(e["item_id"], start)]
            c[0 if e["behavior"] == "buy" else 1] += 1
    return Counter({(item, b, v, start, start + 60_000): 1 for (item, start), (b, v) in acc.items()})
