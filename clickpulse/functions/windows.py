"""Time-window columns.

Windows are Spark's ``window()`` buckets: ``[start, end)``, aligned to
multiples of the slide since the epoch.  A window whose size is twice its
slide puts every event in two windows; Spark plans this as one ``Expand``
inside whole-stage code generation, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sliding_window(time_col: str | Column, size: str, slide: str | None = None) -> Column:
    """A ``window`` struct column; tumbling when ``slide`` is None or equal to size."""
    if slide is None or slide == size:
        return F.window(time_col, size)
    return F.window(time_col, size, slide)


def duration_us(text: str) -> Column:
    """Microseconds of a length of time as windows take it, such as ``60 seconds``."""
    seconds = F.expr(f"cast(cast(interval '{text}' as interval second) as decimal(18, 6))")
    return (seconds * 1_000_000).cast("long")


def window_start_ms(window_col: str = "window") -> Column:
    return F.unix_millis(F.col(f"{window_col}.start"))


def window_end_ms(window_col: str = "window") -> Column:
    return F.unix_millis(F.col(f"{window_col}.end"))


def ms_to_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))
