"""Required-field and behaviour filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.schemas import EVENT_COLUMNS


def drop_incomplete(events: DataFrame, columns: Iterable[str] = EVENT_COLUMNS) -> DataFrame:
    """Skip rows with a null in any required event field."""
    return events.dropna(how="any", subset=list(columns))


def filter_behaviors(
    events: DataFrame,
    allowed: Iterable[str] = settings.COUNTED_BEHAVIORS,
    behavior_col: str = "behavior",
) -> DataFrame:
    """Keep events whose behaviour equals one of ``allowed`` exactly.

    Matching is case-, space- and Unicode-sensitive.  A list holding None is
    rejected: SQL ``IN`` with a null member would silently keep nothing.
    """
    allowed = list(allowed)
    if any(v is None for v in allowed):
        raise ValueError("the behaviour allow-list must not contain None")
    if not all(isinstance(v, str) for v in allowed):
        raise TypeError("the behaviour allow-list must hold strings")
    return events.filter(F.col(behavior_col).isin(*allowed))


def complete_counted_events(
    events: DataFrame, allowed: Iterable[str] = settings.COUNTED_BEHAVIORS
) -> DataFrame:
    """Backfill events with all five fields and a counted behaviour."""
    return filter_behaviors(drop_incomplete(events), allowed)
