"""What customers do: reports over the topic, most of them with the backfill files before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.operators import audience, decoding, filtering, item_pairs, paths, trends
from clickpulse.operators.distinct import visitors_since_midnight
from clickpulse.schemas import EVENT_COLUMNS
from clickpulse.session import new_run_dir
from clickpulse.sinks.files import read_written, write_partitioned_counts
from clickpulse.sources.tables import read_behavior_log, read_messages


def _topic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoding.decode_events(read_messages(spark, tables_dir), keep=())


def _all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = filtering.drop_incomplete(read_behavior_log(spark, tables_dir))
    return log.select(*EVENT_COLUMNS).unionByName(_topic_events(spark, tables_dir).select(*EVENT_COLUMNS))


def purchase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each user got from view over cart to purchase within 24 hours, per day."""
    return paths.purchase_paths(_all_events(spark, tables_dir))


def item_pairs_by_shared_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items bought, or viewed, by the same users, for 'also bought' and 'also viewed' lists."""
    events = _all_events(spark, tables_dir)
    return item_pairs.pairs_by_shared_users(filtering.filter_behaviors(events, settings.COUNTED_BEHAVIORS))


def item_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, buyers and users who did both, per item and day over the last seven days, from stored hourly summaries."""
    path = new_run_dir(spark, "item_audience_overlap") + "/hourly"
    write_partitioned_counts(audience.hourly_audience(_all_events(spark, tables_dir)), path, "day")
    return audience.rolling_audience(read_written(spark, path, audience.SUMMARY)).select("item_id", "day", "viewers", "buyers", "both")


def cumulative_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors and buyers since midnight UTC, every ten minutes."""
    return visitors_since_midnight(_topic_events(spark, tables_dir))


def trending_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items trending in each hour; a view loses half its weight in six hours."""
    views = _topic_events(spark, tables_dir).where(F.col("behavior") == settings.BEHAVIOR_VIEW)
    return trends.trending_items(views)
