"""Bounded-memory summaries: quantiles and heavy hitters."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import materialize

QUANTILES = [0.5, 0.9, 0.99]


def window_view_quantiles(counts: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per window: number of viewed items and approximate p50/p90/p99 of their view counts.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per window (rank
    error about n/accuracy, 0.1% by default, well inside a 1% budget) and
    merges partial sketches across tasks.
    """
    viewed = counts.filter(F.col("view_cnt") > 0)
    agg = viewed.groupBy("window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.percentile_approx("view_cnt", QUANTILES, accuracy).alias("q"),
    )
    return agg.select(
        "window_start_ms",
        "window_end_ms",
        "n_items",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def _misra_gries(key: str, capacity: int):
    """A per-partition Misra-Gries summary over Arrow batches.

    Each batch's exact counts are merged into the running summary; when it
    grows past ``capacity`` counters, the (capacity+1)-th largest count is
    subtracted from all and non-positive counters drop out.  Estimates stay
    within n/(capacity+1) below the true count, n being the rows seen.  The
    partition's row total is emitted as a row with a null key.
    """

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            keys = pdf[key].dropna()
            total += len(pdf)
            if keys.empty:
                continue
            summary = summary.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({key: summary.index.astype("int64"), "est": summary.values.astype("int64")})
        total_row = pd.DataFrame({key: [None], "est": [total]})
        yield pd.concat([out, total_row], ignore_index=True).astype({key: "Int64", "est": "int64"})

    return summarise


def heavy_hitters(
    values: DataFrame,
    key: str,
    share: float = 0.01,
    error: float = 0.0025,
    estimate_col: str = "est",
) -> DataFrame:
    """Keys holding at least ``share`` of all rows, found in one pass.

    Every task keeps a Misra-Gries summary of at most ``1/error`` counters;
    summaries are merged by summing counters per key (a Spark aggregation
    over at most ``tasks/error`` rows).  Each estimate is at most
    ``error * total`` below the true count, so returning keys whose estimate
    reaches ``(share - error) * total`` returns every key at or above
    ``share`` and none below ``share - 2 * error``.
    """
    capacity = int(round(1.0 / error))
    summaries = materialize(values.select(key).mapInPandas(_misra_gries(key, capacity), f"{key} long, est long"))
    merged = summaries.groupBy(key).agg(F.sum("est").alias("est"))
    total = summaries.filter(F.col(key).isNull()).agg(F.sum("est")).scalar()
    hits = merged.filter(F.col(key).isNotNull() & (F.col("est") >= F.lit(share - error) * total))
    return hits.select(F.col(key).cast("int").alias(key), F.col("est").alias(estimate_col))
