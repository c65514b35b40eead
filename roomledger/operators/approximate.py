"""Approximate statistics that stay cheap when one group is very large.

All of them are mergeable aggregates: each map task summarises its slice
(a quantile digest, a HyperLogLog sketch, a partial count) and only those
summaries are shuffled, so a room holding a tenth of all rows never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.ages import age_days

# Relative rank error of the per-room median is 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def room_median_age(rooms: DataFrame, students: DataFrame, as_of) -> DataFrame:
    """Approximate median age in days of every occupied room, with the exact count.

    ``percentile_approx`` returns an age that occurs in the room and whose
    rank is within ``count / MEDIAN_ACCURACY`` of the middle rank.
    """
    aged = students.select("room", age_days(as_of).alias("age_days"))
    stats = aged.groupBy("room").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("age_days", 0.5, MEDIAN_ACCURACY).alias("median_age_days"),
    )
    return (
        rooms.select("id")
        .join(stats, F.col("id") == F.col("room"), "inner")
        .select("id", "count", F.col("median_age_days").cast("int").alias("median_age_days"))
    )


def distinct_ids(records: DataFrame, column: str = "id", relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct values of ``column``: one row."""
    return records.agg(F.approx_count_distinct(column, relative_error).alias("students"))


def busiest_keys(records: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k values of ``column`` named by the most rows, with their counts.

    Counting is combined map-side before the shuffle, so a value held by a
    large share of rows costs one partial count per task.  The counts are
    exact, which is within any error bound an approximate answer may use.
    """
    return (
        records.groupBy(column)
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("records").desc(), F.col(column).asc())
        .limit(k)
    )
