"""Running totals over a whole table in a given order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.settings import stored


def running_total(df: DataFrame, order: list[Column], weight: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``weight`` over all rows before a row in ``order``.

    With a weight of 1 this numbers the rows from 0.  ``order`` has to be unique
    and not null.  Rows are dealt out by ranges of the order, so that each range
    is summed by itself; only one sum for each range is carried on to the later
    ones.  The ranges are written once, as dealing them out again could cut
    them elsewhere.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).withColumn("_weight", weight.cast("long"))
    ranges = stored(ranges, "ranges")
    sums = ranges.groupBy("_range").agg(F.sum("_weight").alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    carried = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn(name, F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
    return summed.join(F.broadcast(carried), "_range").withColumn(name, F.col(name) + F.col("_carried")).drop("_range", "_weight", "_carried")
