"""Dividing documents by id: what a model may learn from, and a bounded part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.settings import stored


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal parts; never true without an id."""
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.pmod(F.crc32(text), F.lit(folds)) == fold, F.lit(False))


#: Rows of a few numbers each that every task can hold.
FEW_ROWS = 500_000


def small(rows: DataFrame) -> DataFrame:
    """``rows``, a stored table of a few numbers in a row, marked for broadcast if it is counted to be small.

    A join with it then leaves the other side where it is.  Results are the same either way.
    """
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def bounded_sample(rows: DataFrame, group: str, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each ``group``, or all of a smaller group, with the share taken as ``_share``.

    Rows are chosen by a hash of ``key``, so reruns choose the same.  Rows
    without a group or key are left out.
    """
    known = rows.where(F.col(group).isNotNull() & F.col(key).isNotNull())
    sizes = known.groupBy(F.col(group).alias("_group")).agg(F.least(F.lit(1.0), F.lit(float(most)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) / float(1 << 40)
    return known.join(small(stored(sizes, "sizes")), F.col(group) == F.col("_group")).where(draw < F.col("_share")).drop("_group")
