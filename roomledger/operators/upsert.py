"""Incremental upserts: merge loadable deliveries into rooms and students, newest wins.

Both tables keep a change log beside their base snapshot: the rows every applied
delivery brought, tagged with the delivery and the time it was produced.  The
current table is, per id, the row of the most recently produced delivery that
holds the id (ties: larger delivery_id), or the base row when no delivery
does.  This is the same as applying deliveries one after another in production
order, but it needs no ordering of work: a late delivery with an older
production time lands below newer data.

Applying writes the rows of all pending deliveries for both tables, and then one
commit that names them together with the deliveries.  Rows without a commit are
never read, so a stopped run leaves its deliveries pending, and the next run
applies them as a whole.  Reading the merged table is one shuffle on id with a
map-side combined ``max_by``, so an id repeated by many deliveries costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.settings import discard, stored
from roomledger.sinks.table_store import CommitConflict, TableStore

VERSION_COLUMNS = ("delivery_id", "sent_at")


class ChangeLog:
    """What applied deliveries brought to each table, kept in a ``TableStore``."""

    def __init__(self, store: TableStore):
        self.store = store

    def changes(self, table: str, and_also: int | None = None) -> DataFrame | None:
        """Rows of all applied deliveries for ``table``, without withdrawn ones; None before the first.

        ``and_also`` names a delivery whose rows count even if it was withdrawn.
        """
        rows, withdrawn = self.store.read_all(table), self.store.read_all("withdrawn")
        if rows is None or withdrawn is None:
            return rows
        if and_also is not None:
            withdrawn = withdrawn.where(F.col("delivery_id") != and_also)
        return rows.join(F.broadcast(withdrawn), "delivery_id", "left_anti")

    def withdraw(self, delivery_id: int) -> None:
        """Take a delivery's rows out of all tables at once; it stays applied, so no later run brings it back."""
        one = self.store.spark.createDataFrame([(delivery_id,)], "delivery_id long")
        withdrawn = self.store.read_all("withdrawn")
        if withdrawn is None or withdrawn.where(F.col("delivery_id") == delivery_id).isEmpty():
            self.store.write({"withdrawn": one})

    def applied(self) -> DataFrame | None:
        """``delivery_id`` of every applied delivery, also of those that brought no rows."""
        return self.store.read_all("deliveries")

    def apply(self, deliveries: DataFrame, tables: dict[str, DataFrame]) -> int:
        """Apply those of ``deliveries (delivery_id)`` that are not applied yet; how many they were.

        ``tables`` holds the rows that deliveries bring, with their
        ``delivery_id``.  Should another writer apply deliveries meanwhile, this
        one starts again with what is left.
        """
        while True:
            last, applied = self.store.last_number(), self.applied()
            pending = deliveries.select("delivery_id").distinct()
            if applied is not None:
                pending = pending.join(applied, "delivery_id", "left_anti")
            pending = stored(pending, "pending-deliveries")
            count = pending.count()
            rows = {name: df.join(pending, "delivery_id", "left_semi") for name, df in tables.items()}
            try:
                if count:
                    self.store.write({**rows, "deliveries": pending}, after=last)
                return count
            except CommitConflict:
                continue
            finally:
                discard(pending)


def _versioned(base: DataFrame, changes: DataFrame | None, columns: tuple[str, ...]) -> DataFrame:
    """Base rows (no delivery) and change rows with a sortable version key ``v``."""
    base_rows = base.select(
        *[F.col(c) for c in columns],
        F.lit(None).cast("bigint").alias("delivery_id"),
        F.lit(None).cast("timestamp").alias("sent_at"),
    )
    rows = base_rows if changes is None else base_rows.unionByName(
        changes.select(*columns, *VERSION_COLUMNS)
    )
    return rows.withColumn(
        "v", F.struct(F.col("delivery_id").isNotNull().alias("applied"), "sent_at", "delivery_id")
    )


def merged(base: DataFrame, changes: DataFrame | None, columns: tuple[str, ...], key: str = "id") -> DataFrame:
    """Per key, the row of the newest version: the current table after all applied deliveries."""
    values = [c for c in columns if c != key]
    latest = (
        _versioned(base, changes, columns)
        .groupBy(key)
        .agg(F.max_by(F.struct(*values), F.col("v")).alias("row"))
    )
    return latest.select(key, *[F.col(f"row.{c}").alias(c) for c in values])


def version_history(base: DataFrame, changes: DataFrame | None, columns: tuple[str, ...], key: str = "id") -> DataFrame:
    """Every version of every key with the period it was current.

    Version 0 is the base row; deliveries holding the key are versions 1, 2, ...
    in production order.  A key's versions are bounded by the number of
    applied deliveries, so the window per key stays small.
    """
    rows = _versioned(base, changes, columns)
    by_time = Window.partitionBy(key).orderBy(F.col("v"))
    numbered = rows.withColumn(
        "version",
        F.when(F.col("delivery_id").isNull(), F.lit(0)).otherwise(
            F.count("delivery_id").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ).cast("int"),
    )
    return numbered.select(
        key,
        "version",
        "delivery_id",
        *[c for c in columns if c != key],
        F.col("sent_at").alias("valid_from"),
        F.lead("sent_at").over(Window.partitionBy(key).orderBy("version")).alias("valid_to"),
    )


def withdrawal_effects(base: DataFrame, changes: DataFrame | None, delivery_id: int, columns: tuple[str, ...]) -> DataFrame:
    """What a merged table loses without one delivery: its columns, and ``gone`` for keys that only it brought.

    One row for each ``id`` whose row changes or disappears, with the values that
    it has without the delivery, all null if it is gone.  Both states come from
    one pass over the table and its changes.
    """
    values = [c for c in columns if c != "id"]
    row, withdrawn = F.struct(*values), F.col("delivery_id").eqNullSafe(F.lit(delivery_id))
    states = _versioned(base, changes, columns).where("id is not null").groupBy("id").agg(
        F.bool_or(withdrawn).alias("touched"),
        F.max_by(row, F.col("v")).alias("was"),
        F.max_by(row, F.when(~withdrawn, F.col("v"))).alias("now"),
    )
    changed = states.where(F.col("touched") & ~F.col("was").eqNullSafe(F.col("now")))
    return changed.select("id", F.col("now").isNull().alias("gone"), "now.*")


def student_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Students present in both tables whose room differs: (id, old_room, new_room)."""
    return (
        before.select("id", F.col("room").cast("bigint").alias("old_room"))
        .join(after.select("id", F.col("room").cast("bigint").alias("new_room")), "id")
        .where(F.col("old_room") != F.col("new_room"))
    )


def room_renames(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rooms present in both tables whose name differs in any code point: (id, old_name, new_name)."""
    return (
        before.select("id", F.col("name").alias("old_name"))
        .join(after.select("id", F.col("name").alias("new_name")), "id")
        .where(F.col("old_name") != F.col("new_name"))
    )
