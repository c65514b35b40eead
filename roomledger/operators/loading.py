"""Full-refresh loads: validate one delivery, then replace rooms and students together.

The load checks every rule of the delivery first (see ``deliveries``) and only
then writes anything.  An aborted delivery changes nothing and the current
tables stay as they are.  Skipped records of the delivery are written, with
their reasons, to a rejects table in either case.  Each delivery has its own, so
loading it again replaces its rejects instead of repeating them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.deliveries import DeliveryChecks
from roomledger.settings import discard
from roomledger.sinks.table_store import TableStore

STUDENT_COLUMNS = ("id", "birthday", "name", "room", "sex")
ROOM_COLUMNS = ("id", "name")


def as_students_table(students: DataFrame) -> DataFrame:
    """A students table in its stored types."""
    return students.select(
        F.col("id").cast("int").alias("id"),
        F.col("birthday").cast("date").alias("birthday"),
        F.col("name").cast("string").alias("name"),
        F.col("room").cast("int").alias("room"),
        F.col("sex").cast("string").alias("sex"),
    )


def as_rooms_table(rooms: DataFrame) -> DataFrame:
    """A rooms table in its stored types."""
    return rooms.select(F.col("id").cast("int").alias("id"), F.col("name").cast("string").alias("name"))


@dataclass(frozen=True)
class LoadResult:
    delivery_id: int
    status: str
    reasons: list[str]
    rooms: DataFrame
    students: DataFrame


def delivery_checks(checks: DeliveryChecks, delivery_id: int) -> DeliveryChecks:
    """The checks of one delivery only: its files are selected before any record is read."""
    one = F.col("delivery_id") == F.lit(delivery_id)
    if checks.stored:
        stored = {name: df.where(one) if name in ("rooms", "students") else df for name, df in checks.stored.items()}
        return replace(checks, files=checks.files.where(one), stored=stored)
    return replace(checks, files=checks.files.where(one))


def rejects_of(checks: DeliveryChecks) -> DataFrame:
    """Skipped records of the delivery's chosen files: kind, file_id, pos, record, reasons."""
    def side(kind: str) -> DataFrame:
        return checks.checked(kind).where(F.size("reasons") > 0).select(
            F.lit(kind).alias("kind"), "delivery_id", "file_id", "pos", "record", "reasons"
        )

    return side("rooms").unionByName(side("students"))


def load_delivery(
    checks: DeliveryChecks,
    store: TableStore,
    delivery_id: int,
    current_rooms: DataFrame,
    current_students: DataFrame,
) -> LoadResult:
    """Load one delivery into ``store`` if all its checks pass; otherwise keep the current tables.

    ``current_rooms`` and ``current_students`` are the tables before this load
    (used as the result when the store holds no committed version yet).
    """
    one = delivery_checks(checks, delivery_id)
    outcome = one.load_outcomes().collect()
    status, reasons = ("aborted", ["missing_file"]) if not outcome else (outcome[0]["status"], list(outcome[0]["reasons"]))
    written = {rejects_table(delivery_id): rejects_of(one)}
    if status == "loaded":
        students = one.accepted_students().select(
            F.col("id32").alias("id"),
            F.col("birthday_date").alias("birthday"),
            F.col("stored_name").alias("name"),
            F.col("room32").alias("room"),
            "sex",
        )
        rooms = one.accepted_rooms().select(F.col("id32").alias("id"), F.col("stored_name").alias("name"))
        written |= {"rooms": as_rooms_table(rooms), "students": as_students_table(students)}
    version = store.write(written)

    # The tables of this very load, whatever others commit in the meantime.
    version = version if status == "loaded" else None
    rooms_now = store.read("rooms", version)
    students_now = store.read("students", version)
    return LoadResult(
        delivery_id=delivery_id,
        status=status,
        reasons=reasons,
        rooms=as_rooms_table(rooms_now if rooms_now is not None else current_rooms),
        students=as_students_table(students_now if students_now is not None else current_students),
    )


def rejects_table(delivery_id: int) -> str:
    """Name of the table that holds a delivery's rejects in a store."""
    return f"rejects-{delivery_id}"


def stored_rejects(store: TableStore) -> DataFrame | None:
    """Rejects of all deliveries that were tried, each as of its last try; None before the first."""
    latest = {name: c.version for c in store.commits() for name in c.tables if name.startswith("rejects-")}
    paths = [f"{store.root}/data/{version}/{name}" for name, version in latest.items()]
    return store.spark.read.parquet(*paths) if paths else None


Records = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def load_newest(files: DataFrame, records: Records, store: TableStore, current_rooms: DataFrame, current_students: DataFrame) -> LoadResult | None:
    """Load the most recently produced delivery that passes its checks (ties: larger delivery_id); None without one.

    Deliveries are tried from the newest on, and the first sound one ends the
    search, so older files are never read.  ``records`` gives the room and the
    student records of some of ``files``.
    """
    newest_first = (F.col("sent_at").desc(), F.col("delivery_id").desc())
    return _load_first_sound(newest_first, files, records, store, current_rooms, current_students)


def load_oldest(files: DataFrame, records: Records, store: TableStore, current_rooms: DataFrame, current_students: DataFrame) -> LoadResult | None:
    """Like ``load_newest``, but the first produced delivery that passes its checks (ties: smaller delivery_id)."""
    oldest_first = (F.col("sent_at").asc(), F.col("delivery_id").asc())
    return _load_first_sound(oldest_first, files, records, store, current_rooms, current_students)


def _load_first_sound(
    order: tuple[Column, ...], files: DataFrame, records: Records, store: TableStore, current_rooms: DataFrame, current_students: DataFrame
) -> LoadResult | None:
    produced = files.groupBy("delivery_id").agg(F.min("sent_at").alias("sent_at"))
    for row in produced.orderBy(*order).toLocalIterator():
        own = files.where(F.col("delivery_id") == row.delivery_id)
        checks = DeliveryChecks(own, *records(own)).materialized()
        result = load_delivery(checks, store, row.delivery_id, current_rooms, current_students)
        discard(*checks.stored.values())
        if result.status == "loaded":
            return result
    return None
