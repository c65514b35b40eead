"""Sound records of deliveries that would not load, and why the others are set aside.

A load takes a delivery as a whole or not at all.  Here each record is judged by
itself, in the order of the load's checks, and each check sees only what the
earlier ones left.  What stays can be merged like the rows of a loaded delivery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators import records as rec
from roomledger.operators.deliveries import DeliveryChecks
from roomledger.settings import ROOM_NAME_LIMIT, STUDENT_NAME_LIMIT, stored


@dataclass(frozen=True)
class Salvage:
    """``rooms`` and ``students`` to merge, with their ``delivery_id`` and ``sent_at``, and the ``quarantine``."""

    rooms: DataFrame
    students: DataFrame
    quarantine: DataFrame


def _texts(*names: str) -> list[Column]:
    return [F.when(F.col(f"t_{n}") == "string", F.col(f"s_{n}")).alias(n) for n in names]


def _judged(checks: DeliveryChecks, kind: str) -> DataFrame:
    """Records of each delivery's chosen file with their stored values and, so far, their ``reasons``."""
    students = kind == "students"
    records = checks.stored[f"all_{kind}"].join(F.broadcast(checks.chosen().where(F.col("kind") == kind).drop("kind")), "file_id")
    values = [rec.int32(F.col("id")).alias("id32"), rec.stored_name(F.col("name"), STUDENT_NAME_LIMIT if students else ROOM_NAME_LIMIT).alias("name")]
    bad = [F.when(F.col("id32").isNull(), "int_range"), F.when(F.col("name").isNull(), "name_length")]
    if students:
        values += [rec.iso_date(F.col("birthday")).alias("birthday"), rec.int32(F.col("room")).alias("room32"), "sex"]
        bad = [F.when(F.col("birthday").isNull(), "bad_date"), F.when(F.col("id32").isNull() | F.col("room32").isNull(), "int_range"), bad[1]]
    texts = _texts("name", *(("birthday", "sex") if students else ()))
    known = records.select("delivery_id", "sent_at", "file_id", "pos", "is_object", "reasons", "id", *(("room",) if students else ()), *texts)
    typed = known.select("delivery_id", "sent_at", "file_id", "pos", "is_object", "reasons", "id", *values)
    reasons = F.when(~F.col("is_object"), F.array(F.lit("unreadable"))).when(F.size("reasons") > 0, F.col("reasons")).otherwise(F.array_compact(F.array(*bad)))
    return typed.withColumn("reasons", reasons).drop("is_object")


def _without_repeats(judged: DataFrame, values: list[str]) -> DataFrame:
    """``judged`` where records that share an id are marked, unless all are alike: then the first of them stays."""
    fine = F.size("reasons") == 0
    per_id = judged.where(fine).groupBy("delivery_id", "id").agg(
        F.min("pos").alias("first"), F.min(F.struct(*values)).alias("least"), F.max(F.struct(*values)).alias("most")
    )
    marked = judged.join(per_id, ["delivery_id", "id"], "left")
    repeated = F.when(~F.col("least").eqNullSafe(F.col("most")), "duplicate_id").when(F.col("pos") > F.col("first"), "repeated_row")
    return marked.withColumn("reasons", F.when(fine, F.array_compact(F.array(repeated))).otherwise(F.col("reasons"))).drop("first", "least", "most")


def salvage(checks: DeliveryChecks) -> Salvage:
    """Divide the records of all deliveries' chosen files into those to merge and those to set aside.

    ``checks`` are materialized.  The quarantine has ``kind``, ``delivery_id``,
    ``file_id``, ``pos`` and ``reasons``: 'unreadable', the record rules that are
    broken, the column rules that are broken, 'duplicate_id' (records that share
    an id but differ), 'repeated_row' (a copy of a record that is kept) or
    'orphan_room'.  One bad element doesn't condemn its file.
    """
    rooms = stored(_without_repeats(_judged(checks, "rooms"), ["id32", "name"]), "judged-rooms")
    students = _without_repeats(_judged(checks, "students"), ["id32", "birthday", "name", "room32", "sex"])
    sound = F.size("reasons") == 0
    homes = rooms.where(sound).select("delivery_id", F.col("id32").alias("room32"), F.lit(True).alias("home"))
    students = students.join(homes, ["delivery_id", "room32"], "left")
    orphan = F.array(F.lit("orphan_room"))
    students = stored(students.withColumn("reasons", F.when(sound & F.col("home").isNull(), orphan).otherwise(F.col("reasons"))).drop("home"), "judged-students")
    aside = [
        df.where(~sound).select(F.lit(kind).alias("kind"), "delivery_id", "file_id", "pos", "reasons") for kind, df in (("rooms", rooms), ("students", students))
    ]
    id64 = F.col("id32").cast("bigint").alias("id")
    return Salvage(
        rooms.where(sound).select(id64, "name", "delivery_id", "sent_at"),
        students.where(sound).select(id64, "birthday", "name", F.col("room32").cast("bigint").alias("room"), "sex", "delivery_id", "sent_at"),
        aside[0].unionByName(aside[1]),
    )
