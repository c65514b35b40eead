"""Questions answered from the version history and from what deliveries mention.

The version history of a table (``upsert.version_history``) holds every row a
key ever had, with the period it was current.  Reading the rows whose period
contains a moment gives the table as it stood then.  That is one filter over
the history, with no shuffle: every later report runs unchanged over the
rebuilt tables.

What a delivery would do to the current tables is decided by comparing its
rows with the current rows on the key.  That is one shuffle join on id and an
aggregate per delivery.  The aggregate combines map-side, so a delivery that
holds a third of all records is still one partial row per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators import reports

STUDENT_VALUES = ("birthday", "name", "room", "sex")


def _moment(at: _dt.datetime | _dt.date | str | Column) -> Column:
    if isinstance(at, Column):
        return at
    if isinstance(at, _dt.datetime):
        return F.lit(at)
    if isinstance(at, _dt.date):
        at = at.isoformat()
    return F.to_timestamp(F.lit(at))


def current_at(history: DataFrame, at, columns: tuple[str, ...]) -> DataFrame:
    """The table as it stood at ``at``: per key, the version whose period contains it.

    A version is current from ``valid_from`` (NULL for the base row, which has
    held since before any delivery) up to but not including ``valid_to`` (NULL
    while it is still current).  Keys that first arrived after ``at`` are absent.
    """
    moment = _moment(at)
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > moment)
    return history.where(started & not_ended).select(*columns)


def room_occupancy_as_of(rooms_history: DataFrame, students_history: DataFrame, at) -> DataFrame:
    """Occupied rooms with their number of students at ``at``: (id, name, count).

    Both room names and student rooms are taken as they stood at that moment,
    so a renamed room shows the name it had then.
    """
    rooms = current_at(rooms_history, at, ("id", "name"))
    students = current_at(students_history, at, ("id", "room"))
    return reports.room_occupancy(rooms, students)


def last_mentions(mentions: DataFrame) -> DataFrame:
    """Per student id, the latest production time of a delivery naming it: (id, last_mentioned).

    ``mentions`` holds one row per accepted record: (id, sent_at).
    """
    return mentions.groupBy("id").agg(F.max("sent_at").alias("last_mentioned"))


def stale_students(students: DataFrame, mentions: DataFrame, since) -> DataFrame:
    """Loaded students that no delivery produced at or after ``since`` names.

    Columns: id, name, room, last_mentioned (the latest delivery naming the
    student, NULL when none ever did).  The mentions are reduced to one row
    per id before the join, so an id repeated by every delivery costs one row.
    """
    last = last_mentions(mentions.select(F.col("id").cast("bigint").alias("id"), "sent_at"))
    joined = students.select(F.col("id").cast("bigint").alias("id"), "name", F.col("room").cast("bigint").alias("room")).join(
        last, "id", "left"
    )
    return joined.where(
        F.col("last_mentioned").isNull() | (F.col("last_mentioned") < _moment(since))
    ).select("id", "name", "room", "last_mentioned")


def delivery_change_preview(
    loaded: DataFrame, delivery_students: DataFrame, delivery_rooms: DataFrame, students: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Per loadable delivery, what loading it would do to the current tables.

    Each delivery is compared on its own with the tables as they are now,
    before anything is written.  A student row is added (id not loaded),
    changed (some value differs; counted per column as well) or unchanged;
    likewise a room row is added, renamed or unchanged.  Values are compared
    NULL-safely.

    Columns: delivery_id, students, students_added, students_changed,
    students_unchanged, birthday_changed, name_changed, room_changed,
    sex_changed, rooms, rooms_added, rooms_renamed, rooms_unchanged.
    """
    current_students = students.select(
        F.col("id").cast("bigint").alias("id"),
        *[F.col(c).alias(f"cur_{c}") for c in ("birthday", "name")],
        F.col("room").cast("bigint").alias("cur_room"),
        F.col("sex").alias("cur_sex"),
        F.lit(True).alias("known"),
    )
    incoming_students = delivery_students.select(
        "delivery_id",
        F.col("id").cast("bigint").alias("id"),
        F.col("birthday").cast("date").alias("birthday"),
        "name",
        F.col("room").cast("bigint").alias("room"),
        "sex",
    )
    compared = incoming_students.join(current_students, "id", "left")
    known = F.col("known").isNotNull()
    differs = {c: known & ~F.col(c).eqNullSafe(F.col(f"cur_{c}")) for c in STUDENT_VALUES}
    any_differs = differs["birthday"] | differs["name"] | differs["room"] | differs["sex"]
    student_counts = compared.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(~known).alias("students_added"),
        F.count_if(any_differs).alias("students_changed"),
        F.count_if(known & ~any_differs).alias("students_unchanged"),
        *[F.count_if(differs[c]).alias(f"{c}_changed") for c in STUDENT_VALUES],
    )

    current_rooms = rooms.select(F.col("id").cast("bigint").alias("id"), F.col("name").alias("cur_name"), F.lit(True).alias("known"))
    room_compared = delivery_rooms.select("delivery_id", F.col("id").cast("bigint").alias("id"), "name").join(
        current_rooms, "id", "left"
    )
    renamed = known & ~F.col("name").eqNullSafe(F.col("cur_name"))
    room_counts = room_compared.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.count_if(~known).alias("rooms_added"),
        F.count_if(renamed).alias("rooms_renamed"),
        F.count_if(known & ~renamed).alias("rooms_unchanged"),
    )

    zero = F.lit(0).cast("bigint")
    student_cols = ["students", "students_added", "students_changed", "students_unchanged",
                    *[f"{c}_changed" for c in STUDENT_VALUES]]
    room_cols = ["rooms", "rooms_added", "rooms_renamed", "rooms_unchanged"]
    return (
        loaded.select("delivery_id")
        .join(student_counts, "delivery_id", "left")
        .join(room_counts, "delivery_id", "left")
        .select("delivery_id", *[F.coalesce(c, zero).alias(c) for c in student_cols + room_cols])
    )


def room_occupancy_changes(rooms: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per room, its students before and after a merge and how many moved in or out.

    ``before`` and ``after`` are student tables (id, room).  A student who
    changes room leaves the old one and enters the new one; a student present
    only afterwards enters, one present only before leaves.  Rooms with no
    student on either side are left out.

    Columns: id, name, before, after, moved_in, moved_out.  One join on id
    pairs each student's two rooms; each pair becomes at most two signed rows
    that are summed per room with map-side combining, so a room holding a
    third of all students is one partial row per task.
    """
    paired = before.select(F.col("id").cast("bigint").alias("id"), F.col("room").cast("bigint").alias("old_room")).join(
        after.select(F.col("id").cast("bigint").alias("id"), F.col("room").cast("bigint").alias("new_room")), "id", "full"
    )
    moved = ~F.col("old_room").eqNullSafe(F.col("new_room"))
    sides = F.array(
        F.struct(F.col("old_room").alias("room"), F.lit(1).alias("was"), F.lit(0).alias("is"),
                 F.lit(0).alias("entered"), moved.cast("int").alias("left")),
        F.struct(F.col("new_room").alias("room"), F.lit(0).alias("was"), F.lit(1).alias("is"),
                 moved.cast("int").alias("entered"), F.lit(0).alias("left")),
    )
    per_room = (
        paired.select(F.inline(sides))
        .where(F.col("room").isNotNull())
        .groupBy("room")
        .agg(
            F.sum("was").cast("bigint").alias("before"),
            F.sum("is").cast("bigint").alias("after"),
            F.sum("entered").cast("bigint").alias("moved_in"),
            F.sum("left").cast("bigint").alias("moved_out"),
        )
    )
    return (
        rooms.select(F.col("id").cast("bigint").alias("id"), "name")
        .join(per_room, F.col("id") == F.col("room"))
        .select("id", "name", "before", "after", "moved_in", "moved_out")
    )


def room_peak_occupancy(students_history: DataFrame) -> DataFrame:
    """The most students each room held at once, and since when: ``(room, peak, reached_at)``.

    ``reached_at`` is the earliest moment with that many students, null if it was
    so before every delivery.  All changes of one moment take effect together.

    Arrivals and departures are summed by room and moment first.  That leaves a
    room one row for each applied delivery at most, however many students it
    holds, and the running sum over a room's moments stays small.
    """
    versions = students_history.select(F.col("room").cast("long").alias("room"), "valid_from", "valid_to")
    came = versions.select("room", F.col("valid_from").alias("moment"), F.lit(1).alias("change"))
    left = versions.where("valid_to is not null").select("room", F.col("valid_to").alias("moment"), F.lit(-1).alias("change"))
    changes = came.unionByName(left).where("room is not null").groupBy("room", "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("room").orderBy(F.col("moment").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.withColumn("held", F.sum("change").over(so_far))
    # The least of these has the most students and, among equals, the earliest moment, null first.
    most = F.min(F.struct((-F.col("held")).alias("less"), F.col("moment").isNotNull().alias("later"), "moment"))
    return held.groupBy("room").agg(most.alias("most")).select("room", (-F.col("most.less")).alias("peak"), F.col("most.moment").alias("reached_at")).where("peak > 0")
