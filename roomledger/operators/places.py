"""Rooms against the places they have: who is over capacity, and who could move where."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.ordering import running_total
from roomledger.operators.reports import room_counts
from roomledger.settings import discard, stored


def room_loads(rooms: DataFrame, students: DataFrame, places: DataFrame) -> DataFrame:
    """``(id, name, students, places)`` for the rooms whose number of places is known.

    ``places`` has ``room`` and ``places``; a null or negative number means that
    it isn't known, 0 that the room is closed.
    """
    known = places.where("places >= 0").select(F.col("room").cast("long").alias("id"), "places")
    counts = room_counts(students).select(F.col("room").cast("long").alias("id"), F.col("count").alias("students"))
    return (
        rooms.select(F.col("id").cast("long").alias("id"), "name").join(known, "id").join(counts, "id", "left")
        .select("id", "name", F.coalesce("students", F.lit(0)).alias("students"), "places")
    )


def over_capacity_rooms(rooms: DataFrame, students: DataFrame, places: DataFrame) -> DataFrame:
    """Rooms with more students than places: ``(id, name, students, places, excess)``."""
    return room_loads(rooms, students, places).where("students > places").withColumn("excess", F.col("students") - F.col("places"))


def relocation_plan(rooms: DataFrame, students: DataFrame, places: DataFrame) -> DataFrame:
    """Who leaves an overfull room, and the free place each of them gets: ``(id, old_room, new_room)``.

    From each overfull room those with the largest ids move, as many as there
    are too many.  Movers by id take the free places by room id, one each;
    ``new_room`` is null once none is left.  Student ids are unique.

    One room may hold a large share of all students.  Its students are ranked by
    their number in the order of room and id, which is worked out in ranges that
    split such a room.
    """
    loads = stored(room_loads(rooms, students, places), "room-loads")
    overfull = loads.where("students > places").select(F.col("id").alias("old_room"), "students", "places")
    inside = students.select(F.col("id").cast("long").alias("id"), F.col("room").cast("long").alias("old_room")).join(overfull.select("old_room"), "old_room", "left_semi")
    ranked = running_total(inside, [F.col("old_room"), F.col("id")], F.lit(1), "number")
    # The students of the overfull rooms before a room come first in that order.
    starts = running_total(overfull, [F.col("old_room")], F.col("students"), "start")
    staying = F.col("number") - F.col("start") < F.col("places")
    movers = ranked.join(starts, "old_room").where(~staying).select("id", "old_room")
    movers = stored(running_total(movers, [F.col("id")], F.lit(1), "turn"), "movers")

    free = loads.where("students < places").select(F.col("id").alias("new_room"), (F.col("places") - F.col("students")).alias("free"))
    offers = running_total(free, [F.col("new_room")], F.col("free"), "first")
    wanted = F.least(F.col("first") + F.col("free"), F.lit(movers.count()))
    taken = offers.where(F.col("first") < wanted).select("new_room", F.explode(F.sequence("first", wanted - 1)).alias("turn"))
    plan = stored(movers.join(taken, "turn", "left").select("id", "old_room", "new_room"), "relocation-plan")
    discard(loads, movers)
    return plan


#: What ``over_capacity_rooms`` returns, over the tables ``rooms``, ``students`` and ``room_places``.
OVER_CAPACITY_ROOMS_SQL = """
SELECT r.id, r.name, count(s.id) AS students, p.places, count(s.id) - p.places AS excess
FROM rooms r JOIN room_places p ON p.room = r.id LEFT JOIN students s ON s.room = r.id
WHERE p.places >= 0
GROUP BY r.id, r.name, p.places
HAVING count(s.id) > p.places
"""

#: What ``relocation_plan`` returns, over the same tables.
RELOCATION_PLAN_SQL = """
WITH loads AS (
    SELECT r.id AS room, p.places, (SELECT count(*) FROM students s WHERE s.room = r.id) AS held
    FROM rooms r JOIN room_places p ON p.room = r.id
    WHERE p.places >= 0
), ranked AS (
    SELECT s.id, s.room, row_number() OVER (PARTITION BY s.room ORDER BY s.id) AS nth, places
    FROM students s JOIN loads USING (room)
), movers AS (
    SELECT id, room, row_number() OVER (ORDER BY id) AS turn FROM ranked WHERE nth > places
), offers AS (
    SELECT room, row_number() OVER (ORDER BY room) AS turn
    FROM (SELECT room, unnest(range(places - held)) FROM loads WHERE held < places)
)
SELECT m.id, m.room AS old_room, o.room AS new_room FROM movers m LEFT JOIN offers o USING (turn)
"""
