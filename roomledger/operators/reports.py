"""Grouped reports over the rooms (parent) and students (child) tables.

Every report aggregates students per room *before* joining rooms.  The room
key of the parent is unique, so aggregating below the join gives the same rows
as the textbook join-then-group, while the shuffle carries one partial row per
room and map task instead of one row per student.  It also makes a room that
houses a large share of all students harmless: its rows are combined map-side.

The join to ``rooms`` is left to the optimizer: adaptive execution turns it
into a broadcast only when the aggregated side proves small at run time, and
otherwise keeps a sort-merge join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.ages import age_days, as_date, mean_years, years
from roomledger.settings import DEFAULT_AS_OF as _AS_OF


def _room_keys(rooms: DataFrame) -> DataFrame:
    return rooms.select(F.col("id"), F.col("name"))


def room_counts(students: DataFrame) -> DataFrame:
    """Students per room id: (room, count)."""
    return students.groupBy("room").agg(F.count(F.lit(1)).alias("count"))


def room_age_stats(students: DataFrame, as_of: _dt.date | str | Column) -> DataFrame:
    """Per room: count, total, youngest and oldest age in days, and sex flags."""
    aged = students.select("room", "sex", age_days(as_of).alias("age_days"))
    return aged.groupBy("room").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("age_days").alias("total_days"),
        F.min("age_days").alias("min_days"),
        F.max("age_days").alias("max_days"),
    )


def room_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Occupied rooms with their number of students: (id, name, count)."""
    counts = room_counts(students)
    return (
        _room_keys(rooms)
        .join(counts, F.col("id") == F.col("room"), "inner")
        .select("id", "name", "count")
    )


def room_occupancy_with_empty(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Every room with its number of students, 0 for empty rooms."""
    counts = room_counts(students)
    return (
        _room_keys(rooms)
        .join(counts, F.col("id") == F.col("room"), "left")
        .select("id", "name", F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"))
    )


def empty_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms that no student lives in: (id, name)."""
    used = students.select("room").distinct()
    return _room_keys(rooms).join(used, F.col("id") == F.col("room"), "left_anti")


def occupancy_histogram(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """How many rooms hold each number of students, empty rooms included."""
    return (
        room_occupancy_with_empty(rooms, students)
        .groupBy(F.col("count").alias("students"))
        .agg(F.count(F.lit(1)).alias("rooms"))
    )


def _profile(rooms: DataFrame, students: DataFrame, as_of) -> DataFrame:
    stats = room_age_stats(students, as_of)
    return _room_keys(rooms).join(stats, F.col("id") == F.col("room"), "inner")


def youngest_rooms(rooms: DataFrame, students: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The k occupied rooms with the lowest mean age, ranked by the exact mean.

    Ties on the mean go to the smaller id.  ``Avg_age`` is the mean in years,
    rounded exactly; the ranking uses the unrounded mean as an exact decimal.
    """
    profile = _profile(rooms, students, as_of)
    exact_mean = F.col("total_days").cast("decimal(20,0)") / F.col("count").cast("decimal(20,0)")
    return (
        profile.orderBy(exact_mean.asc(), F.col("id").asc())
        .limit(k)
        .select("id", "name", "count", mean_years(F.col("total_days"), F.col("count")).alias("Avg_age"))
    )


def widest_age_spread_rooms(rooms: DataFrame, students: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The k occupied rooms with the largest spread between oldest and youngest.

    ``Age_diff`` rounds each end to years before subtracting, so it may differ
    by 0.01 from the rounded true spread; ties go to the smaller id.
    """
    profile = _profile(rooms, students, as_of).withColumn(
        "Age_diff", (years(F.col("max_days")) - years(F.col("min_days"))).cast("decimal(9,2)")
    )
    return (
        profile.orderBy(F.col("Age_diff").desc(), F.col("id").asc())
        .limit(k)
        .select("id", "name", "count", "Age_diff")
    )


def room_age_profile(rooms: DataFrame, students: DataFrame, as_of) -> DataFrame:
    """Count, mean, youngest, oldest and spread in rounded years of every occupied room."""
    profile = _profile(rooms, students, as_of)
    min_age = years(F.col("min_days"))
    max_age = years(F.col("max_days"))
    return profile.select(
        "id",
        "count",
        mean_years(F.col("total_days"), F.col("count")).alias("avg_age"),
        min_age.alias("min_age"),
        max_age.alias("max_age"),
        (max_age - min_age).cast("decimal(9,2)").alias("age_diff"),
    )


def _sex_flags(students: DataFrame) -> DataFrame:
    return students.groupBy("room").agg(
        F.count_if(F.col("sex") == "M").alias("male"),
        F.count_if(F.col("sex") == "F").alias("female"),
        F.count_if(~F.col("sex").isin("M", "F")).alias("other"),
    )


def room_sex_counts(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Male and female students of each occupied room: (id, male, female)."""
    flags = _sex_flags(students)
    ids = rooms.select("id")
    return ids.join(flags, F.col("id") == F.col("room"), "inner").select("id", "male", "female")


def single_sex_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Occupied rooms whose students all share one sex."""
    flags = _sex_flags(students).where(
        ((F.col("male") > 0) & (F.col("female") == 0) & (F.col("other") == 0))
        | ((F.col("female") > 0) & (F.col("male") == 0) & (F.col("other") == 0))
    )
    return _room_keys(rooms).join(flags, F.col("id") == F.col("room"), "left_semi")


def mixed_sex_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms housing at least one male and at least one female student."""
    flags = _sex_flags(students).where((F.col("male") > 0) & (F.col("female") > 0))
    return _room_keys(rooms).join(flags, F.col("id") == F.col("room"), "left_semi")


def student_ages(rooms: DataFrame, students: DataFrame, as_of) -> DataFrame:
    """Each student with their room's name and their age in days and rounded years.

    A row-level join; a room holding a large share of students makes one join
    key hot, which adaptive skew-join handling splits across tasks.
    """
    room_names = rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))
    aged = students.select("id", "name", "room", age_days(as_of).alias("age_days"))
    return aged.join(room_names, F.col("room") == F.col("room_id"), "inner").select(
        "id", "name", "room", "room_name", "age_days", years(F.col("age_days")).alias("age_years")
    )


def birth_year_counts(students: DataFrame) -> DataFrame:
    """Students per calendar year of birth."""
    return students.groupBy(F.year("birthday").alias("birth_year")).agg(
        F.count(F.lit(1)).alias("students")
    )


def future_birthdays(students: DataFrame, as_of) -> DataFrame:
    """Students born after the report date, with their (negative) age in days."""
    return students.where(F.col("birthday") > as_date(as_of)).select(
        "id", "name", "birthday", age_days(as_of).alias("age_days")
    )


# White space stripped around room names: Java's Unicode white space plus the
# four information separators U+001C..U+001F, which str.strip() also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def shared_room_names(rooms: DataFrame) -> DataFrame:
    """Name keys (trimmed, lower-cased) held by two or more rooms, with their ids.

    The ids of a key are part of the result, so a key's row is as long as its
    list of rooms.  Lists are built per task first and merged per key; the
    input is the rooms table, the small parent side, never the students.
    """
    keyed = rooms.select(F.lower(F.regexp_replace("name", _EDGE_SPACE, "")).alias("name_key"), "id")
    return (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("rooms"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("rooms") >= 2)
    )


# ---------------------------------------------------------------------------------
# Plain SQL statements of the same reports, for checking the DataFrame plans with an
# independent engine over the same tables (views ``rooms`` and ``students``).  Mean
# and rounding are stated in integers: for S days over n students the rounded
# years in hundredths are sign(S) * ((800*|S| + 1461*n) // (2922*n)).
# ---------------------------------------------------------------------------------

_DAYS = f"(DATE '{_AS_OF.isoformat()}' - s.birthday)"


def _years_sql(total: str, n: str) -> str:
    return (
        f"CAST(sign({total}) * ((800 * abs({total}) + 1461 * {n}) // (2922 * {n})) / 100.0"
        " AS DECIMAL(9,2))"
    )


ROOM_OCCUPANCY_SQL = """
SELECT r.id, r.name, COUNT(*) AS count
FROM students s JOIN rooms r ON s.room = r.id
GROUP BY r.id, r.name
"""

ROOM_OCCUPANCY_WITH_EMPTY_SQL = """
SELECT r.id, r.name, COUNT(s.room) AS count
FROM rooms r LEFT JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
"""

EMPTY_ROOMS_SQL = """
SELECT r.id, r.name FROM rooms r
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.room = r.id)
"""

OCCUPANCY_HISTOGRAM_SQL = f"""
SELECT count AS students, COUNT(*) AS rooms
FROM ({ROOM_OCCUPANCY_WITH_EMPTY_SQL}) t
GROUP BY count
"""

_ROOM_STATS_SQL = f"""
SELECT r.id, r.name, COUNT(*) AS count, SUM({_DAYS}) AS total_days,
       MIN({_DAYS}) AS min_days, MAX({_DAYS}) AS max_days
FROM students s JOIN rooms r ON s.room = r.id
GROUP BY r.id, r.name
"""

YOUNGEST_ROOMS_SQL = f"""
SELECT id, name, count, {_years_sql('total_days', 'count')} AS Avg_age
FROM ({_ROOM_STATS_SQL}) t
ORDER BY CAST(total_days AS DOUBLE) / count, id
LIMIT 5
"""

WIDEST_AGE_SPREAD_ROOMS_SQL = f"""
SELECT id, name, count,
       CAST({_years_sql('max_days', '1')} - {_years_sql('min_days', '1')} AS DECIMAL(9,2)) AS Age_diff
FROM ({_ROOM_STATS_SQL}) t
ORDER BY Age_diff DESC, id
LIMIT 5
"""

ROOM_AGE_PROFILE_SQL = f"""
SELECT id, count, {_years_sql('total_days', 'count')} AS avg_age,
       {_years_sql('min_days', '1')} AS min_age, {_years_sql('max_days', '1')} AS max_age,
       CAST({_years_sql('max_days', '1')} - {_years_sql('min_days', '1')} AS DECIMAL(9,2)) AS age_diff
FROM ({_ROOM_STATS_SQL}) t
"""

SINGLE_SEX_ROOMS_SQL = """
SELECT id, name FROM rooms
WHERE (SELECT COUNT(DISTINCT sex) FROM students WHERE room = rooms.id) = 1
"""

MIXED_SEX_ROOMS_SQL = """
SELECT r.id, r.name
FROM students s JOIN rooms r ON s.room = r.id
GROUP BY r.id, r.name
HAVING COUNT(*) FILTER (WHERE s.sex = 'M') > 0 AND COUNT(*) FILTER (WHERE s.sex = 'F') > 0
"""

ROOM_SEX_COUNTS_SQL = """
SELECT r.id, COUNT(*) FILTER (WHERE s.sex = 'M') AS male, COUNT(*) FILTER (WHERE s.sex = 'F') AS female
FROM students s JOIN rooms r ON s.room = r.id
GROUP BY r.id
"""

STUDENT_AGES_SQL = f"""
SELECT s.id, s.name, s.room, r.name AS room_name, CAST({_DAYS} AS INTEGER) AS age_days,
       {_years_sql(_DAYS, '1')} AS age_years
FROM students s JOIN rooms r ON s.room = r.id
"""

BIRTH_YEAR_COUNTS_SQL = """
SELECT CAST(year(birthday) AS INTEGER) AS birth_year, COUNT(*) AS students
FROM students GROUP BY 1
"""

FUTURE_BIRTHDAYS_SQL = f"""
SELECT s.id, s.name, s.birthday, CAST({_DAYS} AS INTEGER) AS age_days
FROM students s WHERE s.birthday > DATE '{_AS_OF.isoformat()}'
"""

YOUNGEST_ROOMS_EXPORTED_SQL = f"""
SELECT id, name, count, CAST(Avg_age AS VARCHAR) AS Avg_age FROM ({YOUNGEST_ROOMS_SQL}) t
"""

REPORT_QUERY_FILES_SQL = """
SELECT path, regexp_extract(path, '^queries/([^/]*)\\.sql$', 1) AS name
FROM report_queries
WHERE regexp_matches(path, '^queries/[^/]*\\.sql$')
"""
