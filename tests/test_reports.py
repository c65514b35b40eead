"""Reports: checked against plain SQL on the shipped tables and on small edge cases."""

import datetime as dt
import decimal
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from roomledger.functions.ages import mean_years, years
from roomledger.operators import reports
from roomledger.settings import DEFAULT_AS_OF
from roomledger.sources import tables

SQL_REPORTS = {
    "room_occupancy": (reports.room_occupancy, reports.ROOM_OCCUPANCY_SQL, False),
    "room_occupancy_with_empty": (reports.room_occupancy_with_empty, reports.ROOM_OCCUPANCY_WITH_EMPTY_SQL, False),
    "youngest_rooms": (reports.youngest_rooms, reports.YOUNGEST_ROOMS_SQL, True),
    "widest_age_spread_rooms": (reports.widest_age_spread_rooms, reports.WIDEST_AGE_SPREAD_ROOMS_SQL, True),
    "single_sex_rooms": (reports.single_sex_rooms, reports.SINGLE_SEX_ROOMS_SQL, False),
    "mixed_sex_rooms": (reports.mixed_sex_rooms, reports.MIXED_SEX_ROOMS_SQL, False),
    "room_age_profile": (reports.room_age_profile, reports.ROOM_AGE_PROFILE_SQL, True),
    "room_sex_counts": (reports.room_sex_counts, reports.ROOM_SEX_COUNTS_SQL, False),
    "occupancy_histogram": (reports.occupancy_histogram, reports.OCCUPANCY_HISTOGRAM_SQL, False),
    "empty_rooms": (reports.empty_rooms, reports.EMPTY_ROOMS_SQL, False),
    "student_ages": (reports.student_ages, reports.STUDENT_AGES_SQL, True),
}


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(float(x) if isinstance(x, decimal.Decimal) else x for x in r))
    return sorted(out, key=repr)


def _duck(folder):
    con = duckdb.connect()
    for t in ("rooms", "students"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL_REPORTS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_root, name, folder):
    d = os.path.join(data_root, folder)
    fn, sql, dated = SQL_REPORTS[name]
    rooms, students = tables.rooms(spark, d), tables.students(spark, d)
    df = fn(rooms, students, DEFAULT_AS_OF) if dated else fn(rooms, students)
    assert _norm(df.collect()) == _norm(_duck(d).execute(sql).fetchall())


def test_top_k_order_is_ranked(spark, small_dir):
    rooms, students = tables.rooms(spark, small_dir), tables.students(spark, small_dir)
    got = [r["id"] for r in reports.youngest_rooms(rooms, students, DEFAULT_AS_OF).collect()]
    want = [r[0] for r in _duck(small_dir).execute(reports.YOUNGEST_ROOMS_SQL).fetchall()]
    assert got == want


def _edge_tables(spark):
    rooms = spark.createDataFrame(
        [(1, "Solo"), (2, "Pair "), (3, "Empty"), (4, "Tie A"), (5, "Tie B")], "id bigint, name string"
    )
    students = spark.createDataFrame(
        [
            (10, dt.date(2000, 1, 1), "a", 1, "M"),
            (11, dt.date(2001, 1, 1), "b", 2, "M"),
            (12, dt.date(2003, 6, 1), "c", 2, "F"),
            (13, dt.date(2002, 1, 1), "d", 4, "F"),
            (14, dt.date(2002, 1, 1), "e", 5, "F"),
        ],
        "id bigint, birthday date, name string, room bigint, sex string",
    )
    return rooms, students


def test_edge_cases(spark):
    rooms, students = _edge_tables(spark)
    occ = {r["id"]: r["count"] for r in reports.room_occupancy_with_empty(rooms, students).collect()}
    assert occ == {1: 1, 2: 2, 3: 0, 4: 1, 5: 1}
    assert {r["id"] for r in reports.room_occupancy(rooms, students).collect()} == {1, 2, 4, 5}
    spread = reports.widest_age_spread_rooms(rooms, students, dt.date(2026, 7, 1), k=5).collect()
    assert [r["id"] for r in spread] == [2, 1, 4, 5]
    assert spread[1]["Age_diff"] == decimal.Decimal("0.00")
    youngest = reports.youngest_rooms(rooms, students, dt.date(2026, 7, 1), k=2).collect()
    assert [r["id"] for r in youngest] == [2, 4]
    assert {r["id"] for r in reports.single_sex_rooms(rooms, students).collect()} == {1, 4, 5}
    assert {r["id"] for r in reports.mixed_sex_rooms(rooms, students).collect()} == {2}
    assert [tuple(r) for r in reports.empty_rooms(rooms, students).collect()] == [(3, "Empty")]


def test_rounding_is_exact_at_halves(spark):
    # 16,071 days over 160 students is exactly 0.275 years: half rounds away from zero.
    df = spark.createDataFrame([(16071, 160), (-16071, 160), (365, 1)], "s bigint, n bigint")
    got = [r[0] for r in df.select(mean_years(df.s, df.n)).collect()]
    assert got == [decimal.Decimal("0.28"), decimal.Decimal("-0.28"), decimal.Decimal("1.00")]
    one = spark.createDataFrame([(9131,)], "d int").select(years(F.col("d"))).first()[0]
    assert one == decimal.Decimal("25.00")


def test_shared_room_names_ignore_case_and_spaces(spark):
    rooms = spark.createDataFrame([(1, "Hall "), (2, " hall"), (3, "Other"), (4, "HALL")], "id bigint, name string")
    rows = reports.shared_room_names(rooms).collect()
    assert [(r["name_key"], r["rooms"], list(r["ids"])) for r in rows] == [("hall", 3, [1, 2, 4])]
