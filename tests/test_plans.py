"""Physical plans: the shapes that keep the reports cheap at scale."""

import os

from roomledger.operators import layout, reports
from roomledger.settings import DEFAULT_AS_OF
from roomledger.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_bounded_sort(spark, small_dir):
    df = reports.youngest_rooms(tables.rooms(spark, small_dir), tables.students(spark, small_dir), DEFAULT_AS_OF)
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan


def test_students_are_aggregated_before_the_join(spark, small_dir):
    df = reports.room_occupancy(tables.rooms(spark, small_dir), tables.students(spark, small_dir))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") > plan.index("Join")


def test_bucketed_layout_needs_no_shuffle(spark, small_dir, workspace):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rooms, students = layout.bucketed_pair(
            spark, tables.rooms(spark, small_dir), tables.students(spark, small_dir), workspace, 4, "plan_test"
        )
        df = reports.room_occupancy(rooms, students)
        assert "Exchange" not in _plan(df)
        for table in ("rooms", "students"):
            assert len([f for f in os.listdir(f"{workspace}/{table}") if f.startswith("part")]) == 4
        expected = reports.room_occupancy(tables.rooms(spark, small_dir), tables.students(spark, small_dir))
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, expected.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = reports.future_birthdays(tables.students(spark, small_dir), DEFAULT_AS_OF)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(birthday), GreaterThan(birthday" in plan
    assert "room" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_history_reports_aggregate_without_python(spark, small_dir):
    from pyspark.sql import functions as F

    from roomledger.operators import history

    students = tables.students(spark, small_dir)
    mentions = students.select("id", F.lit("2026-01-01").cast("timestamp").alias("sent_at"))
    stale = history.stale_students(students, mentions, "2026-02-01")
    optimized = stale._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.index("Aggregate") > optimized.index("Join")
    moved = history.room_occupancy_changes(tables.rooms(spark, small_dir), students, students)
    plan = _plan(moved)
    assert "Python" not in plan and "Python" not in _plan(stale)
    assert "HashAggregate" in plan and "partial_sum" in plan
    assert moved.where("moved_in > 0 OR moved_out > 0").count() == 0


def test_stored_checks_parse_no_json_later(spark, small_dir):
    from roomledger import settings
    from roomledger.operators import deliveries

    settings.enable_json_rules(spark)
    intake = tables.intake(spark, small_dir)
    checks = deliveries.DeliveryChecks(intake.files, intake.room_records, intake.student_records)
    assert "parseJson" in _plan(checks.load_outcomes())
    stored = checks.materialized()
    for df in (stored.load_outcomes(), stored.delivery_students(), stored.foreign_key_violations()):
        assert "parseJson" not in _plan(df)
