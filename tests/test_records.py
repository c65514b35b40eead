"""Per-record rules, file readability and delivery checks on small made-up deliveries."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roomledger import settings
from roomledger.functions import json_values
from roomledger.operators import deliveries, records, salvage
from roomledger.plans import batch

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _intake(spark, files, room_recs, student_recs):
    settings.enable_json_rules(spark)
    f = spark.createDataFrame(
        files, "file_id bigint, delivery_id bigint, kind string, file_name string, sent_at timestamp, received_at timestamp"
    )
    r = spark.createDataFrame(room_recs, "file_id bigint, pos int, record string")
    s = spark.createDataFrame(student_recs, "file_id bigint, pos int, record string")
    return f, r, s


def _file(fid, did, kind, hours_late=1, sent=T0):
    return (fid, did, kind, f"inbox/{kind}.json", sent, sent + dt.timedelta(hours=hours_late))


# Made-up student records for the tests: one per rule, plus lenient spellings.
STUDENTS = [
    '{"birthday": "2004-01-07", "id": 1, "name": "Ann", "room": 7, "sex": "F"}',
    '{"birthday": "2004-01-07T08:30:00", "id": "2", "name": "", "room": 7.0, "sex": "M"}',
    '{"id": " 3 ", "birthday": "2001-02-30", "name": "Bo", "room": "7.00", "sex": "M", "note": "x"}',
    '{"birthday": "2004-01-07", "id": 7.5, "name": "C", "room": 7, "sex": "m"}',
    '{"birthday": 2003, "id": true, "name": null, "room": null, "sex": null}',
    '{"birthday": "2004-01-07", "id": "1_000", "name": ["x"], "room": 7}',
    '{"birthday": "2004-01-07", "id": 5, "id": 6, "name": "Dup", "room": 8, "sex": "F"}',
    '{"birthday": "2004-01-07", "id": 1e1, "name": "E", "room": 4294967296, "sex": "F"}',
]
ROOMS = ['{"id": 7, "name": "Great Hall"}', '{"id": "8", "name": "Annex      padded past the limit   "}', '{"id": 9, "name": null}']


def test_record_rules(spark):
    files, rooms, students = _intake(
        spark, [_file(1, 1, "rooms"), _file(2, 1, "students")],
        [(1, i, r) for i, r in enumerate(ROOMS)], [(2, i, r) for i, r in enumerate(STUDENTS)],
    )
    valid = {r["pos"]: r for r in records.valid_student_records(files, rooms, students).collect()}
    rejected = {r["pos"]: list(r["reasons"]) for r in records.rejected_student_records(files, rooms, students).collect()}
    assert sorted(valid) == [0, 1, 2, 6, 7]
    assert (valid[1]["id"], valid[1]["room"], valid[1]["name"]) == (2, 7, "")
    assert (valid[2]["id"], valid[2]["room"], valid[2]["birthday"]) == (3, 7, "2001-02-30")
    assert valid[6]["id"] == 6
    assert valid[7]["id"] == 10
    assert rejected[3] == ["sex", "type:id"]
    assert rejected[4] == ["type:birthday", "type:id", "type:name", "type:room", "type:sex"]
    assert rejected[5] == ["missing:sex", "type:id", "type:name"]
    assert set(valid) | set(rejected) == set(range(len(STUDENTS)))

    typed = {r["pos"]: r for r in records.typed_students(records.valid_student_records(files, rooms, students)).collect()}
    assert typed[1]["birthday"] == dt.date(2004, 1, 7)
    assert typed[2]["birthday"] is None
    assert typed[7]["room"] is None

    fit = {(r["kind"], r["pos"]): (r["fits"], r["stored"]) for r in records.name_length_fit(
        records.valid_room_records(files, rooms, students), records.valid_student_records(files, rooms, students)).collect()}
    assert fit[("rooms", 0)] == (True, "Great Hall")
    assert fit[("rooms", 1)] == (False, None)
    assert fit[("students", 1)] == (True, "")
    rejected_rooms = {r["pos"]: list(r["reasons"]) for r in records.rejected_room_records(files, rooms, students).collect()}
    assert rejected_rooms == {2: ["type:name"]}


def test_file_integrity(spark):
    files, rooms, students = _intake(
        spark,
        [_file(1, 1, "rooms"), _file(2, 1, "students"), _file(3, 2, "students"), _file(4, 3, "students")],
        [(1, 0, '{"id": 1, "name": "x"}')],
        [(2, 0, '{"a": 1}'), (2, 1, '{"a": 1'), (3, 0, '  {"a": 1}\n'), (3, 1, "[1]")],
    )
    got = {r["file_id"]: (r["elements"], r["readable"]) for r in records.file_integrity(files, rooms, students).collect()}
    assert got == {1: (1, True), 2: (2, False), 3: (2, False), 4: (0, True)}


def test_text_after_a_record_makes_it_unreadable(spark):
    rows = [(0, '{"a": 1}'), (1, '{"a":1}]'), (2, '{"a":1}] junk'), (3, '{"a":1}, 2'), (4, ""), (5, '{"a": 1')]
    settings.enable_json_rules(spark)
    read = json_values.single_element(json_values.wrapped_parse(F.col("record")))
    found = spark.createDataFrame(rows, "n int, record string").where(read.isNotNull()).collect()
    assert [r.n for r in found] == [0]


def test_patterns_end_where_the_text_ends(spark):
    paths = spark.createDataFrame([("queries/a.sql",), ("queries/b.sql\n",), ("queries/.sql",), ("queries/x/c.sql",)], "path string")
    assert {(r.path, r.name) for r in batch.report_query_files(paths).collect()} == {("queries/a.sql", "a"), ("queries/.sql", "")}


def test_salvage_keeps_every_sound_record(spark):
    def student(i, room=7, **other):
        return json.dumps({"birthday": "2004-01-07", "id": i, "name": "Ann", "room": room, "sex": "F"} | other)

    # Made-up records, each with what it should be set aside for, if anything.
    rooms = [
        ('{"id": 7, "name": "Hall"}', None), ('{"id": "7.0", "name": "Hall"}', ["repeated_row"]), ('{"id": 8, "name": "A"}', ["duplicate_id"]),
        ('{"id": 8, "name": "B"}', ["duplicate_id"]), ('{"id": 9, "name": "' + "x" * 21 + '"}', ["name_length"]), ("[1]", ["unreadable"]),
        ('{"id": 10, "name": null}', ["type:name"]), ('{"id": 11, "name": "Annex"}', None),
    ]
    students = [
        (student(1), None), (student(2, room=8), ["orphan_room"]), (student(3, room=11), None), (student(4, birthday="2001-02-30"), ["bad_date"]),
        (student(5), ["duplicate_id"]), (student(5, sex="M"), ["duplicate_id"]), (student("6"), None), (student(6, birthday="2004-01-07T10:00"), ["repeated_row"]),
        (student(5_000_000_000), ["int_range"]), (student(8, sex="q"), ["sex"]), (student(9, room=9), ["orphan_room"]),
        (student(10), None), (student(10, birthday="soon"), ["bad_date"]), ('{"id": 11, "na', ["unreadable"]),
    ]
    files = [_file(1, 1, "rooms"), _file(2, 1, "students"), _file(3, 1, "students", hours_late=9)]
    args = _intake(
        spark, files, [(1, i, r) for i, (r, _) in enumerate(rooms)], [(2, i, r) for i, (r, _) in enumerate(students)] + [(3, 0, student(99))]
    )
    saved = salvage.salvage(deliveries.DeliveryChecks(*args).materialized())
    assert sorted(r.id for r in saved.rooms.collect()) == [7, 11]
    assert sorted((r.id, r.room, r.birthday) for r in saved.students.collect()) == [(i, 11 if i == 3 else 7, dt.date(2004, 1, 7)) for i in (1, 3, 6, 10)]
    wanted = {(k, i): why for k, rows in (("rooms", rooms), ("students", students)) for i, (_, why) in enumerate(rows) if why}
    assert {(r.kind, r.pos): r.reasons for r in saved.quarantine.collect()} == wanted


def test_salvage_takes_a_sound_delivery_as_a_load_does(spark, small_dir):
    from roomledger.plans import jobs

    checks = jobs._checks(spark, small_dir).materialized()
    loaded = checks.loaded_deliveries()
    columns = ["delivery_id", "id", "birthday", "name", "room", "sex"]
    wanted = checks.delivery_students().select(columns)
    found = salvage.salvage(checks).students.join(loaded.select("delivery_id"), "delivery_id", "left_semi").select(columns)
    assert wanted.count() > 0
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
