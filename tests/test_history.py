"""Tables as of a past moment, stale students and the change preview, against brute force."""

import datetime as dt
from collections import Counter

from roomledger.operators import history, upsert

STUDENT_COLS = ("id", "birthday", "name", "room", "sex")
ROOM_COLS = ("id", "name")
STUDENT_SCHEMA = "id bigint, birthday date, name string, room bigint, sex string"
CHANGE_SCHEMA = STUDENT_SCHEMA + ", delivery_id bigint, sent_at timestamp"

D = dt.date(2000, 1, 1)
T1, T2, T3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)

BASE_ROOMS = [(1, "A"), (2, "B"), (3, "C")]
BASE_STUDENTS = [(10, D, "s10", 1, "M"), (11, D, "s11", 1, "F"), (12, D, "s12", 2, "M")]
# Deliveries: 7 and 8 are produced at the same moment (ties go to the larger id);
# 9 arrives with the oldest production time, after the others were applied.
ROOM_CHANGES = [(2, "B2", 7, T2), (4, "D", 8, T2), (2, "B1", 9, T1)]
STUDENT_CHANGES = [
    (10, D, "s10", 2, "M", 7, T2),
    (10, D, "s10", 3, "M", 8, T2),
    (13, D, "s13", 4, "F", 8, T2),
    (11, D, "s11", 2, "F", 9, T1),
    (12, D, "s12", 3, "M", 6, T3),
]


def _brute_state(base, changes, moment):
    state = {row[0]: row for row in base}
    for row in sorted((c for c in changes if c[-1] <= moment), key=lambda c: (c[-1], c[-2])):
        state[row[0]] = row[:-2]
    return state


def _brute_occupancy(moment):
    rooms = _brute_state(BASE_ROOMS, ROOM_CHANGES, moment)
    students = _brute_state(BASE_STUDENTS, STUDENT_CHANGES, moment)
    counts = Counter(s[3] for s in students.values())
    return sorted((rid, rooms[rid][1], counts[rid]) for rid in rooms if counts[rid])


def test_occupancy_as_of_matches_applying_deliveries_up_to_the_moment(spark):
    rooms = spark.createDataFrame(BASE_ROOMS, "id bigint, name string")
    students = spark.createDataFrame(BASE_STUDENTS, STUDENT_SCHEMA)
    room_changes = spark.createDataFrame(ROOM_CHANGES, "id bigint, name string, delivery_id bigint, sent_at timestamp")
    student_changes = spark.createDataFrame(STUDENT_CHANGES, CHANGE_SCHEMA)
    rooms_history = upsert.version_history(rooms, room_changes, ROOM_COLS)
    students_history = upsert.version_history(students, student_changes, STUDENT_COLS)
    moments = [dt.datetime(2025, 6, 1), T1, T1 + dt.timedelta(days=3), T2, T3 - dt.timedelta(seconds=1), T3,
               dt.datetime(2027, 1, 1)]
    for moment in moments:
        got = sorted(tuple(r) for r in history.room_occupancy_as_of(rooms_history, students_history, moment).collect())
        assert got == _brute_occupancy(moment), moment


def test_stale_students_keeps_only_students_not_named_since(spark):
    since = dt.datetime(2026, 2, 1)
    students = spark.createDataFrame(
        [(1, D, "named late", 1, "M"), (2, D, "named early", 1, "F"), (3, D, "never named", 2, "M"),
         (4, D, "named exactly at since", 2, "F")],
        STUDENT_SCHEMA,
    )
    mention_rows = [(1, T1), (1, T3), (1, T3), (2, T1), (2, dt.datetime(2025, 12, 1)), (4, since), (99, T3)]
    mentions = spark.createDataFrame(mention_rows, "id int, sent_at timestamp")
    got = sorted(tuple(r) for r in history.stale_students(students, mentions, since).collect())
    last = {}
    for sid, sent in mention_rows:
        last[sid] = max(last.get(sid, sent), sent)
    expected = sorted(
        (sid, name, room, last.get(sid))
        for sid, _, name, room, _ in students.collect()
        if last.get(sid) is None or last[sid] < since
    )
    assert got == expected
    assert [r[0] for r in got] == [2, 3]


def test_change_preview_counts_added_changed_and_unchanged_rows(spark):
    current_students = [(1, D, "a", 1, "M"), (2, D, "b", 1, "F"), (3, D, "c", 2, None)]
    current_rooms = [(1, "R1"), (2, "R2")]
    incoming_students = [
        (5, 1, D, "a", 1, "M"),                       # unchanged
        (5, 2, D, "b2", 2, "F"),                      # name and room changed
        (5, 3, D, "c", 2, "F"),                       # sex filled in where it was NULL
        (5, 4, D, "d", 3, "M"),                       # added
        (6, 1, dt.date(2001, 1, 1), "a", 1, "M"),     # birthday changed
    ]
    incoming_rooms = [(5, 1, "R1"), (5, 2, "R2 "), (5, 3, "R3")]
    loaded = spark.createDataFrame([(5,), (6,), (7,)], "delivery_id bigint")
    got = {
        r["delivery_id"]: r.asDict()
        for r in history.delivery_change_preview(
            loaded,
            spark.createDataFrame(incoming_students, "delivery_id bigint, id int, birthday date, name string, room int, sex string"),
            spark.createDataFrame(incoming_rooms, "delivery_id bigint, id int, name string"),
            spark.createDataFrame(current_students, STUDENT_SCHEMA),
            spark.createDataFrame(current_rooms, "id bigint, name string"),
        ).collect()
    }

    def brute(delivery):
        cur = {s[0]: s for s in current_students}
        out = Counter()
        for d, sid, *values in incoming_students:
            if d != delivery:
                continue
            out["students"] += 1
            if sid not in cur:
                out["students_added"] += 1
                continue
            diffs = [c for c, new, old in zip(("birthday", "name", "room", "sex"), values, cur[sid][1:]) if new != old]
            out["students_changed" if diffs else "students_unchanged"] += 1
            for c in diffs:
                out[f"{c}_changed"] += 1
        rooms = dict(current_rooms)
        for d, rid, name in incoming_rooms:
            if d != delivery:
                continue
            out["rooms"] += 1
            out["rooms_added" if rid not in rooms else "rooms_renamed" if rooms[rid] != name else "rooms_unchanged"] += 1
        return out

    for delivery in (5, 6, 7):
        expected = brute(delivery)
        row = got[delivery]
        assert all(row[k] == expected.get(k, 0) for k in row if k != "delivery_id"), (delivery, row)
    assert got[5]["students_changed"] == 2 and got[5]["rooms_renamed"] == 1 and got[7]["students"] == 0


def test_occupancy_changes_count_moves_in_and_out(spark):
    rooms_rows = [(1, "A"), (2, "B"), (3, "C"), (4, "never used")]
    before_rows = [(10, 1), (11, 1), (12, 2), (13, 3)]
    # 10 moves 1 -> 2, 11 stays, 12 leaves the table, 14 is new in room 3, 15 names a room not in rooms.
    after_rows = [(10, 2), (11, 1), (13, 3), (14, 3), (15, 9)]
    got = sorted(
        tuple(r)
        for r in history.room_occupancy_changes(
            spark.createDataFrame(rooms_rows, "id bigint, name string"),
            spark.createDataFrame(before_rows, "id bigint, room bigint"),
            spark.createDataFrame(after_rows, "id bigint, room bigint"),
        ).collect()
    )
    old, new = dict(before_rows), dict(after_rows)
    expected = []
    for rid, name in rooms_rows:
        b = sum(1 for r in old.values() if r == rid)
        a = sum(1 for r in new.values() if r == rid)
        moved_in = sum(1 for i, r in new.items() if r == rid and old.get(i) != rid)
        moved_out = sum(1 for i, r in old.items() if r == rid and new.get(i) != rid)
        if b or a:
            expected.append((rid, name, b, a, moved_in, moved_out))
    assert got == sorted(expected)
    assert got[1] == (2, "B", 1, 1, 1, 1)
