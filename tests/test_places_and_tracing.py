"""Capacity, peaks, origins and missing students against plain computations over made-up rows."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from roomledger import settings
from roomledger.operators import history, ordering, places, tracing
from roomledger.plans import batch, jobs

AS_OF = dt.date(2026, 7, 1)
DAYS = [None] + [dt.datetime(2026, 1, d) for d in range(1, 9)]


def test_running_totals_over_ranges(spark):
    draw = random.Random(2)
    rows = [(i, draw.randrange(3), draw.randrange(5)) for i in range(3000)]
    frame = spark.createDataFrame(rows, "id long, room long, n int").repartition(5)
    found = ordering.running_total(frame, [F.col("room"), F.col("id")], F.col("n"), "before").collect()
    total = {}
    so_far = 0
    for i, room, n in sorted(rows, key=lambda r: (r[1], r[0])):
        total[i] = so_far
        so_far += n
    assert {r.id: r.before for r in found} == total
    assert ordering.running_total(frame.where("id < 0"), [F.col("id")], F.lit(1), "before").count() == 0


@pytest.mark.parametrize("free", [0, 3, 40])
def test_relocation_plan_matches_moving_one_by_one(spark, free):
    draw = random.Random(free)
    rooms = [(i, f"r{i}") for i in range(40)]
    students = [(i, 7 if draw.random() < 0.4 else draw.randrange(45)) for i in draw.sample(range(9000), 600)]
    held = {r: [i for i, room in students if room == r] for r, _ in rooms}
    known = {r: max(0, len(held[r]) + draw.choice([-9, -1, 0, free])) for r, _ in rooms if r % 9}
    listed = [*known.items(), (0, None), (9, -1), (44, 5)]
    args = (
        spark.createDataFrame(rooms, "id long, name string"), spark.createDataFrame(students, "id long, room long"),
        spark.createDataFrame(listed, "room long, places int"),
    )
    over = {r.id: (r.students, r.places, r.excess) for r in places.over_capacity_rooms(*args).collect()}
    assert over == {r: (len(held[r]), n, len(held[r]) - n) for r, n in known.items() if len(held[r]) > n}
    movers = sorted((i, r) for r, n in known.items() for i in sorted(held[r])[n:])
    offers = [r for r, n in sorted(known.items()) for _ in range(n - len(held[r]))]
    wanted = [(i, r, offers[k] if k < len(offers) else None) for k, (i, r) in enumerate(movers)]
    assert sorted(map(tuple, places.relocation_plan(*args).collect())) == wanted


def _versions(seed, students=60):
    """Made-up version histories: id, version, delivery_id, birthday, name, room, sex, valid_from, valid_to."""
    draw, rows = random.Random(seed), []
    for i in range(students):
        moments = sorted(draw.choices(range(9), k=draw.randrange(1, 6)))
        for v, m in enumerate(moments):
            until = DAYS[moments[v + 1]] if v + 1 < len(moments) else None
            if m == 0 and v + 1 < len(moments) and moments[v + 1] == 0:
                continue  # one version at most is older than every delivery
            rows.append((i, v, m or None, draw.choice("ab"), draw.choice(["x", "X", "x "]), draw.randrange(4), draw.choice("MF"), DAYS[m], until))
    return rows


HISTORY = "id long, version int, delivery_id long, birthday string, name string, room long, sex string, valid_from timestamp, valid_to timestamp"


@pytest.mark.parametrize("seed", [1, 2])
def test_peak_occupancy_matches_counting_at_every_moment(spark, seed):
    rows = _versions(seed)
    counts = {}
    for m in DAYS:
        for _, _, _, _, _, room, _, start, end in rows:
            begun = start is None or m is not None and start <= m
            ended = end is not None and m is not None and end <= m
            if begun and not ended:
                counts.setdefault(room, {}).setdefault(m, 0)
                counts[room][m] += 1
    wanted = {}
    for room, by_moment in counts.items():
        peak = max(by_moment.values())
        wanted[room] = (peak, next(m for m in DAYS if by_moment.get(m) == peak))
    found = history.room_peak_occupancy(spark.createDataFrame(rows, HISTORY)).collect()
    assert {r.room: (r.peak, r.reached_at) for r in found} == wanted


def test_value_origins_match_walking_back(spark):
    rows = _versions(3)
    t = dt.datetime(2026, 1, 1)
    files = [(10 * d + copy, d, "students", t, t + dt.timedelta(days=copy)) for d in range(1, 9) for copy in (2, 1)] + [(5, 1, "rooms", t, t)]
    found = tracing.value_origins(
        spark.createDataFrame(rows, HISTORY), spark.createDataFrame(files, "file_id long, delivery_id long, kind string, sent_at timestamp, received_at timestamp")
    ).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    wanted = {}
    for i, versions in by_id.items():
        versions.sort(key=lambda r: r[1])
        origins = []
        for k in (3, 4, 5, 6):
            at = len(versions) - 1
            while at and versions[at - 1][k] == versions[-1][k]:
                at -= 1
            origins.append(versions[at][2] and 10 * versions[at][2] + 1)
        wanted[i] = tuple(origins)
    assert {r.id: tuple(r)[1:] for r in found} == wanted


def test_missing_students_have_their_cause(spark):
    settings.enable_json_rules(spark)
    t = dt.datetime(2026, 1, 1)
    day = dt.timedelta(days=1)
    files = [(1, 1, "students", t, t), (2, 1, "students", t, t + day), (3, 2, "students", t + day, t), (4, 2, "rooms", t + day, t), (5, 3, "students", t, t)]
    good = {"birthday": "2001-01-01", "name": "A", "room": 1, "sex": "M"}
    records = [
        (1, 0, json.dumps({**good, "id": 1})), (1, 1, json.dumps({**good, "id": " 2.0 ", "sex": "q"})), (1, 2, json.dumps({**good, "id": 2})),
        (2, 0, json.dumps({**good, "id": 3})), (2, 1, json.dumps({**good, "id": "x"})), (2, 2, json.dumps({**good, "id": 8})),
        (3, 0, json.dumps({**good, "id": 4.0})), (3, 1, '{"id": 5, "name'), (3, 2, "6"), (3, 3, '{"id": "1"}'), (3, 4, '{"id": 7}'),
        (5, 0, '{"id": 8}'), (5, 1, '{"id": 3, "sex": null}'),
    ]
    found = tracing.missing_students(
        spark.createDataFrame(files, "file_id long, delivery_id long, kind string, sent_at timestamp, received_at timestamp"),
        spark.createDataFrame(records, "file_id long, pos int, record string"),
        spark.createDataFrame([(1,)], "id long"), spark.createDataFrame([(1,), (3,)], "delivery_id long"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (2, 2, 1, 2, "copy"), (3, 2, 2, 0, "copy"), (4, 1, 3, 0, "delivery"), (7, 1, 3, 4, "delivery"), (8, 2, 2, 2, "copy"),
    ]


def test_missing_students_reuse_the_checks_of_the_merge(spark, small_dir):
    found = jobs.missing_students(spark, small_dir)
    plan = found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "record-checks" in " ".join(found.inputFiles()) and "parsejson" not in plan and "parse_json" not in plan


def test_checking_a_folder_of_queries(spark):
    texts = {
        "a_ok": ("SELECT id, name FROM rooms WHERE :as_of > DATE '2020-01-01'", "ok"), "b_empty": ("SELECT id FROM rooms WHERE id < 0", "ok"),
        "c_view": ("CREATE OR REPLACE TEMPORARY VIEW v AS SELECT id FROM rooms", "no_columns"), "d_view": ("SELECT id FROM v", "fails"),
        "e_cast": ("SELECT CAST(name AS INT) AS n FROM rooms", "fails"), "f_late": ("SELECT id, 1 / (id - 9) AS n FROM rooms", "fails"),
        "g_twice": ("SELECT a.id, b.id FROM rooms a JOIN rooms b ON a.id = b.id", "bad_columns"), "h_count": ("SELECT COUNT(*) FROM rooms", "bad_columns"),
        "i_none": ("-- later\n", "fails"), "j_two": ("SELECT 1 AS a; SELECT 2 AS b", "fails"), "k_drop": ("DROP VIEW rooms", "fails"),
        "l_write": ("INSERT OVERWRITE DIRECTORY '/tmp/never' USING parquet SELECT id FROM rooms", "fails"), "m_unbound": ("SELECT :x AS x", "fails"),
        "n_ok": ("SELECT id AS `größe`, id AS ID, name FROM rooms", "ok"), "o_set": ("SET spark.sql.ansi.enabled=false", "ok"),
        "p_ansi": ("SELECT CAST('x' AS INT) AS n", "fails"), "q_global": ("CREATE GLOBAL TEMPORARY VIEW shared AS SELECT 1 AS a", "fails"),
    }
    queries = [(f"queries/{n}.sql", text) for n, (text, _) in texts.items()] + [("queries/a.txt", "x"), ("queries/old/a.sql", "x")]
    rooms = spark.createDataFrame([(i, f"r{i}") for i in range(12)], "id long, name string")
    found = batch.check_queries(spark, spark.createDataFrame(queries, "path string, sql_text string"), rooms, rooms, AS_OF).collect()
    assert {r.name: r.status for r in found} == {n: status for n, (_, status) in texts.items()}
    assert [r.name for r in found if r.reached] == ["a_ok", "b_empty", "c_view"]
    assert all((r.message is None) == (r.status == "ok") for r in found)
