"""Table store, merge-on-read upserts, exports and the JSON document reader."""

import datetime as dt
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from roomledger.operators import upsert
from roomledger.sinks import exports
from roomledger.sinks.table_store import TableStore

COLS = ("id", "name", "room")


def _changes(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, room bigint, delivery_id bigint, sent_at timestamp")


def _apply(log, rows):
    return log.apply(rows.select("delivery_id"), {"people": rows})


def test_merge_equals_applying_in_production_order(spark, workspace):
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id bigint, name string, room bigint")
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    late_old = [(1, "old", 11, 5, t1), (3, "new", 30, 5, t1)]
    newer = [(1, "newer", 12, 6, t2)]
    log = upsert.ChangeLog(TableStore(spark, f"{workspace}/changes"))
    assert _apply(log, _changes(spark, newer)) == 1
    assert _apply(log, _changes(spark, newer + late_old)) == 1
    assert _apply(log, _changes(spark, newer + late_old)) == 0
    merged = {r["id"]: (r["name"], r["room"]) for r in upsert.merged(base, log.changes("people"), COLS).collect()}
    assert merged == {1: ("newer", 12), 2: ("b", 20), 3: ("new", 30)}
    assert log.changes("people").count() == 3
    history = sorted(tuple(r) for r in upsert.version_history(base, log.changes("people"), COLS).select(
        "id", "version", "delivery_id", "valid_from", "valid_to").collect())
    assert history[0] == (1, 0, None, None, t1)
    assert history[1] == (1, 1, 5, t1, t2)
    assert history[2] == (1, 2, 6, t2, None)
    moves = [tuple(r) for r in upsert.student_moves(base, upsert.merged(base, log.changes("people"), COLS)).collect()]
    assert moves == [(1, 10, 12)]


def test_a_stopped_apply_is_done_again_as_a_whole(spark, workspace, monkeypatch):
    rows = _changes(spark, [(i, "x", i, i % 3, dt.datetime(2026, 1, 1)) for i in range(9)])
    store = TableStore(spark, f"{workspace}/stopped")

    def stop(self, commit):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            _apply(upsert.ChangeLog(store), rows)
    assert len(os.listdir(f"{workspace}/stopped/data")) == 1
    later = upsert.ChangeLog(TableStore(spark, f"{workspace}/stopped"))
    assert later.changes("people") is None and later.applied() is None
    assert _apply(later, rows) == 3
    assert sorted(r.id for r in later.changes("people").collect()) == list(range(9))
    assert _apply(upsert.ChangeLog(store), rows) == 0


def test_a_withdrawn_delivery_gives_way_to_the_others(spark, workspace):
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30), (7, "g", None)], "id long, name string, room long")
    t = [dt.datetime(2026, 1, day) for day in range(1, 5)]
    rows = [
        (1, "new", 11, 5, t[2]), (1, "old", 12, 4, t[1]),  # gives way to the delivery before it
        (2, "x", 21, 5, t[2]), (2, "later", 22, 6, t[3]),  # was replaced already
        (3, "c", 30, 5, t[2]), (4, "only", 40, 5, t[2]), (7, "g", None, 5, t[2]), (8, "other", 1, 6, t[3]),
    ]
    log = upsert.ChangeLog(TableStore(spark, f"{workspace}/withdrawn"))
    _apply(log, _changes(spark, rows))
    for _ in range(2):  # also once it is withdrawn
        effects = upsert.withdrawal_effects(base, log.changes("people", and_also=5), 5, COLS)
        assert sorted(map(tuple, effects.collect())) == [(1, False, "old", 12), (4, True, None, None)]
        log.withdraw(5)
    assert _apply(log, _changes(spark, rows)) == 0
    merged = {r.id: r.name for r in upsert.merged(base, log.changes("people"), COLS).collect()}
    assert merged == {1: "old", 2: "later", 3: "c", 7: "g", 8: "other"}
    assert upsert.withdrawal_effects(base, log.changes("people"), 99, COLS).count() == 0
    assert upsert.withdrawal_effects(base, None, 5, COLS).count() == 0


def test_withdrawing_works_when_no_table_is_small_enough_to_broadcast(spark, workspace):
    spark.range(100).selectExpr("id", "'name' as name", "id % 5 as room").write.parquet(f"{workspace}/base")
    rows = spark.range(50, 150).selectExpr("id", "'new' as name", "id % 5 as room", "id % 4 as delivery_id", "timestamp_seconds(id % 4) as sent_at")
    rows.write.parquet(f"{workspace}/rows")
    base, rows = spark.read.parquet(f"{workspace}/base"), spark.read.parquet(f"{workspace}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        effects = {r.id: (r.gone, r.name) for r in upsert.withdrawal_effects(base, rows, 3, COLS).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert effects == {i: (False, "name") if i < 100 else (True, None) for i in range(51, 150, 4)}


def test_deliveries_applied_by_another_writer_are_not_repeated(spark, workspace, monkeypatch):
    rows = _changes(spark, [(i, "x", i, i, dt.datetime(2026, 1, 1)) for i in range(4)])
    mine, other = (upsert.ChangeLog(TableStore(spark, f"{workspace}/two")) for _ in range(2))
    write, calls = TableStore.write, []

    def late(self, tables, after=None):
        calls.append(after)
        if len(calls) == 1:
            write(other.store, {"people": rows.where("id < 2"), "deliveries": rows.where("id < 2").select("delivery_id")}, after)
        return write(self, tables, after)

    monkeypatch.setattr(TableStore, "write", late)
    assert _apply(mine, rows) == 2
    assert calls == [0, 1]
    assert sorted(r.id for r in other.changes("people").collect()) == [0, 1, 2, 3]


def test_table_store_switches_both_tables_together(spark, workspace):
    store = TableStore(spark, f"{workspace}/store")
    assert store.read("rooms") is None and store.last_number() == 0
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2, "y")], "id int, name string")
    first = store.write({"rooms": a, "students": a})
    store.write({"rooms": b, "students": b})
    store.write({"notes": a})
    later = TableStore(spark, f"{workspace}/store")
    assert [r["id"] for r in later.read("rooms").collect()] == [2]
    assert [r["id"] for r in later.read("students").collect()] == [2]
    assert [r["id"] for r in later.read("students", first).collect()] == [1]
    open(f"{workspace}/store/_commits/0000000004.json", "w").close()  # a writer stopped before it could fill its commit
    assert later.write({"rooms": a}) and [c.number for c in later.commits()] == [1, 2, 3, 5]


def _report(spark):
    return spark.createDataFrame(
        [(1, "Hall & <Annex> 'é' ", 3, decimal.Decimal("12.10")), (2, "", 1, None)],
        "id bigint, name string, count bigint, Avg_age decimal(9,2)",
    )


def _documents(path):
    """The rows of all documents of a JSON output; every file has to be one array."""
    found = [json.load(open(f"{path}/{f}", encoding="utf-8")) for f in os.listdir(path) if f.startswith("part")]
    assert found and all(isinstance(document, list) for document in found)
    return [row for document in found for row in document]


@pytest.mark.parametrize("empty", ["id > 9", "false"])
def test_an_empty_report_is_an_empty_document(spark, workspace, empty):
    report = _report(spark).repartition(3)
    assert exports.write_json(report.where(empty), f"{workspace}/none") == 0
    assert _documents(f"{workspace}/none") == []
    assert exports.write_json(report, f"{workspace}/some") == 2
    assert len(_documents(f"{workspace}/some")) == 2
    assert exports.write_json(report, f"{workspace}/some", rewrite=False) is None


def test_every_column_becomes_an_xml_element(spark, workspace):
    names = ["_id", "größe", "_VALUE", "a.b-c", "名"]
    report = spark.range(2).select(*[F.lit(n).alias(n) for n in names])
    assert exports.write_xml(report, f"{workspace}/names", "names") == 2
    found = exports.read_xml_elements(spark, f"{workspace}/names", names)
    assert {(r.tag, r.text) for r in found.collect()} == {(n, n) for n in names}
    for bad in ("a b", "1a", "count(1)", "xmlName", "-a", "a:b", "a\n"):
        with pytest.raises(ValueError):
            exports.check_column_names(spark.range(1).select(F.lit(1).alias(bad)), xml=True)


def test_json_export_round_trip(spark, workspace):
    path = f"{workspace}/json"
    exports.write_json(_report(spark), path)
    lines = _documents(path)
    assert {"id": 2, "name": "", "count": 1, "Avg_age": None} in lines
    assert {"id": 1, "name": "Hall & <Annex> 'é' ", "count": 3, "Avg_age": "12.10"} in lines
    exports.write_json(_report(spark).where("id = 1"), path, rewrite=False)
    back = exports.read_json(spark, path, "id bigint, name string, count bigint, Avg_age string")
    assert back.count() == 2


def test_xml_export_round_trip_and_names(spark, workspace):
    path = f"{workspace}/xml"
    df = _report(spark)
    exports.write_xml(df.orderBy("id"), path, "5_youngest_rooms", row_tag="element", single_document=True)
    text = "".join(open(f"{path}/{f}", encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.startswith("part"))
    assert text.startswith("<?xml version='1.0' encoding='UTF-8'?>")
    assert "<_5_youngest_rooms>" in text and "&amp;" in text and "<Avg_age>None</Avg_age>" in text
    back = {(r["row_number"], r["tag"]): r["text"] for r in exports.read_xml_elements(spark, path, df.columns, "element").collect()}
    assert back[(1, "name")] == "Hall & <Annex> 'é' "
    assert back[(1, "Avg_age")] == "12.10"
    assert back[(2, "name")] == ""
    assert back[(2, "Avg_age")] == "None"
    with pytest.raises(ValueError):
        exports.write_xml(df.select(F.count("*")), f"{workspace}/bad", "bad")
    empty = f"{workspace}/empty"
    exports.write_xml(df.where("id < 0"), empty, "none")
    assert "<_none/>" in "".join(open(f"{empty}/{f}").read() for f in os.listdir(empty) if f.startswith("part"))
