"""Loading JSON files from disk and reporting over them; all files are made up for these tests."""

import datetime as dt
import json
import os

import pytest

from roomledger.operators import loading
from roomledger.plans import batch, file_jobs
from roomledger.sinks import exports
from roomledger.sinks.table_store import TableStore
from roomledger.sources import json_files

AS_OF = dt.date(2026, 7, 1)
ROOMS = [{"id": 7, "name": "Hall"}, {"id": "8", "name": "Annex"}]
STUDENTS = [
    {"birthday": "2004-01-07", "id": 1, "name": "Ann 'é'", "room": 7, "sex": "F"},
    {"birthday": "2001-05-05T08:00:00", "id": 2.0, "name": "Bo", "room": "8", "sex": "M"},
    {"birthday": "2001-05-05", "id": 3, "name": "Cy", "room": 8, "sex": "x"},
]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


@pytest.mark.parametrize(
    ("text", "records"),
    [("[]", []), (' [ {"a": 1} ,\n{"a":"]"}] \n', ['{"a":1}', '{"a":"]"}']), ("", [None]), ('[{"a":1},{"a":', [None]), ('[{"a":1}] x', [None]),
     ('[{"a":1}],[2]', [None]), ('{"a":1}', [None]), ("null", [None]), ("[{'a':1}]", [None]), ('[{"a":NaN}]', [None]),
     ('["{\\"a\\":1}", 5]', ['"{\\"a\\":1}"', "5"]), ('[{"a":1,"a":2}]', ['{"a":2}'])],
)
def test_a_document_is_one_array_or_nothing(spark, text, records):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    found = json_files.document_records(spark.createDataFrame([(text,)], "value string")).orderBy("pos").collect()
    assert [r.record for r in found] == records


def _bytes_read(spark):
    return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_numbers_of_a_written_report_are_read_once(spark, workspace):
    exports.write_json(spark.range(5000).selectExpr("id", "id * 2 as twice"), f"{workspace}/once/report")
    size = sum(os.path.getsize(f"{workspace}/once/report/{f}") for f in os.listdir(f"{workspace}/once/report"))
    before = _bytes_read(spark)
    rows = file_jobs.written_cells(spark, f"{workspace}/once", "report", ["id", "twice"]).collect()
    assert sorted(int(r.cells[0]) for r in rows) == list(range(5000)) and all(int(r.cells[1]) == 2 * int(r.cells[0]) for r in rows)
    assert _bytes_read(spark) - before < 10 * size


def test_numbers_of_documents_are_read_a_few_times_at_most(spark, workspace):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = json.dumps([{"id": i, "room": i % 9} for i in range(5000)])
    _write(f"{workspace}/numbers/file_id=1/file.json", text)
    before = _bytes_read(spark)
    found = json_files.document_values(spark, f"{workspace}/numbers", "file_id").where("key = 'id'").collect()
    assert sorted((r.pos, r.value) for r in found) == [(i, str(i)) for i in range(5000)]
    assert _bytes_read(spark) - before < 20 * len(text)


def test_document_values_keep_numbers_as_written(spark, workspace):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = {
        1: '[{"id": 3000017.0, "n": 1.50, "a": [1, 2.0, {"k": "v w\\" ]"}], "s": "x\\u00e9", "b": true, "z": null, "id": 7.00}, {}, {"ID": 1e3, "id": 12345678.0}]',
        2: "[]", 3: '[{"a": 1}, 2]', 4: '[{"a": 1}', 5: '{"a": 1}', 6: '[{"a": NaN}]',
    }
    for file_id, text in texts.items():
        _write(f"{workspace}/values/file_id={file_id}/file.json", text)
    found = json_files.document_values(spark, f"{workspace}/values", "file_id").collect()
    assert {r.file_id for r in found} == {1} and len(found) == 8
    rows = {(r.pos, r.key): (r.json_type, r.value) for r in found}
    assert rows[(0, "id")] == ("number", "7.00")
    assert rows[(0, "n")] == ("number", "1.50")
    assert rows[(0, "a")] == ("array", '[1,2.0,{"k":"v w\\" ]"}]')
    assert rows[(0, "s")] == ("string", "xé")
    assert rows[(0, "b")] == ("boolean", "true")
    assert rows[(0, "z")] == ("null", None)
    assert rows[(2, "ID")] == ("number", "1e3") and rows[(2, "id")] == ("number", "12345678.0")


def test_broken_newer_files_leave_the_older_delivery_to_load(spark, workspace):
    documents = {1: json.dumps(ROOMS), 2: json.dumps(STUDENTS, indent=2), 3: json.dumps(ROOMS), 4: json.dumps(STUDENTS)[:-30], 5: json.dumps(ROOMS)}
    for file_id, text in documents.items():
        _write(f"{workspace}/inbox/file_id={file_id}/file.json", text)
    days = {1: 1, 2: 2, 3: 3}  # the second delivery is cut short, the third lacks its students file on disk
    files = spark.createDataFrame(
        [(2 * d + k - 1, d, kind, dt.datetime(2026, 1, day), dt.datetime(2026, 2, 1)) for d, day in days.items() for k, kind in enumerate(("rooms", "students"))],
        "file_id long, delivery_id long, kind string, sent_at timestamp, received_at timestamp",
    )
    store = TableStore(spark, f"{workspace}/tables")
    rooms, students = spark.createDataFrame([(1, "Old")], "id long, name string"), spark.createDataFrame([], "id long, birthday date, name string, room long, sex string")
    found = file_jobs.load_newest_files(spark, files, f"{workspace}/inbox", store, rooms, students)
    wanted = [(1, dt.date(2004, 1, 7), "Ann 'é'", 7, "Hall", "F"), (2, dt.date(2001, 5, 5), "Bo", 8, "Annex", "M")]
    assert sorted(map(tuple, found.collect())) == wanted
    assert sorted(map(tuple, file_jobs.students_with_rooms(TableStore(spark, store.root)).collect())) == wanted
    assert [(r.delivery_id, r.pos, r.reasons) for r in loading.stored_rejects(store).collect()] == [(1, 2, ["sex"])]
    # Without a sound delivery the present tables stay.
    again = file_jobs.load_newest_files(spark, files.where("delivery_id > 1"), f"{workspace}/inbox", store, rooms, students)
    assert sorted(map(tuple, again.collect())) == wanted
    fresh = TableStore(spark, f"{workspace}/fresh")
    assert file_jobs.load_newest_files(spark, files.where("delivery_id > 1"), f"{workspace}/inbox", fresh, rooms, students).count() == 0
    assert [r.name for r in fresh.read("rooms").collect()] == ["Old"]


def _housing(folder, students):
    _write(f"{folder}/rooms/a.json", json.dumps(ROOMS[:1]))
    _write(f"{folder}/rooms/b.json", json.dumps(ROOMS[1:]))
    for i, student in enumerate(students):
        _write(f"{folder}/students/{i}.json", json.dumps([student]))
    _write(f"{folder}/students/none.json", "[]")
    queries = {
        ".sql": "SELECT 1 AS one", "ages.sql": "SELECT name, datediff(:as_of, birthday) AS days, birthday, CAST(NULL AS INT) AS gap FROM students",
        "nobody.sql": "SELECT id FROM students WHERE id < 0", "old/x.sql": "broken", "x.SQL": "broken", "x.sql.bak": "broken",
    }
    for name, text in queries.items():
        _write(f"{folder}/queries/{name}", text)
    return f"{folder}/rooms", f"{folder}/students", f"{folder}/queries"


def test_reports_from_files(spark, workspace):
    paths = _housing(f"{workspace}/good", STUDENTS)
    assert {r.name for r in batch.report_query_files(batch.query_folder(spark, paths[2])).collect()} == {"", "ages", "nobody"}
    os.remove(f"{paths[2]}/.sql")
    store = TableStore(spark, f"{workspace}/good/tables")
    found = file_jobs.reports_from_files(spark, *paths, store, f"{workspace}/good/reports", AS_OF)
    assert sorted((r.name, r.cells) for r in found.collect()) == [("ages", ["Ann 'é'", "8211", "2004-01-07", None]), ("ages", ["Bo", "9188", "2001-05-05", None])]
    assert store.read("students").count() == 2
    parts = [f for f in os.listdir(f"{workspace}/good/reports/nobody") if f.startswith("part")]
    assert parts and all(json.load(open(f"{workspace}/good/reports/nobody/{f}")) == [] for f in parts)


def test_an_aborted_load_writes_no_report(spark, workspace):
    orphan = [*STUDENTS, {"birthday": "2001-05-05", "id": 9, "name": "D", "room": 99, "sex": "M"}]
    paths = _housing(f"{workspace}/bad", orphan)
    store = TableStore(spark, f"{workspace}/bad/tables")
    assert file_jobs.reports_from_files(spark, *paths, store, f"{workspace}/bad/reports", AS_OF).count() == 0
    assert not os.path.exists(f"{workspace}/bad/reports") and store.read("students") is None


def test_a_batch_stops_at_a_failing_query_and_keeps_existing_outputs(spark, workspace):
    rooms = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    texts = [("queries/a.sql", "SELECT id FROM rooms"), ("queries/b.sql", "SELECT 1 / (id - id) AS n FROM rooms"), ("queries/c.sql", "SELECT id FROM rooms")]
    queries = spark.createDataFrame(texts, "path string, sql_text string")
    options = batch.ExportOptions(output=f"{workspace}/batch", rewrite=False)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        batch.report_batch_export(spark, queries, rooms, rooms, AS_OF, options)
    assert os.path.exists(f"{workspace}/batch/a/_SUCCESS") and not os.path.exists(f"{workspace}/batch/c")
    fewer = rooms.where("id = 1")
    again = batch.report_batch_export(spark, queries.where("path <> 'queries/b.sql'"), fewer, fewer, AS_OF, options)
    assert [(r.name, r.rows, r.columns) for r in again.collect()] == [("a", 1, ["id"]), ("c", 1, ["id"])]
    assert file_jobs.written_cells(spark, options.output, "a", ["id"]).count() == 2
    assert file_jobs.written_cells(spark, options.output, "c", ["id"]).count() == 1


def test_one_query_with_its_date(spark):
    batch.register_tables(spark.createDataFrame([(1, "a")], "id long, name string"), spark.createDataFrame([(5, 1)], "id long, room long"))
    assert batch.run_sql(spark, "SELECT name, :as_of AS day FROM rooms", AS_OF).collect() == [("a", AS_OF)]
    with pytest.raises(ValueError, match="no columns"):
        batch.run_sql(spark, "CREATE OR REPLACE TEMPORARY VIEW unused AS SELECT 1 AS a", AS_OF)


def test_changes_of_reports_count_repeated_rows(spark):
    rooms = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    before, after = (spark.createDataFrame(rows, "id long, room long") for rows in ([(1, 1), (2, 1), (3, 2), (4, None)], [(1, 1), (2, 2), (3, 2), (5, None)]))
    texts = [("queries/rooms.sql", "SELECT room FROM students"), ("queries/sizes.sql", "SELECT room, COUNT(*) AS n FROM students GROUP BY room"), ("queries/same.sql", "SELECT name FROM rooms")]
    found = batch.report_changes(spark, spark.createDataFrame(texts, "path string, sql_text string"), (rooms, before), (rooms, after), AS_OF)
    assert sorted(((r.name, r.cells), r.before, r.after) for r in found.collect()) == [
        (("rooms", ["1"]), 2, 1), (("rooms", ["2"]), 1, 2),
        (("sizes", ["1", "1"]), 0, 1), (("sizes", ["1", "2"]), 1, 0), (("sizes", ["2", "1"]), 1, 0), (("sizes", ["2", "2"]), 0, 1),
    ]
