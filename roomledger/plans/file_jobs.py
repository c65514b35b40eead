"""Jobs that start from JSON files on disk: load them, and report over what they hold."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import settings
from roomledger.operators import loading
from roomledger.operators.deliveries import DeliveryChecks
from roomledger.plans import batch
from roomledger.sinks import exports
from roomledger.sinks.table_store import TableStore
from roomledger.sources import json_files

#: The delivery that all files of a folder make up when they are loaded together.
TOGETHER = 1


def load_newest_files(
    spark: SparkSession, files: DataFrame, folder: str, store: TableStore, rooms: DataFrame, students: DataFrame
) -> DataFrame:
    """Load the newest sound delivery of ``files`` into ``store``; the students there, with the names of their rooms.

    ``files`` has ``file_id``, ``delivery_id``, ``kind``, ``sent_at`` and
    ``received_at``.  The document of a file lies in ``folder/file_id=<id>/``; a
    file without one counts as unreadable.  ``rooms`` and ``students`` are the
    present tables, which stay if no delivery is sound.
    """
    settings.enable_json_rules(spark)

    def records(own: DataFrame) -> tuple[DataFrame, DataFrame]:
        kinds = {r.file_id: r.kind for r in own.select("file_id", "kind").collect()}  # the few files of one delivery
        documents = json_files.read_documents(spark, folder).where(F.col("file_id").isin(list(kinds))).select("file_id", "value")
        whole = own.select("file_id", "kind").join(documents, "file_id", "left")
        return tuple(json_files.document_records(whole.where(F.col("kind") == kind), "file_id") for kind in ("rooms", "students"))

    loaded = loading.load_newest(files, records, store, rooms, students)
    if loaded is None:
        now = {"rooms": loading.as_rooms_table(rooms), "students": loading.as_students_table(students)}
        if store.read("students") is None:
            store.write(now)
    return students_with_rooms(store)


def students_with_rooms(store: TableStore) -> DataFrame:
    """The stored students, each with the name of the room as the stored rooms have it."""
    rooms = store.read("rooms").select(F.col("id").alias("room"), F.col("name").alias("room_name"))
    return store.read("students").join(rooms, "room", "left").select("id", "birthday", "name", "room", "room_name", "sex")


def load_together(spark: SparkSession, rooms_path: str, students_path: str, store: TableStore) -> loading.LoadResult:
    """Load all JSON documents under two folders as one delivery into ``store``, or abort and keep its tables.

    How records are spread over documents doesn't matter.  One broken document
    aborts the load.  ``file_id`` in the rejects is a hash of the document's path.
    """
    settings.enable_json_rules(spark)
    documents, none = {}, F.lit(None).cast("timestamp")
    for kind, path in (("rooms", rooms_path), ("students", students_path)):
        documents[kind] = json_files.read_documents(spark, path).withColumn("file_id", F.xxhash64("source"))
    files = [
        d.select("file_id", F.lit(TOGETHER).cast("long").alias("delivery_id"), F.lit(kind).alias("kind"), none.alias("sent_at"), none.alias("received_at"))
        for kind, d in documents.items()
    ]
    files = settings.stored(files[0].unionByName(files[1]), "documents")
    records = [json_files.document_records(d, "file_id") for d in documents.values()]
    checks = DeliveryChecks(files, *records, every_file=True).materialized()
    empty = [spark.createDataFrame([], s) for s in ("id int, name string", "id int, birthday date, name string, room int, sex string")]
    result = loading.load_delivery(checks, store, TOGETHER, *empty)
    settings.discard(files, *checks.stored.values())
    return result


def reports_from_files(
    spark: SparkSession, rooms_path: str, students_path: str, query_folder: str, store: TableStore, output: str, as_of: _dt.date
) -> DataFrame:
    """Load JSON documents, run a folder of ``.sql`` files over them and write each report under ``output``.

    ``(name, cells)``: each row of each written report, its values in column
    order as text.  No rows, and no report, if the load aborts.
    """
    loaded = load_together(spark, rooms_path, students_path, store)
    rows = spark.createDataFrame([], "name string, cells array<string>")
    if loaded.status != "loaded":
        return rows
    options = batch.ExportOptions(output=output)
    written = batch.report_batch_export(spark, batch.query_folder(spark, query_folder), loaded.rooms, loaded.students, as_of, options)
    for report in written.collect():
        rows = rows.unionByName(written_cells(spark, output, report.name, report.columns))
    return rows


def written_cells(spark: SparkSession, output: str, name: str, columns: list[str]) -> DataFrame:
    """``(name, cells)`` for the rows of a report written as JSON, its values exactly as written."""
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    report = exports.read_json(spark, f"{output.rstrip('/')}/{name}", schema)
    cells = F.array(*[F.col(f"`{c.replace('`', '``')}`") for c in columns])
    return report.select(F.lit(name).alias("name"), cells.alias("cells"))
