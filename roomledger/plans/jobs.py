"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler or the command line calls.  Each one
reads the tables it needs from ``data_dir`` and returns a lazy DataFrame; the
report date is ``settings.DEFAULT_AS_OF`` unless a caller uses the operators
directly with another one.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import settings
from roomledger.operators import approximate, deliveries, history, intake, layout, loading, places, records, reports, salvage, tracing, upsert
from roomledger.plans import batch
from roomledger.sinks import exports
from roomledger.sinks import relational as relational_sink
from roomledger.sinks.table_store import TableStore
from roomledger.sources import relational as relational_source
from roomledger.sources import tables

AS_OF = settings.DEFAULT_AS_OF


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.rooms(spark, data_dir), tables.students(spark, data_dir)


# --- reports over the loaded tables -------------------------------------------------


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_occupancy(*_pair(spark, data_dir))


def room_occupancy_with_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_occupancy_with_empty(*_pair(spark, data_dir))


def youngest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.youngest_rooms(*_pair(spark, data_dir), AS_OF)


def widest_age_spread_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.widest_age_spread_rooms(*_pair(spark, data_dir), AS_OF)


def single_sex_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.single_sex_rooms(*_pair(spark, data_dir))


def mixed_sex_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mixed_sex_rooms(*_pair(spark, data_dir))


def student_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_ages(*_pair(spark, data_dir), AS_OF)


def room_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_age_profile(*_pair(spark, data_dir), AS_OF)


def room_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_sex_counts(*_pair(spark, data_dir))


def occupancy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.occupancy_histogram(*_pair(spark, data_dir))


def empty_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.empty_rooms(*_pair(spark, data_dir))


def birth_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.birth_year_counts(tables.students(spark, data_dir))


def future_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.future_birthdays(tables.students(spark, data_dir), AS_OF)


def shared_room_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shared_room_names(tables.rooms(spark, data_dir))


def approx_room_median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.room_median_age(*_pair(spark, data_dir), AS_OF)


# --- received files and their records ---------------------------------------------


def _intake(spark: SparkSession, data_dir: str) -> tables.Intake:
    settings.enable_json_rules(spark)
    return tables.intake(spark, data_dir)


def _intake_args(spark: SparkSession, data_dir: str):
    i = _intake(spark, data_dir)
    return i.files, i.room_records, i.student_records


def json_file_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.file_integrity(*_intake_args(spark, data_dir))


def valid_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_student_records(*_intake_args(spark, data_dir))


def _kept_rejects(spark: SparkSession, data_dir: str, kind: str, rejects: DataFrame) -> DataFrame:
    """``rejects`` written to the lasting table of a kind's rejects, in place of those of the last run."""
    store = TableStore(spark, settings.tables_home(spark, data_dir, "rejects"))
    return store.read(kind, store.write({kind: rejects}))


def rejected_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_rejects(spark, data_dir, "students", records.rejected_student_records(*_intake_args(spark, data_dir)))


def valid_room_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_room_records(*_intake_args(spark, data_dir))


def rejected_room_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_rejects(spark, data_dir, "rooms", records.rejected_room_records(*_intake_args(spark, data_dir)))


def typed_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.typed_students(records.valid_student_records(*_intake_args(spark, data_dir)))


def name_length_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    args = _intake_args(spark, data_dir)
    return records.name_length_fit(records.valid_room_records(*args), records.valid_student_records(*args))


# --- audits of what arrives -------------------------------------------------------


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.resent_files(*_intake_args(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.late_files(_intake(spark, data_dir).files)


def duplicate_records_within_file(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _intake(spark, data_dir)
    return intake.duplicate_records_within_file(i.room_records, i.student_records)


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    args = _intake_args(spark, data_dir)
    return intake.reject_reason_summary(records.rejected_room_records(*args), records.rejected_student_records(*args))


def key_order_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.key_order_deviations(*_intake_args(spark, data_dir))


def birthday_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.birthday_format_audit(records.valid_student_records(*_intake_args(spark, data_dir)))


def sex_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.sex_domain_check(*_intake_args(spark, data_dir))


def coerced_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.coerced_value_audit(*_intake_args(spark, data_dir))


def intake_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.intake_daily_volume(*_intake_args(spark, data_dir))


# --- table checks and load decisions per delivery ------------------------------------


def _checks(spark: SparkSession, data_dir: str) -> deliveries.DeliveryChecks:
    return deliveries.DeliveryChecks(*_intake_args(spark, data_dir))


def _stored_checks(spark: SparkSession, data_dir: str) -> deliveries.DeliveryChecks:
    """Checks whose checked records are computed once and reused by every rule."""
    return _checks(spark, data_dir).materialized()


def column_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir).column_violation_counts()


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir).primary_key_violations()


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir).foreign_key_violations()


def delivery_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_checks(spark, data_dir).load_outcomes()


def delivery_abort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_abort_summary(_stored_checks(spark, data_dir).load_outcomes())


def new_students_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    checks = _stored_checks(spark, data_dir)
    return deliveries.new_students_per_delivery(
        checks.loaded_deliveries(), checks.delivery_students(), tables.students(spark, data_dir)
    )


# --- full-refresh loads ------------------------------------------------------------
#
# The packaged jobs load the most recently produced delivery that passes its
# checks.  The tables stay in the data folder's store, where later jobs find them.


def loaded_tables(spark: SparkSession, data_dir: str) -> TableStore:
    """The store that full-refresh loads of ``data_dir`` write to and later jobs read."""
    return TableStore(spark, settings.tables_home(spark, data_dir, "loaded"))


def _load(spark: SparkSession, data_dir: str, *loads: Callable[..., loading.LoadResult | None]) -> loading.LoadResult:
    """What the last of ``loads`` gives; without a sound delivery, the present tables."""
    files, *records = _intake_args(spark, data_dir)
    rooms, students = _pair(spark, data_dir)
    result = None
    for load in loads:
        result = load(files, lambda own: tuple(r.join(own, "file_id", "left_semi") for r in records), loaded_tables(spark, data_dir), rooms, students)
        if result is None:
            break
    return result or loading.LoadResult(-1, "aborted", ["missing_file"], loading.as_rooms_table(rooms), loading.as_students_table(students))


def _load_latest(spark: SparkSession, data_dir: str) -> loading.LoadResult:
    return _load(spark, data_dir, loading.load_newest)


def load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_latest(spark, data_dir).students


def load_delivery_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_latest(spark, data_dir).rooms


def table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the first produced loadable delivery, then the last one, into one store."""
    return _load(spark, data_dir, loading.load_oldest, loading.load_newest).students


# --- incremental upserts -------------------------------------------------------------

STUDENT_COLUMNS = ("id", "birthday", "name", "room", "sex")
ROOM_COLUMNS = ("id", "name")


def merge_deliveries(
    spark: SparkSession, data_dir: str, name: str = "merged", checks: deliveries.DeliveryChecks | None = None
) -> upsert.ChangeLog:
    """The change log of ``data_dir`` after applying every loadable delivery that it does not name yet.

    Only files of deliveries that are not applied are checked, so a run with few
    new ones does little.  An aborted delivery is checked again each time, as a
    missing file may still have come.  ``name`` tells apart merges that are kept
    side by side.  A caller that has stored checks of all files passes them as
    ``checks``, so that no record is parsed again, and keeps them.
    """
    log = upsert.ChangeLog(TableStore(spark, settings.tables_home(spark, data_dir, name)))
    own = checks is None
    if own:
        files, room_records, student_records = _intake_args(spark, data_dir)
        applied = log.applied()
        if applied is not None:
            files = files.join(applied, "delivery_id", "left_anti")
            room_records, student_records = (r.join(files, "file_id", "left_semi") for r in (room_records, student_records))
        checks = deliveries.DeliveryChecks(files, room_records, student_records).materialized()
    loaded = settings.stored(checks.loaded_deliveries(), "loaded-deliveries")
    id64 = F.col("id").cast("bigint").alias("id")
    log.apply(loaded, {
        "rooms": checks.delivery_rooms(loaded).select(id64, "name", "delivery_id", "sent_at"),
        "students": checks.delivery_students(loaded).select(
            id64, "birthday", "name", F.col("room").cast("bigint").alias("room"), "sex", "delivery_id", "sent_at"
        ),
    })
    settings.discard(loaded, *(checks.stored.values() if own else ()))
    return log


def incremental_upsert_students(spark: SparkSession, data_dir: str) -> DataFrame:
    log = merge_deliveries(spark, data_dir)
    return upsert.merged(tables.students(spark, data_dir), log.changes("students"), STUDENT_COLUMNS)


def incremental_upsert_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    log = merge_deliveries(spark, data_dir)
    return upsert.merged(tables.rooms(spark, data_dir), log.changes("rooms"), ROOM_COLUMNS)


def student_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    students = tables.students(spark, data_dir)
    log = merge_deliveries(spark, data_dir)
    return upsert.student_moves(students, upsert.merged(students, log.changes("students"), STUDENT_COLUMNS))


def room_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    rooms = tables.rooms(spark, data_dir)
    log = merge_deliveries(spark, data_dir)
    return upsert.room_renames(rooms, upsert.merged(rooms, log.changes("rooms"), ROOM_COLUMNS))


def student_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    log = merge_deliveries(spark, data_dir)
    return upsert.version_history(tables.students(spark, data_dir), log.changes("students"), STUDENT_COLUMNS)


def post_upsert_room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    rooms, students = _pair(spark, data_dir)
    log = merge_deliveries(spark, data_dir)
    return reports.room_occupancy(
        upsert.merged(rooms, log.changes("rooms"), ROOM_COLUMNS),
        upsert.merged(students, log.changes("students"), STUDENT_COLUMNS),
    )


def room_occupancy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per room before and after merging every loadable delivery, with moves in and out."""
    rooms, students = _pair(spark, data_dir)
    log = merge_deliveries(spark, data_dir)
    merged_rooms = upsert.merged(rooms, log.changes("rooms"), ROOM_COLUMNS)
    merged_students = upsert.merged(students, log.changes("students"), STUDENT_COLUMNS)
    return history.room_occupancy_changes(merged_rooms, students, merged_students)


def _history_moment(*changes: DataFrame | None):
    """Halfway between the first and the last applied delivery's production, as a scalar subquery."""
    times = [c.select("sent_at") for c in changes if c is not None]
    if not times:
        return F.lit(None).cast("timestamp")
    sent = times[0]
    for more in times[1:]:
        sent = sent.unionByName(more)
    seconds = F.unix_seconds(F.col("sent_at"))
    return sent.agg(F.timestamp_seconds(F.call_function("div", F.min(seconds) + F.max(seconds), F.lit(2)))).scalar()


def room_occupancy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy halfway through the delivery period, rebuilt from both version histories."""
    rooms, students = _pair(spark, data_dir)
    log = merge_deliveries(spark, data_dir)
    room_changes, student_changes = log.changes("rooms"), log.changes("students")
    return history.room_occupancy_as_of(
        upsert.version_history(rooms, room_changes, ROOM_COLUMNS),
        upsert.version_history(students, student_changes, STUDENT_COLUMNS),
        _history_moment(room_changes, student_changes),
    )


def stale_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded students named by no delivery produced in the last ``STALE_AFTER_DAYS`` days before the report date.

    A delivery names a student when an accepted record of its chosen students
    file carries the student's id, whether or not the delivery loads.
    """
    checks = _stored_checks(spark, data_dir)
    sent = checks.files.groupBy("delivery_id").agg(F.min("sent_at").alias("sent_at"))
    mentions = checks.accepted_students().select("delivery_id", F.col("id32").alias("id")).where(
        F.col("id").isNotNull()
    ).join(sent, "delivery_id")
    since = AS_OF - _dt.timedelta(days=settings.STALE_AFTER_DAYS)
    return history.stale_students(tables.students(spark, data_dir), mentions, since)


def delivery_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each loadable delivery would add or change in the loaded tables, before any write."""
    checks = _stored_checks(spark, data_dir)
    loaded = settings.stored(checks.loaded_deliveries(), "loaded-deliveries")
    rooms, students = _pair(spark, data_dir)
    return history.delivery_change_preview(
        loaded, checks.delivery_students(loaded), checks.delivery_rooms(loaded), students, rooms
    )


def room_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.room_peak_occupancy(student_version_history(spark, data_dir))


def student_value_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.value_origins(student_version_history(spark, data_dir), tables.intake(spark, data_dir).files)


def missing_students(spark: SparkSession, data_dir: str) -> DataFrame:
    checks = _stored_checks(spark, data_dir)
    log = merge_deliveries(spark, data_dir, checks=checks)
    merged = upsert.merged(tables.students(spark, data_dir), log.changes("students"), STUDENT_COLUMNS)
    applied = log.applied()
    applied = spark.createDataFrame([], "delivery_id long") if applied is None else applied
    return tracing.missing_among(checks.files, checks.stored["all_students"], merged, applied)


def salvage_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The students after merging the sound records of all deliveries, also of those that would not load.

    Rooms, students and the quarantine are kept together in a store of their own.
    A delivery that lacks a file waits for it, as it is merged only once.
    """
    log = upsert.ChangeLog(TableStore(spark, settings.tables_home(spark, data_dir, "salvaged")))
    checks = deliveries.DeliveryChecks(*_intake_args(spark, data_dir)).materialized()
    saved = salvage.salvage(checks)
    complete = checks.files.groupBy("delivery_id").agg(F.count_distinct("kind").alias("kinds")).where("kinds = 2")
    log.apply(complete, {"rooms": saved.rooms, "students": saved.students, "quarantine": saved.quarantine})
    settings.discard(*checks.stored.values())
    return upsert.merged(tables.students(spark, data_dir), log.changes("students"), STUDENT_COLUMNS)


def withdraw_delivery(spark: SparkSession, data_dir: str, delivery_id: int | None = None) -> DataFrame:
    """The students that change or disappear as a delivery, by default the first applied one, is withdrawn.

    It is withdrawn from a merge of its own, so that the other jobs keep theirs.
    """
    log = merge_deliveries(spark, data_dir, "merged-with-withdrawals")
    applied = log.applied()
    if applied is not None and delivery_id is None:
        sent = _intake(spark, data_dir).files.join(applied, "delivery_id", "left_semi")
        delivery_id = sent.agg(F.min(F.struct("sent_at", "delivery_id"))["delivery_id"]).first()[0]
    changes = log.changes("students", and_also=delivery_id)
    if applied is not None and not applied.where(F.col("delivery_id") == delivery_id).isEmpty():
        log.withdraw(delivery_id)
    return upsert.withdrawal_effects(tables.students(spark, data_dir), changes, -1 if delivery_id is None else delivery_id, STUDENT_COLUMNS)


# --- places ------------------------------------------------------------------------------


def over_capacity_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.over_capacity_rooms(*_pair(spark, data_dir), tables.room_places(spark, data_dir))


def relocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.relocation_plan(*_pair(spark, data_dir), tables.room_places(spark, data_dir))


# --- report outputs and the report batch ----------------------------------------------

EXPORTED_REPORT_SCHEMA = "id bigint, name string, count bigint, Avg_age string"


def _youngest(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports.youngest_rooms(*_pair(spark, data_dir), as_of)


def json_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = settings.shared_workspace(spark, "export") + "/youngest_rooms"
    exports.write_json(_youngest(spark, data_dir), path)
    return exports.read_json(spark, path, EXPORTED_REPORT_SCHEMA)


def xml_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = settings.shared_workspace(spark, "export") + "/youngest_rooms"
    result = _youngest(spark, data_dir)
    exports.write_xml(result, path, "youngest_rooms", single_document=True)
    return exports.read_xml_elements(spark, path, result.columns)


def keep_existing_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the report for the default date, then for a later date with rewriting off."""
    path = settings.shared_workspace(spark, "export") + "/youngest_rooms"
    exports.write_json(_youngest(spark, data_dir), path, rewrite=True)
    exports.write_json(_youngest(spark, data_dir, _dt.date(2031, 1, 1)), path, rewrite=False)
    return exports.read_json(spark, path, EXPORTED_REPORT_SCHEMA)


def report_query_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.report_query_files(tables.report_queries(spark, data_dir))


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the folder's first parameterised report query (by name) as a user query."""
    queries = tables.report_queries(spark, data_dir)
    chosen = (
        batch.report_query_files(queries)
        .join(queries, "path")
        .where(F.col("sql_text").contains(":as_of"))
        .orderBy("name")
        .select("sql_text")
        .limit(1)
        .collect()
    )
    batch.register_tables(*_pair(spark, data_dir))
    text = chosen[0]["sql_text"] if chosen else "SELECT id, name FROM rooms"
    return batch.run_sql(spark, text, AS_OF)


def report_folder_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the draft queries would fail, and how far a batch over them would get."""
    checked = batch.check_queries(spark, tables.draft_queries(spark, data_dir), *_pair(spark, data_dir), AS_OF)
    return checked.select("name", "status", "reached")


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that came to or went from each report with the merged deliveries."""
    before = _pair(spark, data_dir)
    after = incremental_upsert_rooms(spark, data_dir), incremental_upsert_students(spark, data_dir)
    return batch.report_changes(spark, tables.report_queries(spark, data_dir), before, after, AS_OF)


def report_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    options = batch.ExportOptions(output=settings.shared_workspace(spark, "reports"), format="json")
    return batch.report_batch_export(
        spark, tables.report_queries(spark, data_dir), *_pair(spark, data_dir), AS_OF, options
    )


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the latest loadable delivery, then runs the report batch over the new tables as XML."""
    loaded = _load_latest(spark, data_dir)
    if loaded.status != "loaded":
        return spark.createDataFrame([], batch.SUMMARY_SCHEMA)
    options = batch.ExportOptions(output=settings.shared_workspace(spark, "reports"), format="xml")
    return batch.report_batch_export(
        spark, tables.report_queries(spark, data_dir), loaded.rooms, loaded.students, AS_OF, options
    )


# --- layout by join key, relational databases ------------------------------------------


def bucketed_room_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = settings.shared_workspace(spark, "bucketed")
    table_prefix = "bucketed_" + folder.rsplit("-", 1)[-1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rooms, students = layout.bucketed_pair(spark, *_pair(spark, data_dir), folder, buckets, table_prefix)
    return reports.room_occupancy(rooms, students)


def _database(spark: SparkSession, purpose: str) -> tuple[str, dict[str, str]]:
    """JDBC URL and connection properties of the database the relational jobs use.

    The session settings ``roomledger.jdbc.url``, ``roomledger.jdbc.driver``,
    ``roomledger.jdbc.user`` and ``roomledger.jdbc.password`` name a database
    every executor can reach.  Without them, and only on a local master, the
    jobs use a fresh in-memory Derby database inside the Spark JVM: it needs no
    server and every task of a local session sees it, but no other process does.
    """
    url = spark.conf.get("roomledger.jdbc.url", None)
    if url:
        props = {}
        for key in ("driver", "user", "password"):
            value = spark.conf.get(f"roomledger.jdbc.{key}", None)
            if value:
                props[key] = value
        return url, props
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set roomledger.jdbc.url to a database the executors can reach")
    url = f"jdbc:derby:memory:{purpose}_{uuid.uuid4().hex[:12]};create=true"
    return url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def relational_student_export(spark: SparkSession, data_dir: str) -> DataFrame:
    url, props = _database(spark, "students")
    students = tables.students(spark, data_dir)
    relational_sink.write_table(
        students, url, "STUDENTS", props, mode="overwrite", column_types=relational_sink.STUDENT_COLUMN_TYPES
    )
    back = relational_source.read_table(spark, url, "STUDENTS", props)
    return back.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("birthday").cast("date").alias("birthday"),
        F.col("name").alias("name"),
        F.col("room").cast("bigint").alias("room"),
        F.col("sex").alias("sex"),
    )


def relational_room_source(spark: SparkSession, data_dir: str) -> DataFrame:
    url, props = _database(spark, "rooms")
    relational_sink.write_table(
        tables.rooms(spark, data_dir), url, "ROOMS", props, column_types=relational_sink.ROOM_COLUMN_TYPES
    )
    back = relational_source.read_table(spark, url, "ROOMS", props, column="id", partitions=8)
    return back.select(F.col("id").cast("bigint").alias("id"), F.col("name").alias("name"))


# --- approximate statistics over what arrives ------------------------------------------


def approx_distinct_intake_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.distinct_ids(records.valid_student_records(*_intake_args(spark, data_dir)))


def approx_busiest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms named by the most accepted records of each delivery's first-arrived students file."""
    accepted = _checks(spark, data_dir).accepted_students()
    return approximate.busiest_keys(accepted.select("room"), "room", k=10)
