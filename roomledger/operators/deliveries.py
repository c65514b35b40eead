"""Table checks of a delivery and the decision whether it loads.

A delivery is one rooms file and one students file produced together.  When a
file is sent more than once, the earliest received copy is the one that counts
(ties: smaller file_id).  Only records that pass the per-record rules reach the
table checks; a skipped record never aborts a load, but a violated column, key
or reference constraint does.

Every rule is computed for every delivery in one pass, so an aborted delivery
reports all of its failures, not only the first one.  The per-record work is a
map stage; the checks shuffle on (delivery, id) for primary keys and on
(delivery, room) for references, and everything else is an aggregate per
delivery, which is tiny next to the records.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions import json_values as jv
from roomledger.operators import records as rec
from roomledger.settings import ROOM_KEYS, ROOM_NAME_LIMIT, STUDENT_KEYS, STUDENT_NAME_LIMIT, stored

STUDENT_RULES = ("bad_date", "int_range", "name_length")
ROOM_RULES = ("int_range", "name_length")


def chosen_files(files: DataFrame) -> DataFrame:
    """Per delivery and kind, the earliest received file: (delivery_id, kind, file_id, sent_at)."""
    return files.groupBy("delivery_id", "kind").agg(
        F.min(F.struct("received_at", "file_id")).getField("file_id").alias("file_id"),
        F.min("sent_at").alias("sent_at"),
    )


@dataclass(frozen=True)
class DeliveryChecks:
    """The checked records of every delivery's chosen files, and the checks built on them.

    The checks reuse the same checked records several times (skipped counts,
    column rules, keys, references).  ``materialized()`` stores them once with
    a written table, which spares repeated JSON parsing and keeps every
    later plan short; without it the plans recompute them.
    """

    files: DataFrame
    room_records: DataFrame
    student_records: DataFrame
    stored: dict | None = field(default=None, compare=False)
    #: Whether all files of a delivery belong to it, and not only the first of each kind.
    every_file: bool = False

    # --- building blocks -------------------------------------------------------------

    def chosen(self) -> DataFrame:
        return self.files.select("delivery_id", "kind", "file_id", "sent_at") if self.every_file else chosen_files(self.files)

    def integrity(self) -> DataFrame:
        if self.stored and "integrity" in self.stored:
            return self.stored["integrity"]
        return rec.file_integrity(self.files, self.room_records, self.student_records)

    def chosen_status(self) -> DataFrame:
        """(delivery_id, kind, file_id, elements, readable) of every chosen file."""
        return self.chosen().join(self.integrity().drop("kind"), "file_id").select(
            "delivery_id", "kind", "file_id", "elements", "readable"
        )

    def _chosen_readable(self, kind: str) -> DataFrame:
        return self.chosen_status().where((F.col("kind") == kind) & F.col("readable")).select(
            "file_id", "delivery_id"
        )

    def checked(self, kind: str) -> DataFrame:
        """Records of each delivery's chosen readable ``kind`` file with their reasons.

        Columns: delivery_id, file_id, pos, record, reasons, the coerced
        integers (id, and room for students) and the JSON strings as text
        (name, and birthday and sex for students; NULL when not a string).
        """
        if self.stored and kind in self.stored:
            return self.stored[kind]
        records = self.student_records if kind == "students" else self.room_records
        keys = STUDENT_KEYS if kind == "students" else ROOM_KEYS
        chosen = self._chosen_readable(kind)
        if self.stored and f"all_{kind}" in self.stored:
            checked = self.stored[f"all_{kind}"].join(chosen, "file_id")
        else:
            checked = rec.checked_records(records, chosen.select("file_id"), keys).join(chosen, "file_id")
        texts = [F.when(F.col(f"t_{k}") == "string", F.col(f"s_{k}")).alias(k) for k in keys if k not in rec.INTEGER_KEYS]
        ints = [k for k in keys if k in rec.INTEGER_KEYS]
        return checked.select("delivery_id", "file_id", "pos", "record", "reasons", *ints, *texts)

    def materialized(self) -> "DeliveryChecks":
        """The same checks with every record parsed and checked once, over stored tables.

        The rule columns of every received record, readable file or not, are
        written once (see ``settings.stored``).  File status is an aggregate
        of that table, and the checked records of each delivery's chosen
        readable files are that table joined to the chosen files, which are
        one small row per delivery and kind.  No later plan parses JSON again.
        The text of a record is kept only where it was rejected.
        """
        def rule_columns(records: DataFrame, keys: tuple[str, ...]) -> DataFrame:
            texts = [c for k in keys if k not in rec.INTEGER_KEYS for c in (f"t_{k}", f"s_{k}")]
            ints = [k for k in keys if k in rec.INTEGER_KEYS]
            checked = rec.checked_records(records, None, keys)
            record = F.when(F.size("reasons") > 0, F.col("record")).alias("record")
            return checked.select("file_id", "pos", record, "is_object", "reasons", *ints, *texts)

        all_rooms = stored(rule_columns(self.room_records, ROOM_KEYS), "record-checks-rooms")
        all_students = stored(rule_columns(self.student_records, STUDENT_KEYS), "record-checks-students")
        integrity = stored(rec.file_status(self.files, all_rooms, all_students), "file-status")
        base = replace(self, stored={"integrity": integrity, "all_rooms": all_rooms, "all_students": all_students})
        return replace(self, stored=base.stored | {"rooms": base.checked("rooms"), "students": base.checked("students")})

    def accepted_students(self) -> DataFrame:
        """Accepted student records of chosen files with their stored values.

        Columns: delivery_id, file_id, pos, id, birthday, name, room, sex as
        given, plus the typed values ``id32``, ``room32``, ``birthday_date``
        and ``stored_name`` (NULL where a column constraint is broken).
        """
        ok = self.checked("students").where(F.size("reasons") == 0)
        return ok.select(
            "delivery_id", "file_id", "pos", "id", "birthday", "name", "room", "sex"
        ).select(
            "*",
            rec.int32(F.col("id")).alias("id32"),
            rec.int32(F.col("room")).alias("room32"),
            rec.iso_date(F.col("birthday")).alias("birthday_date"),
            rec.stored_name(F.col("name"), STUDENT_NAME_LIMIT).alias("stored_name"),
        )

    def accepted_rooms(self) -> DataFrame:
        """Accepted room records of chosen files: delivery_id, file_id, pos, id, name, id32, stored_name."""
        ok = self.checked("rooms").where(F.size("reasons") == 0)
        return ok.select("delivery_id", "file_id", "pos", "id", "name").select(
            "*",
            rec.int32(F.col("id")).alias("id32"),
            rec.stored_name(F.col("name"), ROOM_NAME_LIMIT).alias("stored_name"),
        )

    # --- the checks -------------------------------------------------------------------

    def column_violation_counts(self) -> DataFrame:
        """Per delivery, kind and rule, the accepted records breaking a column constraint."""
        s = self.accepted_students().groupBy("delivery_id").agg(
            F.count_if(F.col("birthday_date").isNull()).alias("bad_date"),
            F.count_if(F.col("id32").isNull() | F.col("room32").isNull()).alias("int_range"),
            F.count_if(F.col("stored_name").isNull()).alias("name_length"),
        )
        r = self.accepted_rooms().groupBy("delivery_id").agg(
            F.count_if(F.col("id32").isNull()).alias("int_range"),
            F.count_if(F.col("stored_name").isNull()).alias("name_length"),
        )
        status = self.chosen_status().where("readable")

        def rows(kind: str, counts: DataFrame, rules: tuple[str, ...]) -> DataFrame:
            base = status.where(F.col("kind") == kind).select("delivery_id").join(counts, "delivery_id", "left")
            stacked = F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(rule).alias("rule"),
                            F.coalesce(F.col(rule), F.lit(0)).cast("bigint").alias("violations"),
                        )
                        for rule in rules
                    ]
                )
            )
            return base.select("delivery_id", stacked.alias("x")).select(
                "delivery_id", F.lit(kind).alias("kind"), "x.rule", "x.violations"
            )

        return rows("students", s, STUDENT_RULES).unionByName(rows("rooms", r, ROOM_RULES))

    def primary_key_violations(self) -> DataFrame:
        """Ids held by two or more accepted records of one delivery's chosen file."""
        both = self.accepted_rooms().select("delivery_id", F.lit("rooms").alias("kind"), "id").unionByName(
            self.accepted_students().select("delivery_id", F.lit("students").alias("kind"), "id")
        )
        return (
            both.groupBy("delivery_id", "kind", "id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
        )

    def foreign_key_violations(self) -> DataFrame:
        """Accepted students whose room is not an accepted room of the same delivery.

        The anti join shuffles on (delivery, room).  One room can be named by a
        large share of a delivery's students; adaptive execution splits such a
        hot partition, and the room side is deduplicated first so it carries
        one row per key.
        """
        rooms = self.accepted_rooms().select("delivery_id", F.col("id").alias("room")).distinct()
        return self.accepted_students().select("delivery_id", "file_id", "pos", "id", "room").join(
            rooms, ["delivery_id", "room"], "left_anti"
        ).select("delivery_id", "file_id", "pos", "id", "room")

    def load_outcomes(self) -> DataFrame:
        """Per delivery: status, every failed rule, and records read and skipped per kind."""
        deliveries = self.files.select("delivery_id").distinct()
        status = self.chosen_status()
        skipped = (
            self.checked("rooms").select("delivery_id", F.lit("rooms").alias("kind"), "reasons")
            .unionByName(self.checked("students").select("delivery_id", F.lit("students").alias("kind"), "reasons"))
            .groupBy("delivery_id", "kind")
            .agg(F.count_if(F.size("reasons") > 0).alias("skipped"))
        )
        per_kind = status.join(skipped, ["delivery_id", "kind"], "left")

        def of(kind: str, column: str) -> Column:
            return F.sum(F.when(F.col("kind") == kind, F.col(column)))

        files = per_kind.groupBy("delivery_id").agg(
            F.bool_or(F.col("kind") == "rooms").alias("rooms_file"),
            F.bool_or(F.col("kind") == "students").alias("students_file"),
            F.bool_and("readable").alias("all_readable"),
            of("rooms", "elements").alias("rooms_read"),
            of("rooms", "skipped").alias("rooms_skipped"),
            of("students", "elements").alias("students_read"),
            of("students", "skipped").alias("students_skipped"),
        )
        rule_flags = (
            self.column_violation_counts()
            .groupBy("delivery_id")
            .pivot("rule", list(STUDENT_RULES))
            .agg(F.max(F.col("violations") > 0))
        )
        duplicates = self.primary_key_violations().select("delivery_id").distinct().withColumn(
            "duplicate_id", F.lit(True)
        )
        orphans = self.foreign_key_violations().select("delivery_id").distinct().withColumn(
            "orphan_room", F.lit(True)
        )
        joined = (
            deliveries.join(files, "delivery_id", "left")
            .join(rule_flags, "delivery_id", "left")
            .join(duplicates, "delivery_id", "left")
            .join(orphans, "delivery_id", "left")
        )
        missing = ~F.coalesce("rooms_file", F.lit(False)) | ~F.coalesce("students_file", F.lit(False))
        unreadable = F.coalesce(~F.col("all_readable"), F.lit(False))
        both_readable = ~missing & ~unreadable

        def flag(name: str) -> Column:
            return F.when(both_readable & F.coalesce(F.col(name), F.lit(False)), F.lit(name))

        reasons = F.array_sort(
            F.array_compact(
                F.array(
                    F.when(missing, F.lit("missing_file")),
                    F.when(unreadable, F.lit("unreadable")),
                    *[flag(r) for r in STUDENT_RULES],
                    flag("duplicate_id"),
                    flag("orphan_room"),
                )
            )
        )
        zero = F.lit(0).cast("bigint")
        return joined.select(
            "delivery_id",
            F.when(F.size(reasons) == 0, "loaded").otherwise("aborted").alias("status"),
            reasons.alias("reasons"),
            F.coalesce("rooms_read", zero).alias("rooms_read"),
            F.coalesce("rooms_skipped", zero).alias("rooms_skipped"),
            F.coalesce("students_read", zero).alias("students_read"),
            F.coalesce("students_skipped", zero).alias("students_skipped"),
        )

    def loaded_deliveries(self) -> DataFrame:
        """(delivery_id, sent_at) of every delivery whose pair of files loads."""
        sent = self.files.groupBy("delivery_id").agg(F.min("sent_at").alias("sent_at"))
        return self.load_outcomes().where(F.col("status") == "loaded").select("delivery_id").join(
            sent, "delivery_id"
        )

    def delivery_students(self, loaded: DataFrame | None = None) -> DataFrame:
        """Rows each loadable delivery puts in the students table, with delivery_id and sent_at.

        ``loaded`` is ``loaded_deliveries()`` when the caller has it stored already.
        """
        rows = self.accepted_students().select(
            "delivery_id",
            F.col("id32").alias("id"),
            F.col("birthday_date").alias("birthday"),
            F.col("stored_name").alias("name"),
            F.col("room32").alias("room"),
            "sex",
        )
        return rows.join(self.loaded_deliveries() if loaded is None else loaded, "delivery_id")

    def delivery_rooms(self, loaded: DataFrame | None = None) -> DataFrame:
        """Rows each loadable delivery puts in the rooms table, with delivery_id and sent_at."""
        rows = self.accepted_rooms().select(
            "delivery_id", F.col("id32").alias("id"), F.col("stored_name").alias("name")
        )
        return rows.join(self.loaded_deliveries() if loaded is None else loaded, "delivery_id")


def delivery_abort_summary(outcomes: DataFrame) -> DataFrame:
    """Per abort reason: aborted deliveries listing it and the student records they held."""
    return (
        outcomes.where(F.col("status") == "aborted")
        .select(F.explode("reasons").alias("reason"), "students_read")
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("students_read").cast("bigint").alias("students_read"))
    )


def new_students_per_delivery(
    loaded: DataFrame, delivery_students: DataFrame, students: DataFrame
) -> DataFrame:
    """Per loadable delivery: its students and how many of their ids are not yet loaded."""
    known = students.select(F.col("id").cast("bigint").alias("known_id"))
    marked = delivery_students.select("delivery_id", F.col("id").cast("bigint").alias("id")).join(
        known, F.col("id") == F.col("known_id"), "left"
    )
    counts = marked.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("students"), F.count_if(F.col("known_id").isNull()).alias("new_students")
    )
    zero = F.lit(0).cast("bigint")
    return loaded.select("delivery_id").join(counts, "delivery_id", "left").select(
        "delivery_id",
        F.coalesce("students", zero).alias("students"),
        F.coalesce("new_students", zero).alias("new_students"),
    )
