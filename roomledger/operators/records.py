"""Per-record rules for received JSON files: readability, acceptance and coercion.

A received file is the JSON array of its records in position order.  The load
needs the whole file to be a well-formed array of objects; after that, each
record is accepted or set aside on its own, with every reason it fails.  All
checks are row-local column expressions over VARIANT values, so they run in
one map stage; the only shuffle is the per-file readability aggregate, which
carries one partial row per file and task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions import json_values as jv
from roomledger.settings import ROOM_KEYS, ROOM_NAME_LIMIT, STUDENT_KEYS, STUDENT_NAME_LIMIT

INTEGER_KEYS = ("id", "room")

# Birthday text accepted by the load: YYYY-MM-DD in ASCII digits, optionally
# followed by 'T' and anything, which is discarded.
_DATE_SHAPE = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?\z"


def parse_records(records: DataFrame) -> DataFrame:
    """Adds ``element`` (the record's JSON object as VARIANT) and ``is_object``."""
    wrapped = records.select("file_id", "pos", "record", jv.wrapped_parse(F.col("record")).alias("wrapped"))
    element = jv.single_element(F.col("wrapped"))
    return wrapped.select("file_id", "pos", "record", element.alias("element")).withColumn(
        "is_object", F.coalesce(jv.is_object_record(F.col("record"), F.col("element")), F.lit(False))
    )


def file_integrity(files: DataFrame, room_records: DataFrame, student_records: DataFrame) -> DataFrame:
    """Per received file: kind, number of records and whether it is a readable JSON array of objects.

    A file with no records is the empty array: readable, 0 elements.
    """
    return file_status(files, parse_records(room_records), parse_records(student_records))


def file_status(files: DataFrame, parsed_rooms: DataFrame, parsed_students: DataFrame) -> DataFrame:
    """``file_integrity`` from records already parsed (any frame with file_id and is_object)."""
    def per_file(parsed: DataFrame, kind: str) -> DataFrame:
        return (
            parsed.groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("elements"), F.bool_and("is_object").alias("readable"))
            .withColumn("kind", F.lit(kind))
        )

    stats = per_file(parsed_rooms, "rooms").unionByName(per_file(parsed_students, "students"))
    return (
        files.select("file_id", "kind")
        .join(stats, ["file_id", "kind"], "left")
        .select(
            "file_id",
            "kind",
            F.coalesce("elements", F.lit(0).cast("bigint")).alias("elements"),
            F.coalesce("readable", F.lit(True)).alias("readable"),
        )
    )


def readable_files(files: DataFrame, room_records: DataFrame, student_records: DataFrame) -> DataFrame:
    """file_id of every readable file."""
    return file_integrity(files, room_records, student_records).where("readable").select("file_id")


def _readable_of_kind(files: DataFrame, kind: str, records: DataFrame) -> DataFrame:
    """file_id of every readable file of one kind that has records; only this kind's records are parsed."""
    sound = parse_records(records).groupBy("file_id").agg(F.bool_and("is_object").alias("readable")).where("readable")
    return sound.join(files.where(F.col("kind") == kind), "file_id", "left_semi").select("file_id")


def _reasons(keys: tuple[str, ...]) -> Column:
    """Sorted reasons from the per-key columns ``t_<key>`` (JSON type) and the coerced integers.

    Most records are sound, so the list is only built and sorted where a rule fails.
    """
    checks = []
    for k in keys:
        checks.append((F.col(f"t_{k}").isNull(), f"missing:{k}"))
    for k in keys:
        if k in INTEGER_KEYS:
            bad_type = F.col(f"t_{k}").isNotNull() & F.col(k).isNull()
        else:
            bad_type = F.col(f"t_{k}").isNotNull() & (F.col(f"t_{k}") != "string")
        checks.append((bad_type, f"type:{k}"))
    if "sex" in keys:
        sex = F.when(F.col("t_sex") == "string", F.col("s_sex"))
        checks.append((sex.isNotNull() & ~sex.isin("M", "F"), "sex"))
    found = F.array_sort(F.array_compact(F.array(*[F.when(failed, F.lit(reason)) for failed, reason in checks])))
    return F.when(reduce(or_, [failed for failed, _ in checks]), found).otherwise(F.array().cast("array<string>"))


def checked_records(records: DataFrame, readable: DataFrame | None, keys: tuple[str, ...]) -> DataFrame:
    """Records of readable files with their bound fields and reasons for rejection.

    ``readable`` holds the file_id of the files to check; None checks every
    record, readable file or not (callers then keep the readable files).

    Columns: file_id, pos, record, element, is_object, and per expected key ``v_<key>``
    (its VARIANT value), ``t_<key>`` (its JSON type) and ``s_<key>`` (its
    text); the coerced integers ``id``/``room`` and ``reasons``.  Each value is
    typed once in its own projection, and every rule reads those columns.
    """
    if readable is not None:
        records = records.join(readable, "file_id", "left_semi")
    parsed = parse_records(records)
    with_values = parsed.select(
        "file_id", "pos", "record", "element", "is_object",
        *[jv.field(F.col("element"), k).alias(f"v_{k}") for k in keys],
    )
    with_schemas = with_values.select("*", *[F.schema_of_variant(F.col(f"v_{k}")).alias(f"schema_{k}") for k in keys])
    typed = with_schemas.select(
        *with_values.columns,
        *[jv.type_name(F.col(f"v_{k}"), F.col(f"schema_{k}")).alias(f"t_{k}") for k in keys],
        *[F.try_variant_get(F.col(f"v_{k}"), "$", "string").alias(f"s_{k}") for k in keys],
    )
    integers = [k for k in keys if k in INTEGER_KEYS]
    with_digits = typed.select("*", *[jv.integer_digits(F.col(f"t_{k}"), F.col(f"s_{k}")).alias(f"digits_{k}") for k in integers])
    with_ints = with_digits.select(
        *typed.columns,
        *[jv.integer_from(*[F.col(f"{part}_{k}") for part in ("t", "s", "v", "digits")]).alias(k) for k in integers],
    )
    return _settled(with_ints.withColumn("reasons", _reasons(keys)))


def _settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once before any later filter.

    Without this, a filter on ``reasons`` is pushed below the projections with
    every column expanded into its full expression, so each row would parse
    its JSON text many times over.  Predicates cannot be pushed below a
    generator's output, so passing the row through a one-element ``inline``
    keeps every expression evaluated once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _accepted(checked: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    cols = []
    for k in keys:
        cols.append(F.col(k) if k in INTEGER_KEYS else F.when(F.col(f"t_{k}") == "string", F.col(f"s_{k}")).alias(k))
    return checked.where(F.size("reasons") == 0).select("file_id", "pos", *cols)


def _rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0).select("file_id", "pos", "record", "reasons")


def valid_student_records(files, room_records, student_records) -> DataFrame:
    """Student records passing the per-record rules: (file_id, pos, id, birthday, name, room, sex)."""
    readable = _readable_of_kind(files, "students", student_records)
    checked = checked_records(student_records, readable, STUDENT_KEYS)
    return _accepted(checked, STUDENT_KEYS).select("file_id", "pos", "id", "birthday", "name", "room", "sex")


def rejected_student_records(files, room_records, student_records) -> DataFrame:
    """Student records failing the per-record rules, each with all its reasons."""
    readable = _readable_of_kind(files, "students", student_records)
    return _rejected(checked_records(student_records, readable, STUDENT_KEYS))


def valid_room_records(files, room_records, student_records) -> DataFrame:
    """Room records passing the per-record rules: (file_id, pos, id, name)."""
    readable = _readable_of_kind(files, "rooms", room_records)
    return _accepted(checked_records(room_records, readable, ROOM_KEYS), ROOM_KEYS)


def rejected_room_records(files, room_records, student_records) -> DataFrame:
    """Room records failing the per-record rules, each with all its reasons."""
    readable = _readable_of_kind(files, "rooms", room_records)
    return _rejected(checked_records(room_records, readable, ROOM_KEYS))


def iso_date(text: Column) -> Column:
    """The date of YYYY-MM-DD text (optionally followed by 'T' and anything), else NULL."""
    head = F.substring(text, 1, 10)
    parsed = F.try_to_date(head, "yyyy-MM-dd")
    return F.when(text.rlike(_DATE_SHAPE) & (F.substring(text, 1, 4) != "0000"), parsed)


def int32(value: Column) -> Column:
    """The value as a 32-bit integer when it fits, else NULL."""
    return F.when(value.between(-2147483648, 2147483647), value.cast("int"))


def typed_students(valid_students: DataFrame) -> DataFrame:
    """Accepted student values in stored types: (file_id, pos, birthday date, id int, room int)."""
    return valid_students.select(
        "file_id",
        "pos",
        iso_date(F.col("birthday")).alias("birthday"),
        int32(F.col("id")).alias("id"),
        int32(F.col("room")).alias("room"),
    )


def trailing_spaces_removed(name: Column) -> Column:
    """The name without trailing U+0020 spaces (other white space is kept)."""
    return F.rtrim(name)


def name_fits(name: Column, limit: int) -> Column:
    """True when the name, less trailing spaces, has at most ``limit`` code points."""
    return F.length(trailing_spaces_removed(name)) <= limit


def stored_name(name: Column, limit: int) -> Column:
    """The text a VARCHAR(limit) column keeps: padding past the limit cut, NULL if it does not fit."""
    return F.when(name_fits(name, limit), F.substring(name, 1, limit))


def name_length_fit(valid_rooms: DataFrame, valid_students: DataFrame) -> DataFrame:
    """For every accepted record: whether its name fits its column and the text stored."""
    def fit(df: DataFrame, kind: str, limit: int) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            "file_id",
            "pos",
            name_fits(F.col("name"), limit).alias("fits"),
            stored_name(F.col("name"), limit).alias("stored"),
        )

    return fit(valid_rooms, "rooms", ROOM_NAME_LIMIT).unionByName(
        fit(valid_students, "students", STUDENT_NAME_LIMIT)
    )
