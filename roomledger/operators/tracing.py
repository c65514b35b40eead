"""Tracing merged students back to the files that senders delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.deliveries import chosen_files
from roomledger.operators.records import checked_records
from roomledger.settings import STUDENT_KEYS

VALUES = ("birthday", "name", "room", "sex")


def value_origins(history: DataFrame, files: DataFrame) -> DataFrame:
    """The file that brought each present value of every student, null where it has always been there.

    ``history`` holds all versions (``upsert.version_history``).  A value's
    origin is the version that began the unbroken run of equal values up to the
    last one: repeating a value doesn't make a delivery its origin, restoring it
    does.  Columns: ``id`` and ``<value>_file`` for each of ``VALUES``.

    A student has one version for each applied delivery at most, so the window
    over them stays small.
    """
    chosen = chosen_files(files).where("kind = 'students'").select("delivery_id", "file_id")
    versions = history.join(F.broadcast(chosen), "delivery_id", "left")
    before = Window.partitionBy("id").orderBy("version")
    changed = {v: ~F.col(v).eqNullSafe(F.lag(v).over(before)) | F.lag("version").over(before).isNull() for v in VALUES}
    marked = versions.select("id", "version", "file_id", *[c.alias(f"new_{v}") for v, c in changed.items()])
    origins = [F.max(F.when(F.col(f"new_{v}"), F.struct("version", "file_id")))["file_id"].alias(f"{v}_file") for v in VALUES]
    return marked.groupBy("id").agg(*origins)


def missing_students(files: DataFrame, student_records: DataFrame, merged: DataFrame, applied: DataFrame) -> DataFrame:
    """Students that some record names but the merged table lacks: ``(id, mentions, file_id, pos, cause)``.

    A record names a student when it is a whole JSON object with an integer id,
    whatever else is wrong with it or its file.  ``mentions`` counts such
    records; ``file_id`` and ``pos`` are those of the one produced last (ties:
    received later, larger file, later in the file).  Its ``cause`` is
    'delivery' when the delivery is not among ``applied``, else 'record' when it
    fails the record rules, else 'copy': it only stands in a later copy of a file.
    """
    return missing_among(files, checked_records(student_records, None, STUDENT_KEYS), merged, applied)


def missing_among(files: DataFrame, checked: DataFrame, merged: DataFrame, applied: DataFrame) -> DataFrame:
    """``missing_students`` for a caller that has all student records checked already (``records.checked_records``)."""
    named = checked.where(F.col("is_object") & F.col("id").isNotNull())
    mentions = named.select("file_id", "pos", "id", (F.size("reasons") > 0).alias("bad"))
    missing = mentions.join(merged.select(F.col("id").cast("long").alias("id")), "id", "left_anti")
    sent = files.where("kind = 'students'").select("file_id", "delivery_id", "sent_at", "received_at")
    latest = missing.join(sent, "file_id").groupBy("id").agg(
        F.count("*").alias("mentions"), F.max(F.struct("sent_at", "received_at", "file_id", "pos", "delivery_id", "bad")).alias("last")
    ).select("id", "mentions", "last.*")
    loaded = applied.select("delivery_id", F.lit(True).alias("loaded"))
    cause = F.when(F.col("loaded").isNull(), "delivery").when(F.col("bad"), "record").otherwise("copy")
    return latest.join(loaded, "delivery_id", "left").select("id", "mentions", "file_id", "pos", cause.alias("cause"))
