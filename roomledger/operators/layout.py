"""Storing rooms and students laid out by their join key.

Students are bucketed and sorted by room, rooms by id, with the same number of
buckets.  A room's students then lie in one bucket, next to the room's row in
the matching bucket of the rooms table, so grouping students by room and
joining them to rooms needs no shuffle at all: the counterpart, on a cluster,
of an index on the students' room column.  The layout changes speed only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``df`` as the table ``table`` at ``path``, bucketed and sorted by ``key``.

    Rows are dealt out by key first, in the way that buckets are, so each bucket
    is one file from one task.
    """
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def bucketed_pair(
    spark: SparkSession,
    rooms: DataFrame,
    students: DataFrame,
    folder: str,
    buckets: int,
    prefix: str = "bucketed",
) -> tuple[DataFrame, DataFrame]:
    """Both tables stored by join key under ``folder``; returns the stored tables."""
    stored_rooms = write_bucketed(rooms, f"{prefix}_rooms", "id", buckets, f"{folder}/rooms")
    stored_students = write_bucketed(students, f"{prefix}_students", "room", buckets, f"{folder}/students")
    return stored_rooms, stored_students
