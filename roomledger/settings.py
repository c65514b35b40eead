"""Defaults shared by the jobs, and session settings the JSON rules rely on."""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Report date used by the packaged jobs when the caller gives none: the first
# day after the last delivery window of the shipped data set.
DEFAULT_AS_OF = _dt.date(2026, 7, 1)

# Column limits of the stored tables (VARCHAR lengths of the relational schema).
ROOM_NAME_LIMIT = 20
STUDENT_NAME_LIMIT = 30

# A file counts as late when it arrives more than this many hours after its
# delivery was produced.
LATE_AFTER_HOURS = 48

# A loaded student counts as stale when no delivery produced in this many days
# before the report date names them.
STALE_AFTER_DAYS = 90

# Keys, in the order a by-position reader expects them.
ROOM_KEYS = ("id", "name")
STUDENT_KEYS = ("birthday", "id", "name", "room", "sex")


def enable_json_rules(spark: SparkSession) -> None:
    """Let VARIANT parsing accept repeated object keys (the last one wins).

    JSON text with a repeated key is still well-formed; without this setting
    ``try_parse_json`` would treat such a record as malformed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def tables_home(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """The lasting folder for the tables that jobs keep for ``data_dir``.

    It is the same on every run, so a later job finds what an earlier one wrote.
    It lies under the session setting ``roomledger.home``, or under the shared
    checkpoint folder where that is unset.
    """
    base = spark.conf.get("roomledger.home", None) or _shared_folder(spark)
    return f"{base.rstrip('/')}/roomledger-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}/{purpose}"


def _shared_folder(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return base


def shared_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for tables and outputs written by a job.

    It lies under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), never on a machine-local path, so that
    executors and later jobs can read what was written there.
    """
    return f"{_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


#: Lets Spark delete the shuffle files of a query when it ends, not when the driver next collects garbage.
_CLEAN = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written by ``stored`` in this run, by the DataFrame that reads them.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder, and read back from there.

    Used where a plan reuses an expensive intermediate result: the result is
    computed a single time, survives the loss of executors, and later plans
    start from the stored table instead of the whole lineage.  What the query
    shuffled is deleted as soon as the table is written.
    """
    spark, path = df.sparkSession, shared_workspace(df.sparkSession, purpose)
    before = spark.conf.get(_CLEAN, "false")
    spark.conf.set(_CLEAN, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN, before)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the folders behind tables that ``stored`` returned, once nothing will read them again.

    Any other DataFrame is left alone: only folders made in this run go.
    """
    for table in tables:
        path = _written.pop(table, None)
        if path:
            jvm, context = table.sparkSession._jvm, table.sparkSession.sparkContext
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
