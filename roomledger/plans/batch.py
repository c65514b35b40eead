"""The report batch: run every SQL file of the query folder and export each result.

The query folder is a table of (path, sql_text).  A batch runs the top-level
files whose name ends exactly in '.sql', in name order, each as Spark SQL over
the views ``rooms`` and ``students`` with the report date bound to the named
parameter ``:as_of``.  Every result is written as JSON or XML under the
query's name; the first failing query stops the batch and earlier outputs
stay.  Only the short list of query files and one summary row per query
reach the driver; every result is written by the executors.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from roomledger.sinks import exports

QUERY_FOLDER = "queries/"
_COMMAND = "org.apache.spark.sql.catalyst.plans.logical.Command"

SUMMARY_SCHEMA = StructType(
    [
        StructField("name", StringType(), False),
        StructField("rows", LongType(), False),
        StructField("columns", ArrayType(StringType(), False), False),
    ]
)


def query_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, sql_text)`` for every file that lies directly in ``folder``.

    The driver runs the few texts of such a folder, so the driver reads them.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for status in files.listStatus(path):
        if status.isFile():
            stream = files.open(status.getPath())
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            rows.append((QUERY_FOLDER + status.getPath().getName(), text))
    return spark.createDataFrame(rows, "path string, sql_text string")


def report_query_files(report_queries: DataFrame, folder: str = QUERY_FOLDER) -> DataFrame:
    """The files a batch runs: (path, name), name being the file name without '.sql'."""
    pattern = "(?s)^" + _regex_literal(folder) + r"([^/]*)\.sql\z"
    return report_queries.where(F.col("path").rlike(pattern)).select(
        "path", F.regexp_extract("path", pattern, 1).alias("name")
    )


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def register_tables(rooms: DataFrame, students: DataFrame) -> None:
    """Expose the tables to SQL as the views ``rooms`` and ``students``."""
    rooms.createOrReplaceTempView("rooms")
    students.createOrReplaceTempView("students")


def run_sql(spark: SparkSession, sql_text: str, as_of: _dt.date) -> DataFrame:
    """One report query over the registered views, ``:as_of`` bound to the report date.

    Raises ValueError when the statement returns no columns.
    """
    args = {"as_of": as_of} if ":as_of" in sql_text else None
    df = spark.sql(sql_text, args=args) if args else spark.sql(sql_text)
    if not df.columns:
        raise ValueError("the query returns no columns")
    return df


@dataclass(frozen=True)
class ExportOptions:
    output: str
    format: str = "json"
    row_tag: str = "record"
    rewrite: bool = True


def export(df: DataFrame, name: str, options: ExportOptions) -> int:
    """Write one result under ``<output>/<name>`` as JSON, or XML for any other format; its number of rows."""
    path = f"{options.output.rstrip('/')}/{name}"
    if options.format == "json":
        written = exports.write_json(df, path, rewrite=options.rewrite)
    else:
        written = exports.write_xml(df, path, name, row_tag=options.row_tag, rewrite=options.rewrite)
    return df.count() if written is None else written


def report_batch_export(
    spark: SparkSession,
    report_queries: DataFrame,
    rooms: DataFrame,
    students: DataFrame,
    as_of: _dt.date,
    options: ExportOptions,
) -> DataFrame:
    """Run and export every report query; one summary row per query: (name, rows, columns)."""
    register_tables(rooms, students)
    files = (
        report_query_files(report_queries)
        .join(report_queries.select("path", "sql_text"), "path")
        .orderBy("name")
        .select("name", "sql_text")
        .collect()
    )
    summary = []
    for row in files:
        result = run_sql(spark, row["sql_text"], as_of)
        summary.append((row["name"], export(result, row["name"], options), list(result.columns)))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def report_changes(
    spark: SparkSession, queries: DataFrame, before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame], as_of: _dt.date
) -> DataFrame:
    """Rows that occur more often in a report over one pair of tables than over another.

    ``before`` and ``after`` are rooms and students.  Columns: ``name`` of the
    report, ``cells`` (the row's values in column order as text), and how often
    the row occurs ``before`` and ``after``.
    """
    found = spark.createDataFrame([], "name string, cells array<string>, before long, after long")
    texts = report_query_files(queries).join(queries.select("path", "sql_text"), "path").orderBy("name").select("name", "sql_text").collect()
    for row in texts:
        sides = []
        for pair, counts in ((before, (1, 0)), (after, (0, 1))):
            register_tables(*pair)
            result = run_sql(spark, row.sql_text, as_of)
            cells = result.toDF(*[f"c{i}" for i in range(len(result.columns))]).select(F.array(*[F.col(f"c{i}").cast("string") for i in range(len(result.columns))]).alias("cells"))
            sides.append(cells.select("cells", *[F.lit(n).alias(side) for n, side in zip(counts, ("before", "after"), strict=True)]))
        counted = sides[0].unionByName(sides[1]).groupBy("cells").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        found = found.unionByName(counted.where("before <> after").select(F.lit(row.name).alias("name"), "cells", "before", "after"))
    return found


CHECK_SCHEMA = "name string, status string, reached boolean, message string"

#: Besides queries, the kinds of statement that change nothing outside their session.
_HARMLESS = re.compile(r"Show\w+|Describe\w+|ExplainCommand|SetCommand|CreateTempViewUsing")


def _only_reads(session: SparkSession, sql_text: str) -> bool:
    """Whether a statement leaves tables, files and other sessions as they are; raises if it cannot be parsed."""
    plan = session._jsparkSession.sessionState().sqlParser().parsePlan(sql_text)
    kind = plan.getClass().getSimpleName()
    if kind == "CreateViewCommand":
        return plan.viewType().toString() == "LocalTempView"
    command = session._jvm.java.lang.Class.forName(_COMMAND, True, plan.getClass().getClassLoader()).isInstance(plan)
    writes = command or re.search(r"^[^A-Za-z]*InsertInto", plan.treeString(), re.MULTILINE)
    return not writes or bool(_HARMLESS.fullmatch(kind))


def _tried(session: SparkSession, sql_text: str, as_of: _dt.date) -> tuple[str, str | None]:
    """Status and message of one query run to its last row, with every column computed."""
    if not _only_reads(session, sql_text):
        return "fails", "the statement would change more than its own session"
    args = {"as_of": as_of} if ":as_of" in sql_text else None
    result = session.sql(sql_text, args=args) if args else session.sql(sql_text)
    if not result.columns:
        return "no_columns", "the query returns no columns"
    result.toDF(*[f"c{i}" for i in range(len(result.columns))]).write.format("noop").mode("overwrite").save()
    try:
        exports.check_column_names(result, xml=True)
    except ValueError as error:
        return "bad_columns", str(error)
    return "ok", None


def check_queries(spark: SparkSession, queries: DataFrame, rooms: DataFrame, students: DataFrame, as_of: _dt.date) -> DataFrame:
    """Try every report query of a folder: ``(name, status, reached, message)``.

    ``status`` is 'fails', 'no_columns', 'bad_columns' (repeated names, or names
    that XML doesn't allow) or 'ok'.  ``reached`` tells whether a batch that
    stops at the first failure gets to the query.  Each query runs in a session
    of its own with default settings, so none sees what another one made.
    Statements that would write are not run and count as failing.  Nothing is
    exported.
    """
    shared = {name: f"{name}_{uuid.uuid4().hex}" for name in ("rooms", "students")}
    rooms.createGlobalTempView(shared["rooms"])
    students.createGlobalTempView(shared["students"])
    found, reached = [], True
    try:
        texts = report_query_files(queries).join(queries.select("path", "sql_text"), "path").select("name", "sql_text").collect()
        for row in sorted(texts, key=lambda r: r.name):
            session = spark.newSession()
            session.conf.set("spark.sql.ansi.enabled", "true")
            for name, view in shared.items():
                session.table(f"global_temp.{view}").createOrReplaceTempView(name)
            try:
                status, message = _tried(session, row.sql_text, as_of)
            except (PySparkException, Py4JJavaError) as error:
                status, message = "fails", str(error)
            found.append((row.name, status, reached, message))
            reached = reached and status == "ok"
    finally:
        for view in shared.values():
            spark.catalog.dropGlobalTempView(view)
    return spark.createDataFrame(found, CHECK_SCHEMA)
