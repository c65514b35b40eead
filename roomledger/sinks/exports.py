"""Report outputs: JSON and XML written by Spark's own writers, and read back.

Values are written the way the reports have always shown them: decimals as
text with their scale ('12.10'), dates as ISO text, booleans in XML as 'True'
and 'False', and nulls kept (JSON null, XML 'None').  Each output is a folder
of part files written in parallel, and every part is a complete document: a JSON
array of objects, or an XML document.  A top-k report is one partition already
and so gives one document.  With rewriting off, an existing output is left alone
and the report is not computed for it at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, StructField, StructType, StringType, TimestampType

from roomledger.sources import json_files

XML_DECLARATION = "version='1.0' encoding='UTF-8'"
XML_INDENT = "  "
XML_NULL = "None"

# Element names accepted for XML columns: what XML allows, without colons and
# without names that start with 'xml' in any case.
_NAME_START = "A-Z_a-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\U00010000-\U000EFFFF"
_XML_NAME = re.compile(rf"(?![Xx][Mm][Ll])[{_NAME_START}][{_NAME_START}.0-9\u00B7\u0300-\u036F\u203F\u2040-]*")

# Spark marks attributes and the text of an element by column names.  No column
# can be named like this, so all of them become elements.
_XML_MARKS = {"attributePrefix": "@", "valueTag": "@text"}


def _text_values(df: DataFrame, booleans_as_words: bool) -> DataFrame:
    """Decimals, dates and timestamps as text; booleans as True/False when asked."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DecimalType, DateType, TimestampType)):
            c = c.cast("string")
        elif isinstance(f.dataType, BooleanType) and booleans_as_words:
            c = F.when(c, "True").when(~c, "False")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def check_column_names(df: DataFrame, xml: bool = False) -> None:
    """Refuse results whose column names repeat or, for XML, are not element names."""
    names = df.columns
    if not names:
        raise ValueError("the result has no columns")
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"repeated column names: {repeated}; give each column its own alias")
    if xml:
        bad = [n for n in names if not _XML_NAME.fullmatch(n)]
        if bad:
            raise ValueError(f"column names that are not XML element names: {bad}; alias them")


def write_json(df: DataFrame, path: str, rewrite: bool = True) -> int | None:
    """JSON array documents under ``path``, one for each partition: decimals as text, nulls written as null.

    An empty result gives one empty array.  Returns the number of rows written,
    or None where an existing output was left alone.
    """
    check_column_names(df)
    if not rewrite and _exists(df.sparkSession, path):
        return None

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = "["
        for batch in batches:
            lines = []
            for row in batch.column(0).to_pylist():
                lines.append(mark + row)
                mark = ","
            yield pa.RecordBatch.from_pydict({"value": pa.array(lines, pa.string())})
        yield pa.RecordBatch.from_pydict({"value": pa.array(["[]" if mark == "[" else "]"], pa.string())})

    written = Observation()
    counted = _text_values(df, booleans_as_words=False).observe(written, F.count(F.lit(1)).alias("rows"))
    rows = counted.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))
    rows.mapInArrow(arrays, "value string").write.mode("overwrite").text(path)
    count = written.get.get("rows", 0)
    if not count:
        # A plan that Spark knows to be empty runs no task that could write the brackets.
        df.sparkSession.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return count


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A JSON export read back with a declared schema."""
    return json_files.read_rows(spark, path, schema)


def write_xml(
    df: DataFrame,
    path: str,
    name: str,
    row_tag: str = "record",
    rewrite: bool = True,
    single_document: bool = False,
) -> int | None:
    """XML under ``path``: root ``_<name>``, one ``row_tag`` element per row, one child per column.

    Every part file is a complete document.  ``single_document`` writes one
    document with the rows in result order; it moves the whole result through
    one task, so it is meant for bounded results such as top-k reports.  An
    empty result gives the root element alone.  Returns the number of rows
    written, or None where an existing output was left alone.
    """
    check_column_names(df, xml=True)
    root = f"_{name}"
    spark = df.sparkSession
    if not rewrite and _exists(spark, path):
        return None
    written = Observation()
    out = _text_values(df, booleans_as_words=True).observe(written, F.count(F.lit(1)).alias("rows"))
    if single_document:
        out = out.coalesce(1)
    out.write.mode("overwrite").format("xml").options(
        rootTag=root, rowTag=row_tag, declaration=XML_DECLARATION, indent=XML_INDENT, nullValue=XML_NULL, **_XML_MARKS
    ).save(path)
    count = written.get.get("rows", 0)
    if not count:
        doc = f"<?xml {XML_DECLARATION}?>\n<{root}/>"
        spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return count


def read_xml_elements(spark: SparkSession, path: str, columns: list[str], row_tag: str = "record") -> DataFrame:
    """The children of every row element: (row_number, tag, text).

    row_number is the 1-based position of the row element in its document
    (each part file is a complete document).  The parser restores escaped
    characters and keeps surrounding spaces.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    rows = (
        spark.read.format("xml")
        .options(rowTag=row_tag, ignoreSurroundingSpaces="false", **_XML_MARKS)
        .schema(schema)
        .load(path)
        .withColumn("_file", F.input_file_name())
        .withColumn("_order", F.monotonically_increasing_id())
    )
    in_file = Window.partitionBy("_file").orderBy("_order")
    numbered = rows.withColumn("row_number", F.row_number().over(in_file).cast("int"))
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("tag"), F.coalesce(F.col(f"`{c}`"), F.lit("")).alias("text")) for c in columns])
    )
    return numbered.select("row_number", stacked.alias("x")).select("row_number", "x.tag", "x.text")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
