"""Records of JSON files on disk, each file being one JSON array of objects.

A document is read whole and parsed by Spark's JSON parser with a declared
schema, so many documents are read in parallel.  A document that is not one
well-formed JSON array gives a single record without text, which makes its
file unreadable to every later check; its other elements are never used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roomledger.functions.json_values import json_type
from roomledger.settings import stored

_END = "end of document"
# Strings, which are kept, or white space between values.
_OUTSIDE_STRINGS = r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+'
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def read_documents(spark: SparkSession, *paths: str) -> DataFrame:
    """``(source, value)`` for every file under ``paths``, with the partition columns of their folders."""
    found = spark.read.text(list(paths), wholetext=True)
    return found.withColumn("source", F.col("_metadata.file_path"))


def read_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The objects of all JSON array documents under ``path`` as rows of a declared schema.

    A number declared as a string keeps its text.  Spark's multi-line mode fetches
    each such text from the file anew, which reads a document hundreds of times
    over.  So a document is read as one line instead: the character that would
    end it never stands in JSON.
    """
    return spark.read.schema(schema).option("lineSep", "\0").json(path)


def _whole_array(document: str) -> Column:
    """The elements of a document as VARIANT values; NULL unless it is one array and no more.

    The parser stops where the first value ends; a second value put behind the
    document shows that it read all of it.
    """
    marked = F.from_json(F.concat(F.lit("["), document, F.lit(f',["{_END}"]]')), "array<array<variant>>", _STRICT)
    # The filter passes the parsed value on, so that the document is parsed once.
    ended = F.filter(F.array(marked), lambda m: (F.size(m) == 2) & (F.try_variant_get(F.get(F.get(m, F.lit(1)), F.lit(0)), "$", "string") == _END))
    return F.get(F.get(ended, F.lit(0)), F.lit(0))


def document_records(documents: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns, ``pos`` and ``record``, the JSON text of each element, for ``documents (value)``.

    An array without elements gives no rows.
    """
    whole = F.coalesce(_whole_array("value"), F.array(F.lit(None).cast("variant")))
    elements = documents.select(*keep, F.posexplode(whole).alias("pos", "element"))
    return elements.select(*keep, "pos", F.when(F.col("element").isNotNull(), F.to_json("element")).alias("record"))


def document_values(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    """Every value of every object in the documents under ``folder``: ``keep``, ``pos``, ``key``, ``json_type``, ``value``.

    ``keep`` names partition columns of the folder.  ``value`` is the decoded
    text of a string, 'true' or 'false', null for null, and otherwise the JSON
    text as written, without white space outside strings.  Of a repeated key the
    last value counts.  Only documents that are arrays of objects give rows.

    Parsing turns numbers into values, so their text is read a second time with
    Spark's JSON reader, which keeps it in columns declared as strings.
    """
    parsed = read_documents(spark, folder).select("source", *keep, _whole_array("value").alias("elements"))
    sound = parsed.where(F.forall("elements", lambda e: F.schema_of_variant(e).startswith("OBJECT")))
    objects = sound.select("source", *keep, F.posexplode("elements").alias("pos", "element"))
    values = objects.select("source", *keep, "pos", F.explode(F.col("element").cast("map<string,variant>")).alias("key", "item"))
    values = stored(values.select("source", *keep, "pos", "key", json_type(F.col("item")).alias("json_type"), F.try_variant_get("item", "$", "string").alias("text")), "json-values")
    as_written = F.col("json_type").isin("number", "array", "object")
    names = [r.key for r in values.where(as_written).select("key").distinct().collect()]  # no more than a table has columns
    texts = _texts_as_written(spark, folder, names)
    found = values.join(texts, ["source", "pos", "key"], "left")
    value = F.when(as_written, F.col("written")).when(F.col("json_type") != "null", F.col("text"))
    return found.select(*keep, "pos", "key", "json_type", value.alias("value"))


def _texts_as_written(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """``(source, pos, key, written)``: the JSON text of the values of some keys."""
    rounds: list[dict[str, str]] = []  # keys that differ only in case cannot be columns of one table
    for name in sorted(names):
        next((r for r in rounds if name.lower() not in r), rounds.append({}) or rounds[-1])[name.lower()] = name
    found = spark.createDataFrame([], "source string, pos int, key string, written string")
    for columns in (list(r.values()) for r in rounds if r):
        schema = StructType([StructField(c, StringType()) for c in columns])
        # A document is read by one task, in order, so row numbers within it follow from the ids.
        rows = read_rows(spark, folder, schema).select(
            F.col("_metadata.file_path").alias("source"), F.monotonically_increasing_id().alias("_row"),
            F.array(*[F.struct(F.lit(c).alias("key"), F.col(f"`{c.replace('`', '``')}`").alias("written")) for c in columns]).alias("_values"),
        )
        rows = stored(rows, "json-texts")
        placed = rows.join(rows.groupBy("source").agg(F.min("_row").alias("_first")), "source")
        texts = placed.select("source", (F.col("_row") - F.col("_first")).cast("int").alias("pos"), F.inline("_values"))
        found = found.unionByName(texts.where("written is not null").withColumn("written", F.regexp_replace("written", _OUTSIDE_STRINGS, "$1")))
    return found
