"""Column expressions that classify and coerce JSON values held as VARIANT.

Each received record is the JSON text of one element of a file's top-level
array.  Parsing it as ``[<record>]`` and requiring exactly one element makes the
check strict: trailing text after the value, or two values in one record, make
the wrapped array malformed.  The single element is then bound by key name.

Requires ``spark.sql.variant.allowDuplicateKeys=true`` (see
``roomledger.settings.enable_json_rules``) so that a repeated key keeps its
last value instead of failing the parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's own white space (RFC 8259): space, tab, line feed, carriage return.
_JSON_SPACE = "[ \\t\\n\\r]*"

# An integer written as text: optional sign, digits, optionally a point followed
# only by zeros, with surrounding white space allowed.  Group 1 is the integer.
_INTEGER_TEXT = r"(?U)^[\s\x{1C}-\x{1F}]*([+-]?[0-9]+)(?:\.0+)?[\s\x{1C}-\x{1F}]*$"

# The canonical text Spark gives an integral JSON number (7, 7.0 or 7E0 alike).
_INTEGER_NUMBER = r"^([+-]?[0-9]+)(?:\.0+)?$"

_END_MARK = "end of record"


def wrapped_parse(record: Column) -> Column:
    """An array of the record and an end mark parsed as VARIANT, or NULL when that is not well-formed JSON.

    The parser stops at the array's first closing bracket; the mark shows that
    it has read the whole record.
    """
    return F.try_parse_json(F.concat(F.lit("["), record, F.lit(f',"{_END_MARK}"]')))


def single_element(wrapped: Column) -> Column:
    """The record of a parsed array; NULL when it was not exactly one element, read to its end."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    mark, more = F.try_variant_get(wrapped, "$[1]", "string"), F.try_variant_get(wrapped, "$[2]", "variant")
    return F.when((mark == _END_MARK) & more.isNull(), first)


def is_object_record(record: Column, element: Column) -> Column:
    """True when the record is exactly one JSON object (white space allowed around it)."""
    return element.isNotNull() & record.rlike("^" + _JSON_SPACE + "\\{")


def field(obj: Column, key: str) -> Column:
    """The value of ``key`` (case-sensitive) as VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: string, number, boolean, null, array or object."""
    return type_name(value, F.schema_of_variant(value))


def type_name(value: Column, schema: Column) -> Column:
    """``json_type`` from the value's precomputed ``schema_of_variant``."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def string_value(value: Column) -> Column:
    """Decoded text of a JSON string; NULL for any other type."""
    return F.when(json_type(value) == "string", F.try_variant_get(value, "$", "string"))


def integer_value(value: Column) -> Column:
    """The 64-bit integer a JSON value stands for under the lenient integer rule, else NULL.

    Accepted: a JSON number with an integral value (7, 7.0) and a string that,
    trimmed, is an optional sign and digits, optionally followed by a point and
    zeros ("7", " 7 ", "-7", "7.00").  Booleans, nulls, lists, objects, other
    strings and values beyond 64 bits give NULL.
    """
    kind = json_type(value)
    text = F.try_variant_get(value, "$", "string")
    digits = (
        F.when(kind == "string", F.regexp_extract(text, _INTEGER_TEXT, 1))
        .when(kind == "number", F.regexp_extract(text, _INTEGER_NUMBER, 1))
    )
    # A number written with an exponent (1e10, 1.5E1) is held as a double; it is
    # an integer when it has no fractional part and lies inside 64 bits.
    as_double = F.try_variant_get(value, "$", "double")
    from_double = F.when(
        (F.schema_of_variant(value) == "DOUBLE")
        & (as_double == F.floor(as_double))
        & (F.abs(as_double) < F.lit(9.223372036854775807e18)),
        as_double.cast("bigint"),
    )
    return F.coalesce(F.when(digits != "", digits.try_cast("bigint")), from_double)


def number_form(value: Column) -> Column:
    """How an accepted integer was written: number, number_point, string or string_point.

    JSON numbers written without point or exponent are held as integers; any
    other integral number (7.0, 7e0) is held as a decimal or double.
    """
    kind = json_type(value)
    schema = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "string", F.when(text.contains("."), "string_point").otherwise("string"))
        .when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "number")
        .when(kind == "number", "number_point")
    )


# A JSON number held as a double prints with an exponent (1.0E10) or a point.
_DOUBLE_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?(E[+-]?[0-9]+)?$"


def integer_digits(kind: Column, text: Column) -> Column:
    """The sign and digits of a value written as an integer, else NULL or empty, from its JSON type and text."""
    return (
        F.when(kind == "string", F.regexp_extract(text, _INTEGER_TEXT, 1))
        .when(kind == "number", F.regexp_extract(text, _INTEGER_NUMBER, 1))
    )


def integer_from(kind: Column, text: Column, value: Column, digits: Column) -> Column:
    """``integer_value`` from a value's precomputed JSON type, text and ``integer_digits``."""
    as_double = F.try_variant_get(value, "$", "double")
    from_double = F.when(
        (kind == "number")
        & text.contains("E")
        & (as_double == F.floor(as_double))
        & (F.abs(as_double) < F.lit(9.223372036854775807e18)),
        as_double.cast("bigint"),
    )
    return F.coalesce(F.when(digits != "", digits.try_cast("bigint")), from_double)
