"""JSON text columns, read the way the report reads them.

The dimension tables keep JSON as text that may be malformed. The report
compares a compact re-serialisation J(x) of that text: SQL null and anything
that is not exactly one JSON value read as ``'null'``; object members and array
elements keep their stored order. All helpers stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
# Numeric text as a person would type it: optional sign, digits, optional
# fraction and exponent. Anything else (hex, 'n/a', 'NaN', '1.5d') is not a number.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_value(text: Column | str) -> Column:
    """Variant of the one JSON value in ``text``; SQL null when there is not exactly one.

    The parser ignores what follows a complete value, so the text is parsed both
    as an array element and as an object member: no text can close the one and
    the other early. White space around the value is allowed. A JSON null gives a
    variant null, not SQL null.
    """
    element = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), _col(text), F.lit("}")))
    alone = member.isNotNull() & F.try_variant_get(element, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(element, "$[0]", "variant"))


def json_text(text: Column | str) -> Column:
    """J(x): compact JSON keeping member order, or 'null' for SQL null and malformed text."""
    text = _col(text)
    value = json_value(text)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(text.rlike(r"^\s*[\[{]"), F.get_json_object(text, "$"))
        .otherwise(F.to_json(value))
    )


def json_class(text: Column | str) -> Column:
    """One of sql_null, malformed, json_null, empty_array or other."""
    text = _col(text)
    value = json_value(text)
    return (
        F.when(text.isNull(), F.lit("sql_null"))
        .when(value.isNull(), F.lit("malformed"))
        .when(F.is_variant_null(value), F.lit("json_null"))
        .when(F.to_json(value) == "[]", F.lit("empty_array"))
        .otherwise(F.lit("other"))
    )


def json_is_blank(text: Column | str) -> Column:
    """True when J(x) is 'null', '[]' or empty: no targeting, no flag. Never null."""
    value = json_value(text)
    return value.isNull() | F.is_variant_null(value) | (F.to_json(value) == "[]")


def is_numeric_schema(schema: Column) -> Column:
    return schema.isin(*_NUMERIC_SCHEMAS) | schema.startswith("DECIMAL")


def scalar_text(value: Column) -> Column:
    """A variant string as its text, a number as its JSON text, anything else null.

    A number has one text however it was written: decimals lose trailing zeros (``1.0``
    gives ``1``), and those with an exponent are doubles (``1e3`` gives ``1000.0``).
    """
    schema = F.schema_of_variant(value)
    return F.when(schema == "STRING", F.try_variant_get(value, "$", "string")).when(
        is_numeric_schema(schema), F.to_json(value)
    )


def member(value: Column, name: str) -> Column:
    """Variant of an object member; SQL null when missing or ``value`` is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def array_elements(value: Column) -> Column:
    """Elements of a JSON array as array<variant>; null for anything else."""
    return F.try_variant_get(value, "$", "array<variant>")


def text_or_null(value: Column) -> Column:
    """Record field as text: strings unquoted, other values as JSON text, null for null."""
    schema = F.schema_of_variant(value)
    return F.when(value.isNull() | (schema == "VOID"), F.lit(None).cast("string")).when(
        schema == "STRING", F.try_variant_get(value, "$", "string")
    ).otherwise(F.to_json(value))


def _numeric_double(value: Column) -> Column:
    """A JSON number, or numeric text after trimming, as double; else null."""
    schema = F.schema_of_variant(value)
    text = F.trim(F.try_variant_get(value, "$", "string"), F.lit(" \t\n\r"))
    return F.when(is_numeric_schema(schema), F.try_variant_get(value, "$", "double")).when(
        (schema == "STRING") & text.rlike(NUMERIC_TEXT), text.try_cast("double")
    )


def counter_or_zero(value: Column) -> Column:
    """A counter truncated toward zero; 0 when missing, null, empty, non-numeric or NaN."""
    schema = F.schema_of_variant(value)
    number = _numeric_double(value)
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) < F.lit(9.2e18))
    exact = F.when(schema == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    return F.coalesce(exact, F.when(finite, number.cast("bigint")), F.lit(0).cast("bigint"))


def double_or_null(value: Column) -> Column:
    """A number or numeric text as double; anything else null."""
    number = _numeric_double(value)
    return F.when(~F.isnan(number), number)


def integral_or_null(value: Column) -> Column:
    """A JSON number with no fractional part as bigint; anything else null."""
    schema = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    return (
        F.when(schema == "BIGINT", F.try_variant_get(value, "$", "bigint"))
        .when(
            is_numeric_schema(schema) & (number == F.floor(number)) & (F.abs(number) < F.lit(9.2e18)),
            number.cast("bigint"),
        )
    )
