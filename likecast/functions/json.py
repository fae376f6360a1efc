"""Column expressions over Spark's VARIANT type for strict JSON decoding.

JSON text is parsed once per line into a VARIANT; these helpers check the JSON
type of a value and convert numbers the way the post model expects. They are
plain Catalyst expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
INT_MIN = -2147483648


def json_type(v: Column) -> Column:
    """The JSON type name of a variant value: STRING, BIGINT, DOUBLE, DECIMAL(p,s),
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; SQL null when absent."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_json_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(
        t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL"),
        F.lit(False),
    )


def is_json_boolean(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("BOOLEAN"), F.lit(False))


def is_json_array(v: Column) -> Column:
    """Whether the value is a JSON array; a cast, so the element types are never inspected."""
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def json_string(v: Column) -> Column:
    """The unescaped text of a JSON string, null for any other type."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def clamp_int(d: Column) -> Column:
    """A double truncated toward zero and clamped to the INT range."""
    return F.greatest(F.least(d, F.lit(float(INT_MAX))), F.lit(float(INT_MIN))).cast("int")


def json_int(v: Column) -> Column:
    """A JSON number as INT: truncated toward zero and clamped to the INT range.

    The value is read as a double, clamped, then cast; the cast truncates. Non-numbers give null.
    """
    d = F.try_variant_get(v, "$", "double")
    clamped = F.greatest(F.least(d, F.lit(float(INT_MAX))), F.lit(float(INT_MIN)))
    return F.when(is_json_number(v), clamped.cast("int"))
