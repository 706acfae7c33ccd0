"""Typed access to parsed JSON documents held as VARIANT values.

An absent key and an explicit JSON null differ on a VARIANT: the first reads
as SQL null, the second as a variant null. Value getters return null for a
value of the wrong type instead of coercing it (a number sent as text stays
null), which plain casts would not do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names a VARIANT reports for JSON numbers; decimals carry their precision.
_INTEGRAL_OR_FLOAT = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _numeric(type_name: Column) -> Column:
    return type_name.isin(*_INTEGRAL_OR_FLOAT) | type_name.startswith("DECIMAL")


def parse_object(body: Column) -> Column:
    """The body as a VARIANT when it is one well-formed JSON object, else null.

    The parser stops after the first complete value, so the body is read as the
    first of two array elements: text after the object breaks the array.
    """
    pair = F.array(F.try_parse_json(F.concat(F.lit("["), body, F.lit(",null]"))))
    alone = lambda v: F.try_variant_get(v, "$[1]", "variant").isNotNull() & F.try_variant_get(
        v, "$[2]", "variant").isNull()
    first = F.transform(pair, lambda v: F.when(alone(v), F.try_variant_get(v, "$[0]", "variant")))
    return F.when(body.rlike(r"^\s*\{"), F.get(first, 0))


def node(v: Column, path: str) -> Column:
    """The value at ``path``: SQL null when absent, a variant null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def has(v: Column, path: str) -> Column:
    """True when ``path`` exists, whatever its value, explicit null included."""
    return node(v, path).isNotNull()


def is_number(v: Column, path: str) -> Column:
    """True when ``path`` holds a non-null JSON number."""
    return F.coalesce(_numeric(F.schema_of_variant(node(v, path))), F.lit(False))


def number(v: Column, path: str) -> Column:
    """The number at ``path`` as DOUBLE; null when absent, null or not a number."""
    x = node(v, path)
    return F.when(_numeric(F.schema_of_variant(x)), F.try_variant_get(x, "$", "double"))


def whole(v: Column, path: str, type_name: str = "int") -> Column:
    """The number at ``path`` as an integer type when it is whole, else null."""
    x = node(v, path)
    d = F.try_variant_get(x, "$", "double")
    return F.when(_numeric(F.schema_of_variant(x)) & (d == F.floor(d)),
                  F.try_variant_get(x, "$", type_name))


def epoch(v: Column, path: str) -> Column:
    """Epoch seconds at ``path`` as BIGINT; null when absent, null or not a number."""
    x = node(v, path)
    return F.when(_numeric(F.schema_of_variant(x)), F.try_variant_get(x, "$", "bigint"))


def text(v: Column, path: str) -> Column:
    """The JSON string at ``path``; null when absent, null or not a string."""
    x = node(v, path)
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def array(v: Column, path: str) -> Column:
    """The JSON array at ``path`` as ARRAY<VARIANT>; null when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")
