"""Coercion of stage file text fields to sink column types.

A field converts when it is null (an empty field), or when its exact text is
a value of the target type: surrounding spaces are not allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_WHOLE = r"^[+-]?\d+(\.0*)?$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def to_double(c: Column) -> Column:
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def to_int(c: Column, type_name: str = "int") -> Column:
    """Whole numbers, written '270' or '270.0'; '270.5' does not convert."""
    digits = F.regexp_extract(c, r"^([+-]?\d+)", 1)
    return F.when(c.rlike(_WHOLE), digits.try_cast(type_name))


def to_date(c: Column) -> Column:
    """A real calendar date written 'yyyy-MM-dd'."""
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def to_type(c: Column, data_type: T.DataType) -> Column:
    """Coerce text to ``data_type``; null where the text does not convert."""
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.DoubleType):
        return to_double(c)
    if isinstance(data_type, T.IntegerType):
        return to_int(c, "int")
    if isinstance(data_type, T.LongType):
        return to_int(c, "bigint")
    if isinstance(data_type, T.DateType):
        return to_date(c)
    raise ValueError(f"no text conversion to {data_type.simpleString()}")


def failed(raw: Column, typed: Column) -> Column:
    """True when a non-empty field did not convert."""
    return raw.isNotNull() & typed.isNull()
