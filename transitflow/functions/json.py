"""Helpers for reading feed JSON whose leaves may be quoted strings or bare numbers.

Every leaf is declared as a string (Spark keeps a bare number's text for a string
field) and converted with ``try_cast``, so text that does not convert becomes null
instead of failing the batch. A field that may hold one object or a list of them is
read as raw text first and parsed again with an array schema, which wraps a lone
object into a one-element array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType


def leaf_struct(*names: str, **nested: DataType) -> StructType:
    """Struct of string leaves, plus named fields of other types (usually raw ``string``)."""
    fields = [StructField(n, StringType(), True) for n in names]
    fields += [StructField(n, t, True) for n, t in nested.items()]
    return StructType(fields)


def lenient_array(raw: Column, element: StructType) -> Column:
    """Parse raw JSON text holding an object or a list of objects into an array (null if neither)."""
    return F.from_json(raw, ArrayType(element))


def shape_of(raw: Column) -> Column:
    """'{' for an object, '[' for a list, as the first non-blank character of raw JSON text."""
    return F.substring(F.ltrim(raw), 1, 1)


def to_int(c: Column) -> Column:
    return c.try_cast("int")


def to_double(c: Column) -> Column:
    return c.try_cast("double")


def to_bool(c: Column) -> Column:
    """'true' / 'false' in any case; anything else is null (so the text 'false' is false)."""
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False)).otherwise(F.lit(None).cast("boolean"))
