"""Clean-up of values left behind by earlier imports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Text markers that earlier imports wrote for missing values.
MISSING_MARKERS = ("None", "nan")


def normalize_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn missing-value markers into nulls: whole-value 'None' / 'nan' strings and NaN doubles.

    Case-sensitive and untrimmed, so anything else is left alone; applying it twice is
    the same as once.
    """
    targets = set(columns or df.columns)
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in targets and isinstance(field.dataType, StringType):
            c = F.when(c.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(c)
        elif field.name in targets and isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c)
        out.append(c.alias(field.name))
    return df.select(*out)
