"""Order-independent content fingerprints of tables.

Each row is rendered as canonical text, hashed with MD5, and the integer
values of the first 15 hexadecimal digits are summed as a decimal. The sum
commutes, so the result does not depend on row order or partitioning, and a
partial sum per partition is all that crosses the network.

Text form of a row: values joined by '|'; null as '\\N'; integers in decimal;
doubles rounded half-even to 6 decimals in plain notation ('-0.000000' is
written '0.000000'); dates as YYYY-MM-DD; timestamps as
YYYY-MM-DD HH:MM:SS.ffffff in UTC; text as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .names import col as qcol

NULL_TEXT = "\\N"
HEX_DIGITS = 15


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Canonical text of one value of the given type (null stays null)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.bround(c.cast("double"), 6).cast(T.DecimalType(38, 6)).cast("string")
    if isinstance(dtype, T.DecimalType):
        return F.bround(c, 6).cast(T.DecimalType(38, 6)).cast("string")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, T.ArrayType):
        return F.to_json(c)
    return c.cast("string")


def row_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The canonical '|'-joined text of each row over the given columns."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns or list(fields)
    parts = [F.coalesce(value_text(qcol(n), fields[n]), F.lit(NULL_TEXT)) for n in names]
    return F.concat_ws("|", *parts)


def row_hash_value(text: Column) -> Column:
    """Integer value of the first 15 hex digits of the text's MD5, as decimal(38,0)."""
    prefix = F.substring(F.md5(F.encode(text, "UTF-8")), 1, HEX_DIGITS)
    return F.conv(prefix, 16, 10).cast(T.DecimalType(38, 0))


def fingerprint_columns(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    """Aggregate expressions: row count and fingerprint text."""
    h = row_hash_value(row_text(df, columns))
    return [F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(h), F.lit(0).cast(T.DecimalType(38, 0))).cast("string").alias("fingerprint")]
