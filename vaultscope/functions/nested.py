"""Nested rows as long tables of named numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBERS = "array<struct<name:string,value:decimal(38,0)>>"


def _numbers(value: Column, kind: T.DataType, name: Column) -> Column | None:
    """All numbers in a value of this type with their names, or None if it can hold none."""
    if isinstance(kind, T.NumericType):
        return F.array(F.struct(name.alias("name"), value.try_cast("decimal(38,0)").alias("value"))).cast(NUMBERS)
    if isinstance(kind, T.StructType):
        inner = [_numbers(value[f.name], f.dataType, F.concat_ws(".", name, F.lit(f.name))) for f in kind]
        inner = [part for part in inner if part is not None]
        return F.concat(*inner) if inner else None
    if isinstance(kind, T.ArrayType):
        held, inner, key = value, kind.elementType, None
    elif isinstance(kind, T.MapType):
        held, inner, key = F.map_entries(value), kind.valueType, "key"
    else:
        return None
    if _numbers(value, inner, name) is None:
        return None

    def each(x: Column, i: Column) -> Column:
        own = F.concat_ws(".", name, (i if key is None else x[key]).cast("string"))
        return _numbers(x if key is None else x["value"], inner, own)

    return F.coalesce(F.flatten(F.transform(held, each)), F.array().cast(NUMBERS))


def flatten_numbers(rows: DataFrame, key: str) -> DataFrame:
    """(key, name, value) for every number anywhere in a row that is not null.

    A name is the path of field names to the number, joined by dots; an element of a list adds
    its place from 0, one of a map its key.  The path follows the table's schema, so a number
    added at any depth appears by itself.
    """
    inner = [_numbers(F.col(f"`{f.name}`"), f.dataType, F.lit(f.name)) for f in rows.schema if f.name != key]
    inner = [part for part in inner if part is not None]
    held = F.concat(*inner) if inner else F.array().cast(NUMBERS)
    return rows.select(key, F.explode(held).alias("n")).select(key, "n.name", "n.value").filter(F.col("value").isNotNull())


def worked_out(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns whose values are worked out once for each row, however many later columns and filters use them.

    A column of ``withColumns`` is written out anew wherever a filter needs it, so steps that build on each other
    grow the plan with every step; the rows of a generator aren't.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))
