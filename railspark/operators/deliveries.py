"""Tables delivered as text, turned into typed columns without guessing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# How a value of each type must read.
FORMS = {
    "bigint": "^[+-]?[0-9]+$",
    "int": "^[+-]?[0-9]+$",
    "date": "^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp_ntz": "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$",
    "string": "(?s).*",
}


def _given(column: str) -> Column:
    """The text without spaces at its ends; NULL if nothing is left."""
    return F.nullif(F.trim(F.col(column)), F.lit(""))


def _typed(column: str, kind: str) -> Column:
    return F.when(_given(column).rlike(FORMS[kind]), _given(column).try_cast(kind))


def read_delivery(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` with the columns of ``schema`` cast from text to their types, and
    ``misfits``, the names of the columns whose values don't fit, in order.

    A value fits if it has the form of its type (``FORMS``) and names an existing
    number in range, day or minute. Others become NULL. Missing and blank values
    are NULL and no misfits. Columns outside ``schema`` stay as they are.
    """
    typed = {f.name: _typed(f.name, f.dataType.simpleString()) for f in schema.fields}
    misfits = F.array_compact(F.array(*[F.when(_given(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in typed.items()]))
    others = [c for c in rows.columns if c not in typed]
    return rows.select(*others, *[value.alias(c) for c, value in typed.items()], misfits.alias("misfits"))


def misfit_values(rows: DataFrame, schema: StructType, id_col: str) -> DataFrame:
    """``id_col, column_name, delivered``: one row per value of ``rows`` that doesn't fit."""
    texts = F.create_map(*[x for f in schema.fields for x in (F.lit(f.name), F.col(f.name))]).alias("texts")
    judged = read_delivery(rows.withColumn("texts", texts), schema)
    each = judged.select(id_col, "texts", F.explode("misfits").alias("column_name"))
    return each.select(id_col, "column_name", F.element_at("texts", F.col("column_name")).alias("delivered"))
