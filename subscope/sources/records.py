"""Delimited text files whose fields may hold separators, quotes and line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Receives the text of a record with too few or too many fields.
BROKEN = "_broken_record"


def read_records(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Read files with a header line; return typed rows and ``(record)`` text of broken ones.

    Fields with a separator, quote or line break stand in double quotes, with inner
    quotes doubled.  Empty and blank fields are null, and other text is kept as it is.
    A record is broken if its number of fields differs from the schema's or a field is
    not of its column's type.  ``sep`` is a tab for tab-separated files."""
    text = [T.StructField(field.name, T.StringType()) for field in schema]
    records = (
        spark.read.schema(T.StructType([*text, T.StructField(BROKEN, T.StringType())]))
        .options(header=True, sep=sep, quote='"', escape='"', multiLine=True, columnNameOfCorruptRecord=BROKEN)
        .csv(path)
    )
    fields = records.select(
        BROKEN, *(F.when(~F.col(field.name).rlike(r"^\s*$"), F.col(field.name)).alias(field.name) for field in schema)
    )
    typed = [F.col(field.name).try_cast(field.dataType) for field in schema]
    readable = F.col(BROKEN).isNull()
    for field, value in zip(schema, typed):
        readable = readable & (F.col(field.name).isNull() | value.isNotNull())
    rows = fields.where(readable).select(*(value.alias(field.name) for field, value in zip(schema, typed)))
    as_text = F.to_csv(F.struct(*schema.names), {"sep": sep, "escape": '"'})
    return rows, fields.where(~readable).select(F.coalesce(BROKEN, as_text).alias("record"))
