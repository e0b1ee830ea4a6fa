"""Delimited-text sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, *, all_text: bool = False, sep: str = ",", null_token: str | None = None
) -> DataFrame:
    """Read quoted delimited text with a header.

    With a ``schema`` no inference runs; ``all_text`` reads every field as text
    (keeping leading zeros); otherwise types are inferred, which costs an extra
    pass and should be avoided on large inputs. With ``null_token`` only that
    text reads as null, so empty text stays empty.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("sep", sep)
    if null_token is not None:
        reader = reader.option("nullValue", null_token).option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    elif not all_text:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, *, mode: str = "errorifexists", sep: str = ",", null_token: str | None = None) -> None:
    """Write a table as delimited text with a header, one file per partition.

    With ``null_token`` nulls are written as that text, keeping them apart from
    empty text.
    """
    w = df.write.mode(mode).option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
    if null_token is not None:
        w = w.option("nullValue", null_token).option("emptyValue", '""')
    w.csv(path)
