"""Read the typed raw extracts from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import RAW, text_limit


def conform(df: DataFrame, schema, table: str | None = None) -> DataFrame:
    """Give a table exactly its declared columns, in order and with their types.

    With ``table`` (a raw table name) text longer than the column's declared
    length fails the job, as an insert into the declared table would.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if table is not None and f.dataType.simpleString() == "string":
            limit = text_limit(table, f.name)
            c = F.when(F.length(c) > limit, F.raise_error(
                F.concat(F.lit(f"{table}.{f.name} longer than {limit}: "), F.col(f.name)))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table ``<source_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw extract table conformed to its declared schema."""
    return conform(read_table(spark, source_dir, name), RAW[name])


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in RAW}
