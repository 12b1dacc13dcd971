"""Curated tables and exports.

Writers replace what they own: a whole table, one run's partition, or the latest export.
They return the table as read back from storage, so later steps start from the written
files rather than from the lineage that produced them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrites a Parquet table and returns it as read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A curated Parquet table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: str, clustered: bool = False) -> None:
    """Replaces only the partitions present in ``df``; all other partitions stay as they are.

    Rerunning with the same rows rewrites the same partitions, so the write is idempotent.
    Rows are clustered by the partition column first, so a partition isn't one small file per
    task; adaptive execution lets several tasks write a large one. ``clustered`` says that they are.
    """
    (
        (df if clustered else df.hint("rebalance", partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


#: Layout of exports: fields are quoted where needed, a quote inside a field is doubled, and white
#: space is part of a text.
_CSV = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_WRITE_CSV = {**_CSV, "nullValue": "", "emptyValue": '""'}
#: The null value is a character that no text holds, so that only a field without quotes is null.
_READ_CSV = {**_CSV, "nullValue": "\0", "emptyValue": "", "multiLine": True}


def export_csv(df: DataFrame, path: str, header: bool, compression: str = "none") -> None:
    """Overwrites a CSV export. A text that holds the delimiter, a quote or a line break is quoted, an
    empty text is a pair of quotes and a null is an empty field."""
    df.write.mode("overwrite").options(**_WRITE_CSV).option("header", header).csv(path, compression=compression)


def read_csv_export(
    spark: SparkSession, path: str | list[str], schema: StructType, header: bool, mode: str = "FAILFAST"
) -> DataFrame:
    """Reads exports written by ``export_csv`` back with their schema, every text unchanged."""
    return spark.read.schema(schema).options(**_READ_CSV).option("header", header).option("mode", mode).csv(path)


def publish_json(df: DataFrame, path: str) -> bool:
    """Overwrites a JSON export with ``df``, writing nulls explicitly.

    An empty ``df`` publishes nothing and leaves the previous export in place. Returns whether
    the export was replaced.
    """
    if df.isEmpty():
        return False
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return True


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
