"""Landing tables: the bike-share data as it arrives, one Parquet table per kind.

Every read declares its schema, so a changed file fails loudly instead of silently changing
types, and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.schemas import LANDING


def landing_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landing table, read with its declared schema."""
    return spark.read.schema(LANDING[name]).parquet(landing_path(tables_dir, name))


def landing_fingerprint(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A text that changes whenever a file of these tables is added, removed or rewritten. Only the
    list of files is read, with their sizes and times, not what is in them."""
    marks = []
    for name in names:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing_path(tables_dir, name))
        mark = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
        marks.append("{}:{}:{}".format(name, *files.agg(F.count("*"), mark).first()))
    return ",".join(marks)


def stream_landing(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One landing table as a file stream: every new file is read once.

    A table stored as a folder is watched as that folder. A table stored as a single file is
    watched through its parent folder, restricted to that file name.
    """
    path = landing_path(tables_dir, name)
    reader = spark.readStream.schema(LANDING[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def stream_folder(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder that receives Parquet files of one landing table's schema, as a stream."""
    reader = spark.readStream.schema(LANDING[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
