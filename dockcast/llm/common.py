"""Reading tables and storing intermediate results for the corpus operations."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.session import shared_dir


#: Rows that go to Python at once; texts may be long, so fewer than for tables of numbers.
BATCH_ROWS = 1000
#: Keys that may each hold so large a share of all rows that they aren't shuffled.
COMMON_KEYS = 1000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table by name. The session's Arrow batches are kept small enough for long texts."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of its own in the shared folder and read back, so that later
    steps start from files that outlive any executor."""
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_share(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``facts``, a stored table with one row per key, whose ``n`` says how many
    rows the key has. Rows of keys that hold over a thousandth of them stay where they are: there
    are a thousand such keys at most, so those are broadcast. Only the others are shuffled."""
    common = F.col("n") > (facts.agg(F.sum("n")).first()[0] or 0) / COMMON_KEYS
    hot = F.broadcast(facts.where(common))
    others = rows.join(hot.select(*keys), keys, "left_anti").join(facts.where(~common), keys, how)
    return rows.join(hot, keys).unionByName(others)


def fold(column: Column | str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds`` (a null id counts as empty)."""
    return F.crc32(F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")) % folds


def id_fold(column: str, folds: int) -> Column:
    """``fold`` of an integer id."""
    return fold(F.col(column).cast("string"), folds)
