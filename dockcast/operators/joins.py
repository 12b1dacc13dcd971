"""Join helpers that keep joins safe at scale.

* ``sized_broadcast`` broadcasts a dimension only after checking its row count against a
  bound; a larger dimension is left to the planner and adaptive execution, which choose a
  shuffle join (and may still broadcast at run time from measured sizes).
* ``dealt`` shuffles a large table to as many tasks as its rows need.
* ``left_join_non_null`` sends rows whose join key is null straight to the output instead
  of into the shuffle, where every null key would hash to the same task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.config import DIMENSION_BROADCAST_ROWS, ROWS_PER_TASK


def sized_broadcast(dim: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows, else ``dim`` as is.

    The check reads at most ``max_rows + 1`` rows of the dimension.
    """
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim


def tasks_for(table: DataFrame) -> int:
    """How many tasks a shuffle of ``table``'s rows needs. For stored Parquet tables only the files' row
    counts are read."""
    return max(table.sparkSession.sparkContext.defaultParallelism, 1 + table.count() // ROWS_PER_TASK)


def dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` to ``tasks`` tasks, or to as many as Spark chooses.

    Later groupings and windows whose keys include these need no other shuffle, and nothing is
    combined before it, which takes much memory where few rows are copies.
    """
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def _all_not_null(df: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [df[k].isNotNull() for k in keys])


def left_join_non_null(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` left-joined to ``right`` on ``keys``, where a null key never matches.

    Rows with a null key skip the join and get null right-side columns, so a large share of
    null keys cannot pile up in one shuffle partition.
    """
    keyed = _all_not_null(left, keys)
    matched = left.where(keyed).join(right, keys, "left")
    right_cols = [c for c in right.columns if c not in keys]
    unmatched = left.where(~keyed).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    )
    return matched.unionByName(unmatched)
