"""Connected components by alternating large-star and small-star steps.

Every step is a shuffle of the links by one of their ends, in which each document points to the
smallest one it knows of. Links of a document with very many neighbours are spread again by the
next step, and duplicates are dropped before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.common import stored


def _to_smallest(links: DataFrame, large: bool) -> DataFrame:
    """Links from u's neighbours to the smallest of them and u; only the larger ones if ``large``.

    The smallest neighbour comes from a pre-aggregated table joined back to the links, so a node
    with many neighbours is a skewed join, which adaptive execution splits, and not one group.
    """
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = links.join(smallest, "u")
    out = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")) if large else joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", F.col("m").alias("v")))
    return out.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each id in ``links`` (columns a and b); a component is its smallest id.

    Links of an id with itself and null ends are left out. Each round is written to the shared
    folder, and only two numbers about it reach the driver.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null and a <> b").distinct()
    links, last = stored(links, "links"), None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = stored(_to_smallest(_to_smallest(both, large=True), large=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
