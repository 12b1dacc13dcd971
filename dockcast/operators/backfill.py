"""Planning weather fetches: missing city-days and budget-limited fetch runs.

The plans work on one row per missing date (a few thousand for a decade of history), so the
date-ordered steps below run over a table bounded by the length of the history, not by the
volume of weather data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.config import FETCH_BUDGET
from dockcast.operators.joins import sized_broadcast
from dockcast.operators.weather import usable_doc_days


def missing_weather_days(docs: DataFrame, locations: DataFrame, start: str, end: str) -> DataFrame:
    """Every (date, city) of ``start``..``end`` (inclusive) with no usable document.

    Unusable documents count as missing, so they are fetched again; paths of cities not in
    ``locations`` are ignored. The calendar is generated per city, not by a cross join.
    """
    calendar = locations.select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"), "city"
    )
    return calendar.join(usable_doc_days(docs), ["date", "city"], "left_anti")


def _per_date(missing: DataFrame) -> DataFrame:
    return missing.groupBy("date").agg(F.count(F.lit(1)).alias("n"))


def weather_backfill_plan(
    missing: DataFrame, locations: DataFrame, budget: int = FETCH_BUDGET
) -> DataFrame:
    """The next fetch run: whole missing days in date order while the requests fit the budget.

    Stops at the first date that would exceed the budget, even if a later one would fit.
    """
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = _per_date(missing).select("date", F.sum("n").over(w).alias("requests_so_far"))
    taken = counted.where(F.col("requests_so_far") <= budget)
    locs = sized_broadcast(locations.select("city", "latitude", "longitude"))
    return (
        missing.join(F.broadcast(taken), "date")
        .join(locs, "city", "left")
        .select(
            "date",
            "city",
            "latitude",
            "longitude",
            F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit("/weather_"), "city", F.lit(".json")).alias(
                "target_path"
            ),
            "requests_so_far",
        )
    )


def backfill_run_schedule(missing: DataFrame, budget: int = FETCH_BUDGET) -> DataFrame:
    """Every missing (date, city) with the fetch run that takes it.

    Runs take whole dates in order while they fit a fresh budget; a date needing more than
    the budget gets a run to itself. The greedy packing is a sequential fold, evaluated by
    ``aggregate`` over the date-ordered per-date counts (one entry per missing date).
    """
    counts = _per_date(missing).agg(F.sort_array(F.collect_list(F.struct("date", "n"))).alias("days"))
    init = F.struct(
        F.lit(0).alias("run"),
        F.lit(0).cast("long").alias("used"),
        F.array().cast("array<struct<date:date,run:int>>").alias("out"),
    )

    def step(acc, day):
        fits = (acc["run"] > 0) & (acc["used"] + day["n"] <= budget)
        run = F.when(fits, acc["run"]).otherwise(acc["run"] + 1)
        return F.struct(
            run.alias("run"),
            F.when(fits, acc["used"] + day["n"]).otherwise(day["n"]).alias("used"),
            F.array_append(acc["out"], F.struct(day["date"].alias("date"), run.alias("run"))).alias("out"),
        )

    runs = counts.select(F.explode(F.aggregate("days", init, step)["out"]).alias("r")).select("r.date", "r.run")
    return missing.join(F.broadcast(runs), "date").select("date", "city", "run")
