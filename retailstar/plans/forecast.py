"""Weekly demand per product category, forecast from the year before.

Demand repeats with the calendar: the forecast of a week is what the same seven
dates sold a year earlier, scaled by how the category has moved since. Small
categories borrow the seasonal shape of all categories together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT = 182  # days before the forecast that tell how demand has moved in a year
SHARED_LINES = 1000.0  # so many lines a year earlier count as much as the shape of all categories


def demand_forecast(lines: DataFrame, start: dt.date, split: dt.date, end: dt.date) -> DataFrame:
    """Forecast lines per ``category`` and week from ``split`` to ``end``, beside those sold.

    ``lines`` has one row per line sold with its ``category`` and ``order_date``.
    Lines from ``start`` up to the day before ``split`` train the model; later
    ones are only counted as ``actual_lines``. Both days begin a week, and every
    category with training lines gets all weeks. A category without sales in the
    same season a year ago takes the shape of all; where nothing was sold then
    at all, the forecast is the weekly mean.

    Spark reduces the lines to one row per category and week or span; only those
    meet each other.
    """
    day, weeks = F.col("order_date"), (end - split).days // 7 + 1
    recent = split - dt.timedelta(days=RECENT)
    date = lambda d: F.lit(d).cast("date")
    days = lines.where("category IS NOT NULL").groupBy("category", "order_date").agg(F.count("*").alias("n"))
    training = days.where(day.between(date(start), date(split - dt.timedelta(days=1))))
    # where a day lies a year later: in the weeks to forecast, or in the span just before them
    later = F.add_months(day, 12)
    week = F.when(later.between(date(split), date(end)), F.floor(F.date_diff(later, date(split)) / 7))
    levels = training.groupBy("category").agg(
        F.sum("n").alias("all"), F.sum(F.when(day >= date(recent), F.col("n")).otherwise(0)).alias("recent"),
        F.sum(F.when(later.between(date(recent), date(split - dt.timedelta(days=1))), F.col("n")).otherwise(0)).alias("before"))
    seasons = training.select("category", week.alias("week"), "n").where("week IS NOT NULL")
    total = levels.agg(F.sum("before").alias("before_all"))  # one row
    shape = seasons.groupBy("week").agg(F.sum("n").alias("season_all"))
    sold = (days.where(day.between(date(split), date(end)))
            .groupBy("category", F.floor(F.date_diff(day, date(split)) / 7).alias("week")).agg(F.sum("n").alias("actual")))

    grid = levels.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(weeks - 1).cast("bigint"))).alias("week"))
    rows = (grid.join(F.broadcast(total)).join(F.broadcast(shape), "week", "left")  # as many rows as weeks
            .join(seasons.groupBy("category", "week").agg(F.sum("n").alias("season")), ["category", "week"], "left")
            .join(sold, ["category", "week"], "left").fillna(0, ["season", "season_all", "actual"]))
    of_all = F.col("season_all") / F.col("before_all")
    share = (F.col("season") + SHARED_LINES * of_all) / (F.col("before") + SHARED_LINES)
    mean = F.col("all") * 7 / F.lit(float((split - start).days))
    return rows.select(
        "category", F.date_add(date(split), (F.col("week") * 7).cast("int")).alias("week_start"),
        F.col("actual").cast("bigint").alias("actual_lines"),
        F.when(F.col("before_all") > 0, F.col("recent") * share).otherwise(mean).cast("double").alias("forecast_lines"))
