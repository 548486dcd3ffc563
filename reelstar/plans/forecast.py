"""Expected daily revenue of each film category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.plans.warehouse import Star

#: Weeks of history that a forecast rests on.
WEEKS = 8


def category_demand_forecast(star: Star, first_day: dt.date, days: int = 31) -> DataFrame:
    """Revenue expected for each category on each of ``days`` days from ``first_day`` on.

    A category's level is its median daily revenue of the last WEEKS weeks, after the rhythm of the
    week is taken out; medians keep single very large payments and refunds from moving it. The rhythm
    is shared by all categories: a weekday's usual share of its week's revenue. Only payments before
    ``first_day`` are read, and every category that had any gets a forecast.
    """
    start = first_day - dt.timedelta(weeks=WEEKS)
    before = star.fact.where(F.col("date_id") < F.lit(first_day)).groupBy("category_sk", "date_id").agg(F.sum("revenue_amount").alias("revenue"))
    named = before.join(star.star_dim("dim_category").select("category_sk", "category_name"), "category_sk").groupBy(
        "category_name", "date_id"
    ).agg(F.sum("revenue").cast("double").alias("revenue"))
    # A row for each category and day; categories are few. Days without payments count as zero.
    span = F.sequence(F.lit(start), F.lit(first_day - dt.timedelta(days=1)))
    history = named.groupBy("category_name").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("date_id") >= F.lit(start), F.struct("date_id", "revenue")))).alias("revenues")
    ).select("category_name", "revenues", F.explode(span).alias("date_id")).select(
        "category_name", "date_id", F.coalesce(F.try_element_at("revenues", "date_id"), F.lit(0.0)).alias("revenue")
    )
    week = Window.partitionBy(F.floor(F.date_diff("date_id", F.lit(start)) / 7))
    total = history.groupBy("date_id").agg(F.sum("revenue").alias("total"))
    shares = total.select(F.weekday("date_id").alias("weekday"), F.try_divide("total", F.avg("total").over(week)).alias("share"))
    rhythm = shares.groupBy("weekday").agg(F.greatest(F.coalesce(F.median("share"), F.lit(1.0)), F.lit(0.05)).alias("share"))
    level = history.withColumn("weekday", F.weekday("date_id")).join(F.broadcast(rhythm), "weekday").groupBy("category_name").agg(
        F.median(F.col("revenue") / F.col("share")).alias("level")
    )
    ahead = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1))))
    return (
        level.select("category_name", "level", ahead.alias("date_id")).withColumn("weekday", F.weekday("date_id"))
        .join(F.broadcast(rhythm), "weekday")
        .select("date_id", "category_name", (F.col("level") * F.col("share")).alias("forecast"))
    )
