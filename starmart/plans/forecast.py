"""Weekly demand per product category, forecast some weeks ahead.

One linear model serves all categories: what a category sells in a later week
follows from its weekly means over the last two months, half year and year and
from its trend.  Every past week is an example of what came after it, so the model
learns from all categories together, also for those that sell little.  Spark
builds the examples with windows over the weekly counts and fits the model.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.order_lines import fact_order_line
from starmart.sources.raw import Sources

WINDOWS = (8, 26, 52)  # weeks whose mean demand the model sees
AHEAD = 8  # weeks forecast
WEEK = timedelta(days=7)


def weekly_units(lines: DataFrame) -> DataFrame:
    """``product_category`` (NULL is one), ``week_start`` (a Monday) and ``units``,
    the number of order lines; lines without a purchase time are left out."""
    week = F.to_date(F.date_trunc("week", "order_datetime"))
    return lines.filter("order_datetime is not null").groupBy("product_category", week.alias("week_start")).agg(F.count("*").alias("units"))


def _histories(weekly: DataFrame, first: date, last: date) -> DataFrame:
    """Each category's weeks from ``first`` to ``last``, those without sales too:
    ``week`` (from 0), the mean demand up to it, and ``later``, the units of the
    weeks after it (NULL beyond ``last``)."""
    known = weekly.filter(F.col("week_start").between(F.lit(first), F.lit(last))) \
        .select("product_category", F.floor(F.datediff("week_start", F.lit(first)) / 7).cast("int").alias("week"), "units")
    weeks = F.sequence(F.lit(0), F.lit((last - first).days // 7))
    empty = known.select("product_category").distinct().select("product_category", F.explode(weeks).alias("week"), F.lit(0).cast("long").alias("units"))
    units = known.unionByName(empty).groupBy("product_category", "week").agg(F.sum("units").alias("units"))
    order = Window.partitionBy("product_category").orderBy("week")
    return units.select(
        "product_category", "week",
        *[F.avg("units").over(order.rowsBetween(1 - n, 0)).alias(f"mean_{n}") for n in WINDOWS],
        F.array(*[F.lead("units", h).over(order) for h in range(1, AHEAD + 1)]).alias("later"))


def _examples(histories: DataFrame) -> DataFrame:
    """One row per week of a history and week ahead of it, with the model's inputs."""
    means = [f"mean_{n}" for n in WINDOWS]
    rows = histories.select("product_category", "week", *means, F.posexplode("later").alias("i", "units")) \
        .withColumn("ahead", F.col("i") + 1) \
        .withColumn("trend", F.col("ahead") * (F.col(means[0]) - F.col(means[-1]))) \
        .withColumn("weight", 1 / F.greatest(F.col(means[-1]), F.lit(0.2)))  # counts vary as much as their mean
    return VectorAssembler(inputCols=[*means, "trend"], outputCol="features").transform(rows)


def forecast(weekly: DataFrame, first: date, last: date) -> DataFrame:
    """``week_start``, ``product_category`` and ``predicted_units`` for the weeks that
    follow the one of ``last``, learned from the weeks from ``first`` to ``last`` (both
    Mondays), for each category that sold in them.

    The value is the median of the expected count, which keeps the sum of absolute
    errors lowest; a category that sells less than 0.7 units a week gets 0.  At least
    two weeks are needed."""
    examples = _examples(_histories(weekly, first, last)).checkpoint(eager=True)
    newest = (last - first).days // 7
    past = examples.filter((F.col("week") >= min(max(WINDOWS) - 1, newest // 2)) & F.col("units").isNotNull())
    ahead = examples.filter(F.col("week") == newest)
    if past.isEmpty():
        return ahead.select(F.lit(last).alias("week_start"), "product_category", F.lit(0.0).alias("predicted_units")).limit(0)
    model = LinearRegression(labelCol="units", weightCol="weight", fitIntercept=False).fit(past)
    mean = F.col("prediction")
    return model.transform(ahead).select(
        F.date_add(F.lit(last), F.col("ahead") * 7).alias("week_start"), "product_category",
        F.when(mean < 0.7, 0.0).otherwise(mean - 1 / 3).alias("predicted_units"))


def newest_full_week(lines: DataFrame) -> date | None:
    """Monday of the last week that had ended with the day of the latest purchase."""
    day = lines.agg(F.to_date(F.max("order_datetime"))).first()[0]
    return day and day - timedelta(days=(day.weekday() + 1) % 7 + 6)


def category_demand_forecast(src: Sources, path: str, first: date = date(2016, 10, 3), tested_from: date = date(2018, 8, 6)) -> DataFrame:
    """Write the forecast for the weeks after the newest full one to ``path``, and
    return how well the same method does: its forecast for the weeks from
    ``tested_from``, learned from those before, beside the ``units`` sold."""
    lines = fact_order_line(src).select("product_category", "order_datetime").checkpoint(eager=True)
    weekly = weekly_units(lines).checkpoint(eager=True)
    forecast(weekly, first, newest_full_week(lines) or first).write.parquet(path)

    expected = forecast(weekly, first, tested_from - WEEK)
    both = expected.withColumn("units", F.lit(0).cast("long")) \
        .unionByName(weekly.withColumn("predicted_units", F.lit(None).cast("double")))  # a join would lose the NULL category
    return both.groupBy("week_start", "product_category").agg(F.sum("units").alias("units"), F.max("predicted_units").alias("predicted_units")) \
        .filter("predicted_units is not null")
