"""Weekly demand forecasts against the plain mean of the last eight weeks."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import forecast
from tests.conftest import data_dir


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_mean_of_the_last_weeks(spark, scratch, size):
    found = jobs.category_demand_forecast(spark, data_dir(size), f"{scratch}/ahead").collect()
    lines = forecast.fact_order_line(forecast.Sources(spark, data_dir(size)))
    sold = {(r.product_category, r.week_start): r.units for r in forecast.weekly_units(lines).collect()}
    weeks = [date(2018, 8, 6) + timedelta(weeks=i) for i in range(8)]
    before = {c for c, week in sold if week < weeks[0]}
    assert {(r.product_category, r.week_start) for r in found} == {(c, w) for c in before for w in weeks} and len(found) == 8 * len(before)
    assert all(r.units == sold.get((r.product_category, r.week_start), 0) and r.predicted_units >= 0 for r in found)
    plain = {c: sum(sold.get((c, weeks[0] - timedelta(weeks=i)), 0) for i in range(1, 9)) / 8 for c in before}
    assert sum(r.units for r in found) >= 1000
    assert sum(abs(r.predicted_units - r.units) for r in found) <= sum(abs(plain[r.product_category] - r.units) for r in found)
    ahead = spark.read.parquet(f"{scratch}/ahead").select("week_start").distinct().collect()
    assert sorted(r.week_start for r in ahead) == [date(2018, 10, 1) + timedelta(weeks=i) for i in range(8)]


def test_growing_and_steady_categories_go_on_as_before(spark):
    first = date(2020, 1, 6)
    rows = [(c, first + timedelta(weeks=i), n) for i in range(100) for c, n in ((None, 50), ("growing", 100 + 2 * i))]
    found = forecast.forecast(spark.createDataFrame(rows, "product_category string, week_start date, units long"), first, rows[-1][1]).collect()
    assert len(found) == 16
    for r in found:
        i = (r.week_start - first).days // 7
        assert r.predicted_units == pytest.approx(50 if r.product_category is None else 100 + 2 * i, abs=1)


def test_without_sales_there_is_no_forecast(spark):
    none = spark.createDataFrame([], "product_category string, week_start date, units long")
    assert forecast.forecast(none, date(2020, 1, 6), date(2020, 3, 2)).collect() == []


@pytest.mark.parametrize("day,monday", [(11, 30), (12, 6), (13, 6)])
def test_a_week_is_full_with_its_sunday(spark, day, monday):
    lines = spark.createDataFrame([(datetime(2020, 1, day, 9),)], "order_datetime timestamp_ntz")
    assert forecast.newest_full_week(lines).day == monday
