"""Estimates against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import analytics as A
from starmart.sources.raw import Sources
from tests.conftest import data_dir


def test_stratified_sample_size_per_state(spark):
    folder = data_dir("sf0.1")
    sample = jobs.stratified_order_sample(spark, folder, seed=3)
    again = jobs.stratified_order_sample(spark, folder, seed=3)
    assert sorted(sample.collect()) == sorted(again.collect())
    population = A.orders(Sources(spark, folder)).groupBy("customer_state").count().collect()
    kept = dict(sample.groupBy("customer_state").count().collect())
    for state, n in population:
        k = kept.get(state, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, state
    assert sample.select("order_id").distinct().count() == sample.count()


def _exact_quantile(values, q):
    values = sorted(values)
    need = math.ceil(q * len(values))
    return values[max(need, 1) - 1]


def test_delivery_quantiles_within_five_percent(spark):
    folder = data_dir("sf0.1")
    est = {r.customer_state: r for r in jobs.approx_delivery_days_quantiles(spark, folder).collect()}
    d = A.delivered_orders(Sources(spark, folder)).filter(F.col("delivery_days").isNotNull())
    per_state = {}
    for r in d.select("customer_state", "delivery_days").collect():
        per_state.setdefault(r.customer_state, []).append(r.delivery_days)
    assert set(est) == set(per_state)
    for state, values in per_state.items():
        for q, got in ((0.5, est[state].p50), (0.9, est[state].p90), (0.99, est[state].p99)):
            exact = _exact_quantile(values, q)
            assert abs(got - exact) <= 0.05 * abs(exact) + 1e-9, (state, q)


def test_buyers_estimate_within_five_percent(spark):
    folder = data_dir("sf0.1")
    src = Sources(spark, folder)
    est = {r.month_start: r.buyers_estimate for r in jobs.approx_buyers_by_month(spark, folder).collect()}
    heads = A.first_header_details(src).filter(F.col("purchase_time").isNotNull())
    from starmart.plans import model as M
    cust = M.first_headers(src["order_headers"].select("order_id", "customer_id", "_ord")).drop("_ord")
    exact = (heads.join(cust, "order_id").join(A.persons(src), "customer_id")
             .groupBy(F.trunc(F.to_date("purchase_time"), "month").alias("m"))
             .agg(F.countDistinct("customer_unique_id").alias("n")).collect())
    assert len(exact) == len(est)
    for m, n in exact:
        assert abs(est[m] - n) <= 0.05 * n, m


def test_heavy_hitters_exact(spark):
    folder = data_dir("sf0.01")
    lines = Sources(spark, folder)["order_lines"]
    total = lines.count()
    got = {r.product_id: r.lines_estimate for r in jobs.approx_top_products(spark, folder).collect()}
    counts = dict(lines.groupBy("product_id").count().collect())
    must = {p for p, n in counts.items() if n >= 0.01 * total}
    assert must <= set(got)
    assert all(counts[p] >= 0.005 * total and abs(got[p] - counts[p]) <= 0.0005 * total for p in got)
