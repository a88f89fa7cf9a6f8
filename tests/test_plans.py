"""Plan checks: the warehouse transforms stay JVM-side, never build a
Cartesian product, read only the columns they need, and join the order
children on one hash partitioning."""

import os

import pytest

from starmart import jobs
from starmart.plans import model as M
from starmart.plans.load import Warehouse
from starmart.sources.raw import Sources
from tests.conftest import data_dir

WAREHOUSE_JOBS = ["enriched_orders", "dim_order_status", "dim_time", "dim_customer", "dim_product",
                  "dim_payment_method", "fact_order", "sales_by_category", "sales_by_status"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_no_python_or_cartesian(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_enriched_orders_shuffles_each_source_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(jobs.enriched_orders(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    # headers, lines, payments, reviews on order_id; orders and customers on customer_id
    assert plan.count("Exchange hashpartitioning") == 6
    assert "seller_id" not in plan and "shipping_limit_date" not in plan
    assert "WindowGroupLimit" in plan


def test_reports_from_sources_do_not_join_the_time_dimension(spark):
    # A join to the time dimension would show its key column in the plan.
    for name in ("sales_by_period", "sales_by_category", "sales_by_status"):
        plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert "order_time_id" not in plan, name


@pytest.mark.parametrize("name,unread", [
    ("sales_by_status", ("shop_customers",)), ("sales_by_period", ("shop_customers",)),
    ("seller_scorecard", ("shop_customers",)), ("delivery_performance_by_state", ("order_reviews",)),
    ("freight_ratio_by_state_category", ("order_reviews",))])
def test_reports_read_only_the_sources_they_use(spark, name, unread):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for source in unread:
        assert source not in plan
