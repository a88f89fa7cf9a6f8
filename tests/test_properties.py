"""Properties of the warehouse: arrival order, not partitioning, decides
every first row; report totals agree with the fact; keys are intact."""

from pyspark.sql import functions as F

from starmart.plans import load as L
from starmart.plans import model as M
from starmart.plans import reports as R
from starmart.schemas import LOAD_SOURCES
from starmart.sources.raw import Sources
from tests.compare import rows
from tests.conftest import data_dir


def test_repartitioning_changes_nothing(spark):
    folder = data_dir("odd")
    base = Sources(spark, folder)
    shuffled = base.replace(**{n: base[n].repartition(7, F.rand(5)) for n in LOAD_SOURCES})
    assert rows(M.enriched_orders(base)) == rows(M.enriched_orders(shuffled))


def test_report_totals_equal_fact_totals(spark):
    wh = M.warehouse_tables(Sources(spark, data_dir("odd")))
    fact = wh["fact_order"].agg(F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("v")).first()
    for report in (R.sales_by_period, R.sales_by_location, R.sales_by_category,
                   R.sales_by_payment_method, R.sales_by_status):
        t = report(wh).agg(F.sum("order_count").alias("n"), F.sum("revenue").alias("v")).first()
        assert (t.n, t.v) == (fact.n, fact.v), report.__name__


def test_one_fact_per_order_and_keys_intact(spark):
    src = Sources(spark, data_dir("odd"))
    wh = M.warehouse_tables(src)
    assert wh["fact_order"].count() == src["order_headers"].select("order_id").distinct().count()
    report = R.integrity_report(wh).collect()
    assert len(report) == 14
    assert all(r.violations == 0 for r in report)


def test_reports_from_sources_equal_reports_that_join(spark):
    # Derived tables read the time, status and payment members from the
    # order row; a plain dict of the same six tables joins the fact to them.
    derived = M.warehouse_tables(Sources(spark, data_dir("odd")))
    joined = dict(derived)
    for report in (R.sales_by_period, R.sales_by_location, R.sales_by_category,
                   R.sales_by_payment_method, R.sales_by_status,
                   R.sales_cube_state_category_year, R.sales_rollup_state_city,
                   R.monthly_revenue_growth, R.orders_by_weekday_hour,
                   R.top_categories_per_state, L.resolve_fact):
        a, b = report(derived), report(joined)
        assert a.columns == b.columns, report.__name__
        assert [f.dataType for f in a.schema] == [f.dataType for f in b.schema], report.__name__
        assert rows(a) == rows(b), report.__name__
