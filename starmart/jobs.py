"""Runnable jobs: each takes a Spark session and the folder holding the raw
sources (``order_headers.parquet``, ``order_lines.parquet``, ...) and returns
a DataFrame.

Jobs that need a warehouse on storage (loads, reloads, exports) create a
fresh folder under the cluster's shared folder (``spark.checkpoint.dir``);
reports that describe "the warehouse a load into an empty target builds"
compute exactly those rows as transforms, without writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analytics as A
from starmart.plans import audit as U
from starmart.plans import load as L
from starmart.plans import model as M
from starmart.plans import quality as Q
from starmart.plans import reports as R
from starmart.sources import exports
from starmart.sources.raw import Sources


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def _warehouse(spark: SparkSession, source_dir: str) -> M.DerivedTables:
    return M.warehouse_tables(_src(spark, source_dir))


# -- the warehouse tables ---------------------------------------------------

def enriched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per order: first header row, item count and first
    line, payment label and first installments, customer place, first
    review score."""
    return M.enriched_orders_output(M.enriched_orders(_src(spark, source_dir)))


def dim_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status dimension of a load into an empty warehouse."""
    return _warehouse(spark, source_dir)["dim_order_status"]


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension of a load into an empty warehouse."""
    return _warehouse(spark, source_dir)["dim_time"]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension of a load into an empty warehouse."""
    return _warehouse(spark, source_dir)["dim_customer"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: the whole catalogue."""
    return _warehouse(spark, source_dir)["dim_product"]


def dim_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment-combination dimension of a load into an empty warehouse."""
    return _warehouse(spark, source_dir)["dim_payment_method"]


def fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact of a load into an empty warehouse; a product missing from the
    catalogue fails the job."""
    tables = _warehouse(spark, source_dir)
    return M.require_products(tables["fact_order"], tables["dim_product"])


# -- sales reports ------------------------------------------------------------

def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average score by category and purchase year."""
    return R.sales_by_category(_warehouse(spark, source_dir))


def sales_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average score by purchase year and quarter."""
    return R.sales_by_period(_warehouse(spark, source_dir))


def sales_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average score by customer state and city."""
    return R.sales_by_location(_warehouse(spark, source_dir))


def sales_by_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average score by payment combination."""
    return R.sales_by_payment_method(_warehouse(spark, source_dir))


def sales_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average score by order status."""
    return R.sales_by_status(_warehouse(spark, source_dir))


def sales_by_category_english(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category sales with the English category name."""
    src = _src(spark, source_dir)
    return R.sales_by_category_english(M.warehouse_tables(src), src["category_names"])


def sales_cube_state_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue over every grouping of state, category and year."""
    return R.sales_cube_state_category_year(_warehouse(spark, source_dir))


def sales_rollup_state_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders by state and city with subtotals and a total."""
    return R.sales_rollup_state_city(_warehouse(spark, source_dir))


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with the previous month and month-over-month growth."""
    return R.monthly_revenue_growth(_warehouse(spark, source_dir))


def orders_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts and revenue by weekday and hour of purchase."""
    return R.orders_by_weekday_hour(_warehouse(spark, source_dir))


def top_categories_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three categories with the most orders in each state."""
    return R.top_categories_per_state(_warehouse(spark, source_dir))


# Default query for ``warehouse_sql``: revenue per state and payment label.
DEFAULT_WAREHOUSE_SQL = """
SELECT c.customer_state, m.payment_method, count(*) AS order_count,
       CAST(sum(f.payment_value) AS DECIMAL(20,2)) AS revenue
FROM fact_order f
LEFT JOIN dim_customer c ON f.order_customer_id = c.customer_id
LEFT JOIN dim_payment_method m ON f.order_payment_method_id = m.payment_method_id
GROUP BY c.customer_state, m.payment_method
"""


def warehouse_sql(spark: SparkSession, source_dir: str, sql_text: str = DEFAULT_WAREHOUSE_SQL) -> DataFrame:
    """Run SQL over the six warehouse tables built from the sources."""
    return R.warehouse_sql(spark, _warehouse(spark, source_dir), sql_text)


# Default query for ``stored_warehouse_sql``: sales by all five subjects at once.
SALES_BY_ALL_SUBJECTS_SQL = """
SELECT t.order_year, c.customer_state, p.product_category, m.payment_method, s.order_status,
       count(*) AS order_count, CAST(sum(f.payment_value) AS DECIMAL(20,2)) AS revenue,
       CAST(avg(CASE WHEN f.score <> -1 THEN f.score END) AS DOUBLE) AS avg_score
FROM fact_order f
LEFT JOIN dim_time t ON f.order_time_id = t.order_time_id
LEFT JOIN dim_customer c ON f.order_customer_id = c.customer_id
LEFT JOIN dim_product p ON f.order_product_id = p.product_id
LEFT JOIN dim_payment_method m ON f.order_payment_method_id = m.payment_method_id
LEFT JOIN dim_order_status s ON f.order_status_id = s.status_id
GROUP BY ALL
"""


def stored_warehouse_sql(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                         sql_text: str = SALES_BY_ALL_SUBJECTS_SQL) -> DataFrame:
    """Load the sources into ``warehouse_dir`` (by default a new one), then run
    SQL over the stored tables.  To query a warehouse that is already loaded,
    use ``query_warehouse``."""
    root = warehouse_dir or L.new_folder(spark, "warehouse")
    L.Warehouse(spark, root).load(_src(spark, source_dir))
    return query_warehouse(spark, root, sql_text)


def query_warehouse(spark: SparkSession, warehouse_dir: str, sql_text: str) -> DataFrame:
    """Run SQL over the six tables stored in ``warehouse_dir``."""
    return R.warehouse_sql(spark, L.Warehouse(spark, warehouse_dir).tables(), sql_text)


# -- loading --------------------------------------------------------------------

def load_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the star schema (insert-only) into ``warehouse_dir``, or into a
    new empty warehouse under the shared folder; rows inserted per table."""
    wh = L.Warehouse(spark, warehouse_dir or L.new_folder(spark, "warehouse"))
    return wh.load(_src(spark, source_dir))


def create_warehouse_tables(spark: SparkSession, source_dir: str,
                            warehouse_dir: str | None = None) -> DataFrame:
    """Create the six tables if absent and list their columns as stored."""
    wh = L.Warehouse(spark, warehouse_dir or L.new_folder(spark, "warehouse"))
    wh.create_tables()
    return wh.columns()


def warehouse_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load into an empty warehouse, then count key violations (all zero)."""
    wh = L.Warehouse(spark, L.new_folder(spark, "warehouse"))
    wh.load(_src(spark, source_dir))
    return R.integrity_report(wh.tables())


# -- source quality -------------------------------------------------------------------

def ingest_raw_sources(spark: SparkSession, source_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Read the six sources with declared schemas, stage typed copies with
    row positions, and report rows, NULL keys and distinct keys per source."""
    return Q.ingest_raw_sources(_src(spark, source_dir), stage_dir or L.new_folder(spark, "ingest"))


def scan_review_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review document with a numeric score and its arrival second."""
    return Q.scan_review_documents(_src(spark, source_dir).raw("order_reviews"))


def import_review_export(spark: SparkSession, source_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Reviews of an older export with their typed values unwrapped; unreadable
    lines go to a reject table."""
    return exports.import_review_export(spark.read.parquet(f"{source_dir}/review_export.parquet"),
                                        reject_dir or L.new_folder(spark, "rejected-reviews"))


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, missing tokens and blank values per source column."""
    return Q.missing_value_profile(_src(spark, source_dir))


def source_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys of the sources that are NULL or repeated."""
    return Q.source_key_duplicates(_src(spark, source_dir))


def orphan_child_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values that point at no parent row."""
    return Q.orphan_child_rows(_src(spark, source_dir))


def quarantine_invalid_rows(spark: SparkSession, source_dir: str,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Write every invalid source value with its reason to a quarantine
    table and return it."""
    quarantined, _clean = Q.quarantine_invalid_rows(
        _src(spark, source_dir), quarantine_dir or L.new_folder(spark, "quarantine"))
    return quarantined


def canonical_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct id value of the sources with its canonical UUID form."""
    return Q.canonical_ids(_src(spark, source_dir))


def column_bound_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse-bound values that would not fit their declared bounds."""
    return Q.column_bound_violations(_src(spark, source_dir))


def distinct_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """First payment row per (order, sequence, type)."""
    return Q.distinct_payments(_src(spark, source_dir)["order_payments"])


def status_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose header was sent again with another status."""
    return Q.status_change_audit(_src(spark, source_dir)["order_headers"])


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without item lines, with payment and review flags."""
    return Q.orders_without_lines(_src(spark, source_dir))


# -- order analytics ------------------------------------------------------------------


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest line revenue."""
    return A.top_products_by_revenue(_src(spark, source_dir))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, revenue, freight and mean score per seller."""
    return A.seller_scorecard(_src(spark, source_dir))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue products never on an order line."""
    return A.unsold_products(_src(spark, source_dir))


def category_translation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Untranslated catalogue categories and unused translations."""
    return A.category_translation_gaps(_src(spark, source_dir))


def freight_ratio_by_state_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to price by state and category."""
    return A.freight_ratio_by_state_category(_src(spark, source_dir))


def product_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, orders and revenue per product per purchase day."""
    return A.product_daily_sales(_src(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per item count with mean distinct products."""
    return A.basket_size_distribution(_src(spark, source_dir))


def order_value_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders far above their category's usual value (median + 10 MAD)."""
    return A.order_value_anomalies(_src(spark, source_dir))


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with more than one order."""
    return A.repeat_buyers(_src(spark, source_dir))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per buyer."""
    return A.rfm_segments(_src(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly buyer cohorts and their retention."""
    return A.cohort_retention(_src(spark, source_dir))


def buyers_with_several_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """People whose orders came from more than one state."""
    return A.buyers_with_several_states(_src(spark, source_dir))


def stratified_order_sample(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A seeded 1% sample of orders drawn within each state."""
    return A.stratified_order_sample(_src(spark, source_dir), 0.01, seed)


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, delivery days and late share per state."""
    return A.delivery_performance_by_state(_src(spark, source_dir))


def delivery_delay_vs_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review score by days of delivery delay."""
    return A.delivery_delay_vs_score(_src(spark, source_dir))


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, late share and delivery days per seller."""
    return A.seller_delivery_performance(_src(spark, source_dir))


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate delivery-day quantiles per state."""
    return A.approx_delivery_days_quantiles(_src(spark, source_dir))


def approval_lag_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from purchase to approval per payment combination."""
    return A.approval_lag_by_payment_type(_src(spark, source_dir))


def review_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score shares within each product category."""
    return A.review_score_distribution(_src(spark, source_dir))


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from review creation to answer per score."""
    return A.review_response_time(_src(spark, source_dir))


def review_word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word frequencies of review comments by sentiment group."""
    return A.review_word_counts(_src(spark, source_dir))


def repeated_review_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comment texts repeated across orders."""
    return A.repeated_review_texts(_src(spark, source_dir))


def installment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and amounts by type and installments."""
    return A.installment_mix(_src(spark, source_dir))


def voucher_usage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voucher use per purchase month."""
    return A.voucher_usage_by_month(_src(spark, source_dir))


def order_totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, payments and derived value per order."""
    return A.order_totals_reconciliation(_src(spark, source_dir))


def cumulative_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with the year-to-date total."""
    return A.cumulative_revenue_by_day(_src(spark, source_dir))


def approx_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return A.approx_buyers_by_month(_src(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of order lines."""
    return A.approx_top_products(_src(spark, source_dir))


# -- publishing ---------------------------------------------------------------------

def export_fact_by_month(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the resolved fact partitioned by purchase year and month and
    report rows and revenue per partition, read back from the folder."""
    target = folder or L.new_folder(spark, "fact-by-month")
    U.export_fact_by_month(L.resolve_fact(_warehouse(spark, source_dir)), target)
    return U.exported_months(spark, target)


def stream_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header rows more than a day behind the newest purchase time seen in
    arrival order before them."""
    from starmart.streaming.arrivals import late_arrivals
    return late_arrivals(_src(spark, source_dir)["order_headers"])


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids grouped with every person id they are linked to."""
    return A.customer_identity_groups(_src(spark, source_dir))


def frequent_category_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category pairs bought together often enough to matter."""
    return A.frequent_category_pairs(_src(spark, source_dir))


def category_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-to-one category rules with support, confidence and lift."""
    return A.category_association_rules(_src(spark, source_dir))


# -- models ------------------------------------------------------------------------------

def buyer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five buyer segments by standardised recency, frequency and spend."""
    from starmart.plans import learning
    return learning.buyer_segments_kmeans(_src(spark, source_dir))


def review_score_classifier(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Probability of a negative review for orders from 2018-06-01 on."""
    from starmart.plans import learning
    return learning.review_score_classifier(_src(spark, source_dir),
                                            model_dir or L.new_folder(spark, "model-review-score"))


def late_delivery_classifier(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Probability of a late delivery, predicted at purchase."""
    from starmart.plans import learning
    return learning.late_delivery_classifier(_src(spark, source_dir),
                                             model_dir or L.new_folder(spark, "model-late-delivery"))


def delivery_days_regression(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted delivery days, from what is known at purchase."""
    from starmart.plans import learning
    return learning.delivery_days_regression(_src(spark, source_dir),
                                             model_dir or L.new_folder(spark, "model-delivery-days"))


def review_text_sentiment(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Probability that a review text is negative."""
    from starmart.plans import learning
    return learning.review_text_sentiment(_src(spark, source_dir),
                                          model_dir or L.new_folder(spark, "model-review-text"))


def near_duplicate_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of nearly identical review comments on different orders."""
    from starmart.plans import similarity
    return similarity.near_duplicate_reviews(_src(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten unbought products per person by category affinity and popularity."""
    from starmart.plans import recommend
    return recommend.product_recommendations(_src(spark, source_dir))


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open and overdue orders per day and fulfilment stage."""
    from starmart.plans import history
    return history.daily_order_backlog(_src(spark, source_dir))


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated address versions of every buying person."""
    from starmart.plans import history
    return history.dim_customer_history(_src(spark, source_dir))


def fact_order_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with its share of what the order paid."""
    from starmart.plans import order_lines
    return order_lines.fact_order_line(_src(spark, source_dir))


def city_name_master(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """One name for all spellings of a customer city, written as a table."""
    from starmart.plans import cities
    return cities.city_name_master(_src(spark, source_dir), path or L.new_folder(spark, "city-names"))


def category_demand_forecast(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Weekly units per category: the coming weeks written as a table, past ones
    forecast the same way and returned beside what was sold."""
    from starmart.plans import forecast
    return forecast.category_demand_forecast(_src(spark, source_dir), path or L.new_folder(spark, "demand-forecast"))
