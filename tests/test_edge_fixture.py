"""The edge fixture end to end: CSV and JSON Lines files through the
readers and the loader into all six tables, and its variations."""

import decimal
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.plans.load import LoadError, Warehouse
from starmart.sources.raw import Sources
from tests import edge

D = decimal.Decimal


def load(spark, scratch, name="base", **changes):
    folder = edge.build(os.path.join(scratch, name), **changes)
    wh = Warehouse(spark, os.path.join(scratch, name + "-warehouse"))
    counts = {r.table_name: r.rows_inserted for r in wh.load(Sources(spark, folder, edge.FORMATS)).collect()}
    return wh, counts


def facts(wh):
    rows = wh.resolved_fact().collect()
    return {r.order_id: r for r in rows}


def test_golden_result(spark, scratch):
    wh, counts = load(spark, scratch)
    assert counts == {"dim_order_status": 3, "dim_time": 3, "dim_customer": 3, "dim_product": 4,
                      "dim_payment_method": 4, "fact_order": 4}
    f = facts(wh)
    a1, a2, a3, a4 = (f[edge.canonical(o)] for o in ("a1", "a2", "a3", "a4"))
    assert (a1.score, a1.payment_value, a1.installments, a1.number_of_items,
            a1.payment_method, a1.order_status) == (5, D("44.00"), 1, 2, "credit_card, voucher", "delivered")
    assert (a2.score, a2.payment_value, a2.installments, a2.number_of_items,
            a2.payment_method, a2.order_status) == (-1, D("72.19"), 1, 1, "boleto", "shipped")
    assert (a3.score, a3.payment_value, a3.installments, a3.number_of_items,
            a3.payment_method, a3.order_status, a3.product_category) == (
        -1, None, -1, None, "Not defined", "unavailable", None)
    assert (a4.score, a4.payment_value, a4.installments, a4.number_of_items,
            a4.payment_method) == (4, D("16.50"), -1, 3, "credit_card")
    fact = {r.order_id: r for r in wh.table("fact_order").collect()}
    assert fact[edge.canonical("a1")].product_price == D("20.00")
    assert fact[edge.canonical("a1")].order_product_id == edge.canonical("b2")
    assert fact[edge.canonical("a3")].order_product_id is None

    statuses = sorted(r.order_status for r in wh.table("dim_order_status").collect())
    assert statuses == ["delivered", "shipped", "unavailable"]
    customers = {r.customer_id: (r.customer_city, r.customer_state) for r in wh.table("dim_customer").collect()}
    assert customers == {edge.canonical("c1"): ("sao paulo", "SP"),
                         edge.canonical("c2"): ("Not informed", "RJ"),
                         edge.canonical("c3"): ("Not informed", "MG")}
    products = {r.product_id: r.product_category for r in wh.table("dim_product").collect()}
    assert products == {edge.canonical("b1"): "perfumaria", edge.canonical("b2"): "Not informed",
                        edge.canonical("b3"): "Not informed", edge.canonical("b4"): "bebes"}
    times = sorted((str(r.order_datetime), r.order_day, r.order_month, r.order_trimester, r.order_year,
                    r.order_hour) for r in wh.table("dim_time").collect())
    assert times == [("2017-10-02 10:56:33", "Monday", "October", 4, 2017, "10:56:33"),
                     ("2018-03-31 23:59:59", "Saturday", "March", 1, 2018, "23:59:59"),
                     ("2018-04-01 00:00:00", "Sunday", "April", 2, 2018, "00:00:00")]
    ids = [r.status_id for r in wh.table("dim_order_status").collect()]
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)


def test_second_load_inserts_nothing_and_keeps_keys(spark, scratch):
    folder = edge.build(os.path.join(scratch, "src"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.load(Sources(spark, folder, edge.FORMATS))
    before = {t: sorted(map(tuple, wh.table(t).collect())) for t in ("dim_order_status", "fact_order")}
    again = {r.table_name: r.rows_inserted for r in wh.load(Sources(spark, folder, edge.FORMATS)).collect()}
    assert set(again.values()) == {0}
    after = {t: sorted(map(tuple, wh.table(t).collect())) for t in ("dim_order_status", "fact_order")}
    assert before == after


def test_loaded_orders_never_change(spark, scratch):
    folder = edge.build(os.path.join(scratch, "src"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.load(Sources(spark, folder, edge.FORMATS))
    first = facts(wh)
    orders = [("a2", "c2", "delivered", "2018-03-31 23:59:59") if o[0] == "a2" else o for o in edge.ORDERS]
    edge.build(folder, orders=orders, reviews=edge.REVIEWS + [{"order_id": "a3", "review_score": 2}])
    wh.load(Sources(spark, folder, edge.FORMATS))
    second = facts(wh)
    assert second == first
    statuses = sorted(r.order_status for r in wh.table("dim_order_status").collect())
    assert statuses == ["delivered", "shipped", "unavailable"]


def test_second_review_keeps_the_first(spark, scratch):
    wh, counts = load(spark, scratch, reviews=edge.REVIEWS + [{"order_id": "a1", "review_score": 1}])
    assert counts["fact_order"] == 4
    assert facts(wh)[edge.canonical("a1")].score == 5


def test_customer_id_with_another_person_keeps_first_row(spark, scratch):
    wh, counts = load(spark, scratch, customers=edge.CUSTOMERS + [("c1", "u9", "natal", "RN")])
    assert counts["fact_order"] == 4
    assert facts(wh)[edge.canonical("a1")].customer_city == "sao paulo"


def test_missing_customer_is_not_informed(spark, scratch):
    wh, counts = load(spark, scratch, customers=[c for c in edge.CUSTOMERS if c[0] != "c2"])
    assert counts["fact_order"] == 4
    a2 = facts(wh)[edge.canonical("a2")]
    assert (a2.customer_city, a2.customer_state) == ("Not informed", "Not informed")


def test_null_status_and_time_form_one_member(spark, scratch):
    orders = [("a3", "c1", "", "") if o[0] == "a3" else o for o in edge.ORDERS]
    folder = edge.build(os.path.join(scratch, "src"), orders=orders)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.load(Sources(spark, folder, edge.FORMATS))
    wh.load(Sources(spark, folder, edge.FORMATS))
    assert wh.table("dim_order_status").filter(F.col("order_status").isNull()).count() == 1
    assert wh.table("dim_time").filter(F.col("order_datetime").isNull()).count() == 1
    a3 = wh.resolved_fact().filter(F.col("order_id") == edge.canonical("a3")).collect()[0]
    assert a3.order_status is None and a3.order_datetime is None


def test_untyped_payments_are_not_defined(spark, scratch):
    payments = [(o, n, "" if o == "a2" else t, i) for o, n, t, i in edge.PAYMENTS]
    wh, _ = load(spark, scratch, payments=payments)
    assert facts(wh)[edge.canonical("a2")].payment_method == "Not defined"


def test_no_review_documents(spark, scratch):
    wh, counts = load(spark, scratch, reviews=[])
    assert counts["fact_order"] == 4
    assert {r.score for r in facts(wh).values()} == {-1}


def test_missing_product_fails_the_fact_only(spark, scratch):
    with pytest.raises(LoadError, match="order_product_id"):
        load(spark, scratch, products=[p for p in edge.PRODUCTS if p[0] != "b2"])
    wh = Warehouse(spark, os.path.join(scratch, "base-warehouse"))
    assert wh.table("fact_order").count() == 0
    assert wh.table("dim_payment_method").count() == 4


def test_value_out_of_range_fails_the_fact(spark, scratch):
    items = [(o, n, p, "99999999.99" if o == "a2" else pr, fr) for o, n, p, pr, fr in edge.ITEMS]
    with pytest.raises(LoadError, match="payment_value"):
        load(spark, scratch, items=items)
    assert Warehouse(spark, os.path.join(scratch, "base-warehouse")).table("fact_order").count() == 0


@pytest.mark.parametrize("orders", [
    [("xyz", "c1", "delivered", "2017-10-02 10:56:33")] + edge.ORDERS[1:],
    [("a1", "c1", "delivered", "junk")] + edge.ORDERS[1:],
])
def test_malformed_id_or_time_raises(spark, scratch, orders):
    with pytest.raises((LoadError, PySparkException, Exception)):
        load(spark, scratch, orders=orders)
