"""Upkeep of a stored warehouse: late children of streamed orders, repairs and
sales summaries.  All rows are made up for these tests."""

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import load, model, repair, reports, summaries
from starmart.functions import columns
from starmart.plans.audit import load_and_audit, stale_fact_audit
from starmart.schemas import LOAD_SOURCES, SOURCES
from starmart.sources.raw import Sources, with_row_number
from starmart.streaming.fact_load import StreamingFactLoad
from tests.compare import rows


def key(n):
    return f"{n:032x}"


ORDERS = [{"order_id": key(i), "customer_id": key(100 + i % 2), "order_status": "shipped", "order_purchase_timestamp": f"2017-0{i}-01 10:00:00"} for i in range(1, 6)]
LINES = [{"order_id": key(i), "order_item_id": 1, "product_id": key(200 + i % 3), "seller_id": key(1), "price": Decimal(i), "freight_value": Decimal(1)} for i in range(1, 6)]
PAYMENTS = [{"order_id": key(i), "payment_sequential": 1, "payment_type": "boleto", "payment_installments": i, "payment_value": Decimal(i + 1)} for i in range(1, 6)]
REVIEWS = [{"_id": f"{i:024x}", "order_id": key(i), "review_score": str(i)} for i in range(1, 4)]
CUSTOMERS = [{"customer_id": key(100 + i), "customer_unique_id": key(i), "customer_zip_code_prefix": "01000", "customer_city": "recife", "customer_state": "PE"} for i in (0, 1)]
PRODUCTS = [{"product_id": key(200 + i), "product_category_name": ["bebes", "nan", "artes"][i]} for i in range(3)]
ALL = {"order_headers": ORDERS, "order_lines": LINES, "order_payments": PAYMENTS, "order_reviews": REVIEWS,
       "shop_customers": CUSTOMERS, "catalog_products": PRODUCTS}
# Old orders get another line, payment type and review after everything else.
LATE = {"order_lines": [{**LINES[0], "order_item_id": 4}], "order_payments": [{**PAYMENTS[1], "payment_sequential": 2, "payment_type": "voucher"}],
        "order_reviews": [{"_id": f"{9:024x}", "order_id": key(5), "review_score": "1"}]}


def deliver(spark, folder, tables, batch):
    """One more file per source; returns the folder of each."""
    for name, data in tables.items():
        if data:
            schema = SOURCES[name]
            frame = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in data], schema)
            staged = f"{folder}/staged-{batch}/{name}"
            frame.coalesce(1).write.parquet(staged)
            part = next(f for f in os.listdir(staged) if f.startswith("part-"))
            os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
            os.rename(f"{staged}/{part}", f"{folder}/{name}.parquet/{batch}.parquet")
    return {name: f"{folder}/{name}.parquet" for name in LOAD_SOURCES}


@pytest.mark.parametrize("closed", [None, datetime(2017, 3, 15)])
def test_streamed_orders_lose_no_late_child(spark, scratch, closed):
    """With a closing time, the late children are those of orders after it."""
    late = LATE if closed is None else {"order_reviews": LATE["order_reviews"], "order_lines": [{**LINES[3], "order_item_id": 7}]}
    inputs = deliver(spark, scratch, ALL, 1)
    StreamingFactLoad(spark, inputs, f"{scratch}/job").run(closed_before=closed)
    deliver(spark, scratch, late, 2)
    job = StreamingFactLoad(spark, inputs, f"{scratch}/job")
    if closed:
        assert job.warehouse.table("fact_order").count() == 3
    job.run(final=True)
    batch = load.Warehouse(spark, f"{scratch}/batch")
    batch.load(Sources(spark, scratch))
    assert rows(job.warehouse.resolved_fact()) == rows(batch.resolved_fact())


def test_repair_corrects_stale_orders_once(spark, scratch):
    deliver(spark, scratch, ALL, 1)
    wh = load.Warehouse(spark, f"{scratch}/wh")
    wh.load(Sources(spark, scratch))
    summaries.refresh(wh)
    keys = {t: rows(wh.table(t)) for t in ("dim_payment_method", "dim_time", "dim_customer")}
    deliver(spark, scratch, LATE, 2)
    corrected = repair.repair(wh, Sources(spark, scratch))
    assert {(r.order_id[-1], r.column_name) for r in corrected.collect()} == \
        {("1", "number_of_items"), ("1", "payment_value"), ("2", "payment_method"), ("5", "score")}
    fresh = load.Warehouse(spark, f"{scratch}/fresh")
    fresh.load(Sources(spark, scratch))
    assert rows(wh.resolved_fact()) == rows(fresh.resolved_fact())
    assert all(set(old) <= set(rows(wh.table(t))) for t, old in keys.items())
    assert stale_fact_audit(wh.resolved_fact(), Sources(spark, scratch)).isEmpty()
    version = wh.path("fact_order")
    assert repair.repair(wh, Sources(spark, scratch)).isEmpty() and wh.path("fact_order") == version
    summaries.refresh(wh)
    check_summaries(wh)


def test_a_load_and_its_audit_build_the_orders_once(spark, scratch, monkeypatch):
    deliver(spark, scratch, ALL, 1)
    wh = load.Warehouse(spark, f"{scratch}/wh")
    wh.load(Sources(spark, scratch))
    deliver(spark, scratch, LATE, 2)
    built, build = [], model.enriched_orders
    monkeypatch.setattr(model, "enriched_orders", lambda *args, **options: built.append(1) or build(*args, **options))
    found = {(r.order_id, r.column_name, r.loaded_value, r.current_value) for r in load_and_audit(wh, Sources(spark, scratch)).collect()}
    ids = {i: f"00000000-0000-0000-0000-{i:012x}" for i in (1, 2, 5)}
    assert found == {(ids[1], "number_of_items", "1", "4"), (ids[1], "payment_value", "2.00", "8.00"),
                     (ids[2], "payment_method", "boleto", "boleto, voucher"), (ids[5], "score", "-1", "1")}
    assert len(built) == 1


def test_packed_ids_are_small_and_keep_every_text(spark):
    plain = "0123456789abcdef" * 2
    uuid = "01234567-89ab-cdef-0123-456789abcdef"
    texts = [plain, uuid, plain.upper(), uuid + "\n", plain + "\n", "", "x", "\0" * 16, "\0" * 17, "é" * 8, None]
    found = spark.createDataFrame([(t,) for t in texts], "id string").select(
        "id", columns.packed_id("id").alias("packed")).select("id", "packed", columns.unpacked_id("packed").alias("again")).collect()
    assert [r.again for r in found] == texts and len({None if r.packed is None else bytes(r.packed) for r in found}) == len(texts)
    assert [len(r.packed) for r in found[:2]] == [17, 16]


def check_summaries(wh):
    found = summaries.sales_summaries(wh).collect()
    assert len(found) == len({(r.summary, r.group_1, r.group_2) for r in found})
    for name, groups in summaries.SUMMARIES.items():
        report = getattr(reports, name)(wh.tables())
        texts = [F.col(c).cast("string") for c in groups] + [F.lit(None).cast("string")] * (2 - len(groups))
        full = rows(report.select(*[t.alias(f"g{i}") for i, t in enumerate(texts)], "order_count", "revenue", "avg_score"))
        stored = summaries.sales_summaries(wh).filter(F.col("summary") == name).drop("summary")
        assert rows(stored) == full


def test_summaries_equal_a_recount_after_each_load(spark, scratch):
    deliver(spark, scratch, {**ALL, "order_headers": ORDERS[:2]}, 1)
    wh = load.Warehouse(spark, f"{scratch}/wh")
    for batch, orders in ((2, ORDERS[2:3]), (3, ORDERS[3:]), (4, ORDERS[:1])):
        wh.load(Sources(spark, scratch))
        assert summaries.refresh(wh) > 0 or batch == 4
        assert summaries.refresh(wh) == 0
        check_summaries(wh)
        deliver(spark, scratch, {"order_headers": orders}, batch)


def test_an_interrupted_refresh_is_done_again(spark, scratch):
    deliver(spark, scratch, ALL, 1)
    wh = load.Warehouse(spark, f"{scratch}/wh")
    wh.load(Sources(spark, scratch))
    summaries.refresh(wh)
    batch, = os.listdir(f"{scratch}/wh/sales_summaries")
    os.remove(f"{scratch}/wh/sales_summaries/{batch}/_SUCCESS")
    assert summaries.refresh(wh) > 0
    check_summaries(wh)


def exchanged(df):
    """Operators of the plan that move rows between tasks by a hash of their values."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_row_numbers_move_no_row(spark, scratch):
    deliver(spark, scratch, ALL, 1)
    deliver(spark, scratch, {"order_lines": LINES}, 2)
    numbered = with_row_number(Sources(spark, scratch)["order_lines"])
    assert exchanged(numbered) == 1  # the counts per file
    assert [r.row_number for r in numbered.orderBy("_ord").collect()] == list(range(1, 11))


def test_a_repair_reduces_the_sources_once(spark, scratch, monkeypatch):
    deliver(spark, scratch, ALL, 1)
    wh = load.Warehouse(spark, f"{scratch}/wh")
    wh.load(Sources(spark, scratch))
    deliver(spark, scratch, LATE, 2)
    calls, reduce = [], model.enriched_orders
    monkeypatch.setattr(model, "enriched_orders", lambda *a, **b: calls.append(a) or reduce(*a, **b))
    assert repair.repair(wh, Sources(spark, scratch)).count() == 4
    assert len(calls) == 1


def test_only_dimensions_in_use_are_joined(spark, scratch):
    deliver(spark, scratch, ALL, 1)
    wh = load.Warehouse(spark, f"{scratch}/wh")
    wh.load(Sources(spark, scratch))
    some = wh.resolved_fact("order_id", "order_status", "score")
    assert rows(some) == rows(wh.resolved_fact().select(some.columns))
    assert "dim_time" not in some._jdf.queryExecution().optimizedPlan().toString() and len(some.inputFiles()) < len(wh.resolved_fact().inputFiles())
