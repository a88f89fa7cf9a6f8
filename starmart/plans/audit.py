"""Audits and exports of a loaded warehouse.

* ``stale_fact_audit``: loads never update a fact row, so an order loaded
  before a later status, review, payment or line arrived keeps its old
  values.  This lists every such value against what the current sources
  give.
* ``export_fact_by_month``: publishes the resolved fact (natural values) as
  Parquet partitioned by purchase year and month; a rerun replaces the
  partitions it writes and never duplicates rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.plans import model as M
from starmart.plans.load import CODEC, Warehouse
from starmart.sources.raw import Sources

AUDITED = ("order_status", "payment_method", "customer_city", "product_category", "score",
           "installments", "number_of_items", "payment_value")


def current_values(src: Sources, enriched: DataFrame | None = None) -> DataFrame:
    """What a load of the current sources would give each order, in natural
    values, keyed by the canonical order id, packed; ``enriched`` gives the sources'
    enriched orders if they are stored already."""
    e = M.enriched_orders(src, strict=False) if enriched is None else enriched
    p = M.dim_product(src["catalog_products"], strict=False).withColumn("product_id", C.packed_uuid("product_id"))
    e = e.withColumns({"_pid": C.packed_uuid(C.canonical_uuid("product_id")), "order_id": C.packed_uuid(C.canonical_uuid("order_id"))})
    j = e.join(p, e._pid == p.product_id, "left")
    return j.select(
        "order_id", "order_status", "payment_method",
        "customer_city", "product_category", "score",
        F.col("installments").cast("smallint").alias("installments"),
        F.col("number_of_items").cast("smallint").alias("number_of_items"),
        F.col("payment_value").cast("decimal(10,2)").alias("payment_value"))


def _text(c: str) -> F.Column:
    return F.col(c).cast("string")


def stale_fact_audit(loaded: DataFrame, src: Sources, enriched: DataFrame | None = None) -> DataFrame:
    """One row per (order_id, column_name) whose loaded value differs,
    NULL-safe, from the current one; values as text (money with two
    decimals)."""
    cur = current_values(src, enriched)
    l_cols = [F.col(c).alias(f"l_{c}") for c in AUDITED]
    c_cols = [F.col(c).alias(f"c_{c}") for c in AUDITED]
    j = loaded.select(C.packed_id("order_id").alias("order_id"), *l_cols).join(cur.select("order_id", *c_cols), "order_id")
    diffs = F.array(*[
        F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"c_{c}")),
               F.struct(F.lit(c).alias("column_name"), _text(f"l_{c}").alias("loaded_value"),
                        _text(f"c_{c}").alias("current_value")))
        for c in AUDITED])
    return j.select(C.unpacked_id("order_id").alias("order_id"), F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("d")) \
        .select("order_id", "d.column_name", "d.loaded_value", "d.current_value")


def load_and_audit(wh: Warehouse, src: Sources) -> DataFrame:
    """Load the sources, then list what ``stale_fact_audit`` finds.  Both read the
    sources' enriched orders, which are built once and stay in the warehouse's
    folder for as long as the result is read."""
    path = f"{wh.root}/audits/{uuid.uuid4().hex[:12]}"
    M.enriched_orders(src).write.option("compression", CODEC).parquet(path)
    enriched = wh.spark.read.parquet(path)
    wh.load(src, enriched=enriched)
    return stale_fact_audit(wh.resolved_fact("order_id", *AUDITED), src, enriched)


def export_fact_by_month(resolved: DataFrame, folder: str) -> None:
    """Write the resolved fact partitioned by order_year and order_month of
    its purchase time (NULL time in one NULL partition).  Dynamic partition
    overwrite replaces exactly the partitions this run writes."""
    out = resolved.withColumn("order_year", F.year("order_datetime")) \
        .withColumn("order_month", F.month("order_datetime"))
    # No shuffle by month: each task writes the months it holds, so a busy
    # month is spread over many tasks instead of landing on one.
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_year", "order_month").parquet(folder))


def exported_months(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue per partition of an exported fact folder."""
    df = spark.read.parquet(folder)
    return df.groupBy(F.col("order_year").cast("int").alias("order_year"),
                      F.col("order_month").cast("int").alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("payment_value").cast("decimal(20,2)").alias("revenue"))
