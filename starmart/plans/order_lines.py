"""The order fact at line grain: every item with its own product and seller and
an exact share of what the order paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.relational import keep_first
from starmart.plans import model as M
from starmart.plans import quality as Q
from starmart.schemas import NOT_INFORMED
from starmart.sources.raw import ORD, Sources


def _cents(amount: F.Column) -> F.Column:
    return (amount * 100).cast("decimal(18,0)")


def fact_order_line(src: Sources) -> DataFrame:
    """One row per (order_id, order_item_id) of orders that have a header.

    ``paid_value`` splits the order's payments over its lines in proportion to price
    and freight (in equal parts if these are 0), in whole cents: shares are
    rounded down, and the cents left over go one each to the first items.  So the
    lines of an order add up to exactly what it paid."""
    lines = keep_first(src["order_lines"].select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", ORD),
                       ["order_id", "order_item_id"]).drop(ORD)
    paid = Q.distinct_payments(src["order_payments"]).groupBy("order_id").agg(_cents(F.sum("payment_value")).alias("paid"))
    headers = M.first_headers(src["order_headers"].select("order_id", "customer_id", "order_status", "order_purchase_timestamp", ORD)).drop(ORD)
    places = M.first_customers(src["shop_customers"].select("customer_id", "customer_city", "customer_state", ORD))
    products = keep_first(src["catalog_products"].select("product_id", "product_category_name", ORD), "product_id") \
        .select("product_id", C.category_label("product_category_name").alias("product_category"))

    order = Window.partitionBy("order_id")
    worth = lines.join(headers, "order_id").join(paid, "order_id", "left") \
        .withColumn("weight", _cents(F.col("price") + F.coalesce("freight_value", F.lit(0)))) \
        .withColumn("weight", F.when(F.sum("weight").over(order) == 0, F.lit(1).cast("decimal(18,0)")).otherwise(F.col("weight"))) \
        .withColumn("weights", F.sum("weight").over(order).cast("decimal(19,0)")) \
        .withColumn("share", F.expr("(paid * weight) div weights"))
    left_over = F.col("paid") - F.sum("share").over(order)
    extra = F.when(F.row_number().over(order.orderBy("order_item_id")) <= left_over, 1).otherwise(0)
    shared = worth.withColumn("paid_value", ((F.col("share") + extra).cast("decimal(20,0)") / 100).cast("decimal(20,2)"))
    return shared.join(places, "customer_id", "left").join(products, "product_id", "left").select(
        "order_id", "order_item_id", "product_id", "seller_id", "product_category", "order_status",
        C.parse_timestamp("order_purchase_timestamp").alias("order_datetime"),
        C.fill_label("customer_city", NOT_INFORMED).alias("customer_city"), C.fill_label("customer_state", NOT_INFORMED).alias("customer_state"),
        "price", "freight_value", "paid_value")
