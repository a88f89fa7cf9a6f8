"""Sales reports kept as stored summaries that grow with each load.

A refresh adds up only the fact files written since the last one and stores
their partial sums as one batch, together with the names of those files.  A batch
counts once it is complete and while its files are still the fact's, so an
interrupted refresh is done again, a repeated one adds nothing, and after a repair,
which writes the fact anew, everything is counted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.load import Warehouse, complete_folders
from starmart.plans.reports import fact_with
from starmart.schemas import WAREHOUSE

#: The reports and their grouping columns.
SUMMARIES = {
    "sales_by_period": ("order_year", "order_trimester"),
    "sales_by_location": ("customer_state", "customer_city"),
    "sales_by_category": ("product_category", "order_year"),
    "sales_by_payment_method": ("payment_method",),
    "sales_by_status": ("order_status",),
}
FILE = "file"  # marks the rows that name a batch's files
BATCH = "summary string, group_1 string, group_2 string, orders bigint, revenue decimal(38,2), scores bigint, scored bigint"


def _batches(wh: Warehouse) -> tuple[DataFrame, set[str]]:
    """The sums of all batches that still hold, and the fact files they cover."""
    current = set(wh.table("fact_order").inputFiles())
    held, covered = [], set()
    for folder in complete_folders(wh.spark, f"{wh.root}/sales_summaries"):
        files = {r.group_1 for r in wh.spark.read.schema(BATCH).parquet(folder).filter(F.col("summary") == FILE).select("group_1").collect()}
        if files <= current and not files & covered:
            held.append(folder)
            covered |= files
    sums = wh.spark.read.schema(BATCH).parquet(*held) if held else wh.spark.createDataFrame([], BATCH)
    return sums.filter(F.col("summary") != FILE), covered


def refresh(wh: Warehouse) -> int:
    """Add the fact files that no batch covers; returns their number."""
    spark = wh.spark
    new = sorted(set(wh.table("fact_order").inputFiles()) - _batches(wh)[1])
    if not new:
        return 0
    tables = {**wh.tables(), "fact_order": spark.read.schema(WAREHOUSE["fact_order"]).parquet(*new)}
    fact = fact_with(tables, "dim_time", "dim_customer", "dim_product", "dim_payment_method", "dim_order_status")
    keys = [F.struct(F.lit(name).alias("summary"), F.col(cols[0]).cast("string").alias("group_1"),
                     (F.col(cols[1]) if len(cols) > 1 else F.lit(None)).cast("string").alias("group_2")) for name, cols in SUMMARIES.items()]
    scored = F.col("score") != -1
    sums = fact.select(F.explode(F.array(*keys)).alias("key"), "payment_value", "score").groupBy("key.summary", "key.group_1", "key.group_2").agg(
        F.count("*").alias("orders"), F.sum("payment_value").cast("decimal(38,2)").alias("revenue"),
        F.sum(F.when(scored, F.col("score"))).alias("scores"), F.count(F.when(scored, 1)).alias("scored"))
    files = spark.createDataFrame([(FILE, f) for f in new], "summary string, group_1 string")
    sums.unionByName(files, allowMissingColumns=True).write.parquet(f"{wh.root}/sales_summaries/batch-{uuid.uuid4().hex[:12]}")
    return len(new)


def sales_summaries(wh: Warehouse) -> DataFrame:
    """The stored summaries: ``summary`` names the report, ``group_1`` and ``group_2``
    its groups as text; measures as in the reports."""
    return _batches(wh)[0].groupBy("summary", "group_1", "group_2").agg(
        F.sum("orders").alias("order_count"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        (F.sum("scores") / F.sum("scored")).alias("avg_score"), F.sum("scored").alias("scored")) \
        .withColumn("avg_score", F.when(F.col("scored") > 0, F.col("avg_score"))).drop("scored")
