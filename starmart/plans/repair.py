"""Bring a loaded warehouse up to date with its sources.

Loads never change a row, so an order keeps the values it had when it was first
loaded.  A repair adds what is missing, finds the orders whose lines, payments,
reviews or headers say something else by now, and writes a new version of the
tables concerned.  Readers see the old version until the new one is complete, and
generated keys stay, as they hash natural values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import model as M
from starmart.plans.audit import AUDITED, stale_fact_audit
from starmart.plans.load import CODEC, Warehouse, delete_path
from starmart.schemas import PRIMARY_KEY
from starmart.session import require_ansi
from starmart.sources.raw import Sources


def _correct_members(wh: Warehouse, table: str, wanted: DataFrame) -> None:
    """Rewrite a dimension if members of it have other attributes by now."""
    stored, key = wh.table(table), PRIMARY_KEY[table]
    others = [c for c in stored.columns if c != key]
    new = wanted.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_{c}") for c in others])
    joined = stored.join(new, F.col(key) == F.col("_key"), "left")
    differs = F.lit(False)
    for c in others:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_{c}"))
    if not joined.filter(F.col("_key").isNotNull() & differs).isEmpty():
        wh.write_version(table, joined.select(key, *[F.when(F.col("_key").isNull(), F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in others]))


def repair(wh: Warehouse, src: Sources) -> DataFrame:
    """Correct every stale order; returns what was corrected, as ``stale_fact_audit``
    lists it: ``order_id``, ``column_name``, ``loaded_value``, ``current_value``.

    New orders and members are loaded first.  Orders that the sources no longer hold
    stay as they are, and so do those that are not stale.  A second repair finds
    nothing and writes nothing."""
    require_ansi(wh.spark)
    name = uuid.uuid4().hex[:12]
    path, stage = f"{wh.root}/repairs/{name}", f"{wh.root}/_stage/repair-{name}"
    try:
        # The load, the audit and the new versions all read the orders of the sources.
        M.enriched_orders(src).write.option("compression", CODEC).parquet(stage)
        return _repair(wh, src, wh.spark.read.parquet(stage), path)
    finally:
        delete_path(wh.spark, stage)


def _repair(wh: Warehouse, src: Sources, enriched: DataFrame, path: str) -> DataFrame:
    wh.load(src, enriched=enriched)
    stale_fact_audit(wh.resolved_fact("order_id", *AUDITED), src, enriched).write.parquet(path)
    corrected = wh.spark.read.parquet(path)
    if corrected.isEmpty():
        return corrected
    current = M.warehouse_tables(src, enriched=enriched)
    for table in ("dim_customer", "dim_product"):
        _correct_members(wh, table, current[table])
    ids, fact = corrected.select("order_id").distinct(), wh.table("fact_order")
    fresh = current["fact_order"].join(ids, "order_id", "left_semi").select(fact.columns)
    wh.write_version("fact_order", fact.join(ids, "order_id", "left_anti").unionByName(fresh))
    return corrected
