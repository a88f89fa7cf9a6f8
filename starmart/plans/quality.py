"""Data-quality jobs over the raw sources: ingest report, missing-value
profile, key duplicates, orphans, invalid-value quarantine, id
canonicalisation, warehouse bound violations and payment deduplication.

All of them are single passes or partial-then-final aggregations over the
sources; none moves a whole table or group through one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import columns as C
from starmart.operators.checks import bound_violations
from starmart.operators.relational import keep_first
from starmart.plans import model as M
from starmart.schemas import (ID_COLUMNS, LOAD_SOURCES, MISSING_TOKENS, NATURAL_KEY,
                              SOURCE_KEY, SOURCES)
from starmart.sources.raw import ORD, Sources, with_row_number


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)



# -- ingest ------------------------------------------------------------------------

def ingest_raw_sources(src: Sources, stage_dir: str) -> DataFrame:
    """Read the six sources with their declared schemas (missing tokens as
    NULL), give every row its 1-based position, write a typed stage copy of
    each under ``stage_dir`` and report per source: rows_read,
    null_key_rows (rows whose key column is NULL) and distinct_keys."""
    reports = []
    for name in LOAD_SOURCES:
        staged_path = f"{stage_dir.rstrip('/')}/{name}"
        typed = with_row_number(src[name]).drop(ORD)
        typed.write.mode("overwrite").parquet(staged_path)
        staged = src.spark.read.parquet(staged_path)
        key = SOURCE_KEY[name]
        reports.append(staged.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_key_rows"),
            F.countDistinct(key).alias("distinct_keys"),
        ).select(F.lit(name).alias("source"), "rows_read", "null_key_rows", "distinct_keys"))
    return _union(reports)


def scan_review_documents(reviews: DataFrame) -> DataFrame:
    """Every review document with its score as a number (truncated; NULL
    when missing or not a number) and its arrival second, taken from the
    first 8 hex digits of ``_id``.  ``reviews`` should keep missing tokens
    as text so ``review_score_text`` is as stored."""
    return reviews.select(
        "_id", "order_id", F.col("review_score").alias("review_score_text"),
        C.score_number("review_score").alias("review_score"),
        arrival_second("_id").alias("arrival_second"))


def arrival_second(id_col: str = "_id"):
    """Seconds since 1970 encoded in the first 8 hex digits of a document id."""
    head = F.substring(F.col(id_col), 1, 8)
    return F.when(head.rlike("^[0-9a-fA-F]{8}$"), F.conv(head, 16, 10).cast("bigint"))


# -- profiles and checks ---------------------------------------------------------------

def missing_value_profile(src: Sources) -> DataFrame:
    """Per source column: rows, NULL values, values equal to a missing token
    (exact, case-sensitive) and non-empty values that are only white space.
    One aggregate pass per source."""
    out = []
    for name in LOAD_SOURCES:
        raw = src.raw(name)
        aggs, cols = [], []
        for f in SOURCES[name].fields:
            c = F.col(f.name)
            text = isinstance(f.dataType, T.StringType)
            aggs += [
                F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__n"),
                (F.count(F.when(c.isin(*MISSING_TOKENS), 1)) if text else F.lit(0)).alias(f"{f.name}__t"),
                (F.count(F.when(c.rlike(r"^\s+$"), 1)) if text else F.lit(0)).alias(f"{f.name}__b"),
            ]
            cols.append(f.name)
        one = raw.agg(F.count(F.lit(1)).alias("rows"), *aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("bigint").alias("null_rows"),
                     F.col(f"{c}__t").cast("bigint").alias("token_rows"),
                     F.col(f"{c}__b").cast("bigint").alias("blank_rows")) for c in cols]))
        out.append(one.select(F.lit(name).alias("source"), "rows", stacked.alias("s")).select(
            "source", "s.column_name", F.col("rows").cast("bigint").alias("rows"),
            "s.null_rows", "s.token_rows", "s.blank_rows"))
    return _union(out)


SOURCE_NATURAL_KEYS = {
    "order_headers": ("order_id",),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential", "payment_type"),
    "shop_customers": ("customer_id",),
    "catalog_products": ("product_id",),
    "order_reviews": ("review_id",),
}


def source_key_duplicates(src: Sources) -> DataFrame:
    """Natural keys of the raw sources that have a NULL part or occur on two
    or more rows, with their row count and number of different full rows.

    Two partial-then-final aggregations (by full row, then by key) instead
    of a distinct count, so a key repeated on a large share of rows is
    reduced map-side."""
    out = []
    for name, keys in SOURCE_NATURAL_KEYS.items():
        df = src[name].drop(ORD)
        cols = df.columns
        by_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        by_key = by_row.groupBy(*keys).agg(F.sum("_n").alias("rows"),
                                           F.count(F.lit(1)).alias("distinct_rows"))
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        flagged = by_key.filter(any_null | (F.col("rows") >= 2))
        out.append(flagged.select(
            F.lit(name).alias("source"),
            F.array(*[F.col(k).cast("string") for k in keys]).alias("key_value"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows")))
    return _union(out)


ORPHAN_REFERENCES = (
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("order_headers", "customer_id", "shop_customers", "customer_id"),
)


def orphan_child_rows(src: Sources) -> DataFrame:
    """Child values (exact text, non-NULL) with no parent row, with the
    number of child rows carrying each."""
    out = []
    for child, ccol, parent, pcol in ORPHAN_REFERENCES:
        counts = (src[child].filter(F.col(ccol).isNotNull())
                  .groupBy(F.col(ccol).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
        parents = src[parent].select(F.col(pcol).alias("value")).distinct()
        orphans = counts.join(parents, "value", "left_anti")
        out.append(orphans.select(F.lit(child).alias("child_table"),
                                  F.lit(ccol).alias("child_column"), "value",
                                  F.col("rows").cast("bigint").alias("rows")))
    return _union(out)


TEXT_TIMESTAMPS = {
    "order_headers": ("order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date"),
    "order_lines": ("shipping_limit_date",),
}
AMOUNTS = {"order_lines": ("price", "freight_value"), "order_payments": ("payment_value",)}


def _violations(name: str) -> list[tuple[str, object, str]]:
    rules = []
    cols = {f.name for f in SOURCES[name].fields}
    for c in ID_COLUMNS:
        if c in cols:
            rules.append((c, F.col(c).isNotNull() & C.canonical_uuid(c).isNull(), "bad_id"))
    for c in TEXT_TIMESTAMPS.get(name, ()):
        rules.append((c, F.col(c).isNotNull() & C.parse_timestamp(c).isNull(), "bad_timestamp"))
    if name == "order_reviews":
        s = C.score_number("review_score")
        rules.append(("review_score", F.col("review_score").isNotNull() &
                      (s.isNull() | (s < 1) | (s > 5)), "bad_score"))
    for c in AMOUNTS.get(name, ()):
        rules.append((c, F.col(c).isNotNull() & (F.col(c) < 0), "negative_amount"))
    return rules


def flag_invalid(df: DataFrame, name: str) -> DataFrame:
    """Add ``_violations``: an array of (column_name, bad_value, reason) for
    the row's invalid values (NULLs and missing tokens never count)."""
    rules = _violations(name)
    arr = F.array(*[F.when(cond, F.struct(F.lit(c).alias("column_name"),
                                          F.col(c).cast("string").alias("bad_value"),
                                          F.lit(reason).alias("reason")))
                    for c, cond, reason in rules])
    return df.withColumn("_violations", F.filter(arr, lambda x: x.isNotNull()))


def quarantine_invalid_rows(src: Sources, quarantine_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Validate every source row; write one quarantine row per invalid value
    (source, row_number, column_name, bad_value, reason) under
    ``quarantine_dir`` and return it read back, together with each source's
    rows that have no violation, unchanged."""
    out, clean = [], {}
    for name in LOAD_SOURCES:
        flagged = flag_invalid(with_row_number(src[name]), name)
        clean[name] = flagged.filter(F.size("_violations") == 0).drop("_violations", "row_number")
        out.append(flagged.select(F.lit(name).alias("source"), "row_number",
                                  F.explode("_violations").alias("v"))
                   .select("source", "row_number", "v.column_name", "v.bad_value", "v.reason"))
    path = f"{quarantine_dir.rstrip('/')}/quarantine"
    _union(out).write.mode("overwrite").parquet(path)
    return src.spark.read.parquet(path), clean


def canonical_ids(src: Sources) -> DataFrame:
    """Every distinct non-NULL id value per source column with its canonical
    lowercase 8-4-4-4-12 form (NULL when it is not a UUID)."""
    out = []
    for name in LOAD_SOURCES:
        for c in ID_COLUMNS:
            if c in src[name].columns:
                vals = src[name].select(F.col(c).alias("raw_id")).filter("raw_id IS NOT NULL").distinct()
                out.append(vals.select(F.lit(name).alias("source"), F.lit(c).alias("column_name"),
                                       "raw_id", C.canonical_uuid("raw_id").alias("canonical_id")))
    return _union(out)


def column_bound_violations(src: Sources) -> DataFrame:
    """Warehouse-bound values, before narrowing, that exceed their declared
    width or numeric range (see ``checks.bound_violations``)."""
    e = M.enriched_orders(src, strict=False)
    tables = {
        "dim_order_status": M.dim_order_status(e),
        "dim_time": M.dim_time(e),
        "dim_customer": M.dim_customer(e, strict=False),
        "dim_product": M.dim_product(src["catalog_products"], strict=False),
        "dim_payment_method": M.dim_payment_method(e),
        "fact_order": e.select(C.canonical_uuid("order_id").alias("order_id"), "payment_value",
                               "product_price", "freight_value", "installments", "number_of_items"),
    }
    return _union([bound_violations(df, t, NATURAL_KEY[t]) for t, df in tables.items()])


def distinct_payments(payments: DataFrame) -> DataFrame:
    """First payment row per (order, sequence, type) in arrival order; NULL
    type equals NULL type; orphans kept."""
    first = keep_first(payments, ["order_id", "payment_sequential", "payment_type"])
    return first.select("order_id", "payment_sequential", "payment_type",
                        "payment_installments", "payment_value")


def status_change_audit(headers: DataFrame) -> DataFrame:
    """Orders whose header rows carry two or more distinct statuses (NULL
    counted as a value): first and last status in arrival order, header
    rows and distinct statuses."""
    g = headers.groupBy("order_id").agg(
        F.min(F.struct(F.col(ORD).alias("o"), F.col("order_status").alias("s"))).alias("_first"),
        F.max(F.struct(F.col(ORD).alias("o"), F.col("order_status").alias("s"))).alias("_last"),
        F.count(F.lit(1)).alias("header_rows"),
        (F.countDistinct("order_status") +
         F.max(F.when(F.col("order_status").isNull(), 1).otherwise(0))).alias("distinct_statuses"))
    return g.filter(F.col("distinct_statuses") >= 2).select(
        "order_id", F.col("_first.s").alias("first_status"), F.col("_last.s").alias("last_status"),
        F.col("header_rows").cast("bigint"), F.col("distinct_statuses").cast("bigint"))


def orders_without_lines(src: Sources) -> DataFrame:
    """Orders (first header row) that no order line carries, with their
    status, purchase time text and whether a payment or review exists."""
    heads = M.first_headers(src["order_headers"].select(
        "order_id", "order_status", "order_purchase_timestamp", ORD)).drop(ORD)
    lines = src["order_lines"].select("order_id").distinct()
    pays = src["order_payments"].select("order_id").distinct().withColumn("has_payment", F.lit(True))
    revs = src["order_reviews"].select("order_id").distinct().withColumn("has_review", F.lit(True))
    missing = heads.join(lines, "order_id", "left_anti")
    return (missing.join(pays, "order_id", "left").join(revs, "order_id", "left")
            .select("order_id", "order_status", "order_purchase_timestamp",
                    F.coalesce("has_payment", F.lit(False)).alias("has_payment"),
                    F.coalesce("has_review", F.lit(False)).alias("has_review")))
