"""Insert-only loading of the star schema into Parquet tables.

A warehouse is a folder with one Parquet table per warehouse table.  A load
(``Warehouse.load``):

1. creates the six tables if absent, keeping existing rows;
2. builds the enriched orders once and writes them as a stage table, which
   both cuts the lineage and lets five tables reuse them;
3. for each table, dimensions first (the five dimensions side by side, as
   concurrent jobs), then the fact: computes its rows, keeps those whose
   natural key is not yet stored (NULL equals NULL), writes them to a stage
   table, checks the staged rows (keys, foreign keys, widths and ranges) and
   only then appends them;
4. drops the stage tables it wrote.

A load never updates or deletes a row, so a loaded order keeps its first-loaded
values until ``starmart.plans.repair`` corrects it.  Generated keys hash the natural value, so a rerun, a retried task or
a resumed load gives every member the same key.  Rerunning a load that
stopped anywhere, even inside an append, completes it: the anti join only
lets through what is still missing.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.checks import bound_violations, check_foreign_key, check_primary_key
from starmart.operators.relational import anti_join_new_rows
from starmart.plans import model
from starmart.plans.reports import fact_with
from starmart.schemas import (FOREIGN_KEYS, NATURAL_KEY, PRIMARY_KEY, TABLE_ORDER,
                              WAREHOUSE)
from starmart.session import require_ansi
from starmart.sources.raw import Sources


# Ids are random hexadecimal text, which this codec halves and the default keeps.
CODEC = "zstd"

# Fact keys that the load resolves by looking the natural value up in the
# stored dimension (``model.fact_rows``).
LOOKED_UP_KEYS = ("order_time_id", "order_payment_method_id", "order_status_id")


class LoadError(RuntimeError):
    """A table's new rows failed a check; nothing of that table was written."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data, taken from
    ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders under ``path`` whose writing was completed, in order of name."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(f for f in found if path_exists(spark, f"{f}/_SUCCESS"))


class Warehouse:
    """Six Parquet tables under ``root``.  A corrected table is a new version in a
    folder of its own, which replaces the old one as soon as it is complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        """The folder of the table's latest version."""
        return max(complete_folders(self.spark, f"{self.root}/versions/{table}"), default=f"{self.root}/{table}")

    def write_version(self, table: str, rows: DataFrame) -> None:
        """Store ``rows`` as the table's new content; earlier versions stay on disk."""
        n = len(complete_folders(self.spark, f"{self.root}/versions/{table}")) + 1
        model.narrow_to_schema(rows, table).write.option("compression", CODEC).parquet(f"{self.root}/versions/{table}/{n:06d}-{uuid.uuid4().hex[:12]}")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE[name]).parquet(self.path(name))

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in TABLE_ORDER}

    def create_tables(self) -> list[str]:
        """Create each table that is absent as an empty Parquet table with its
        fixed schema; existing tables and rows are left alone.  Returns the
        names created."""
        missing = [t for t in TABLE_ORDER if not path_exists(self.spark, self.path(t))]

        def create(t: str) -> None:
            empty = self.spark.createDataFrame([], WAREHOUSE[t])
            empty.coalesce(1).write.mode("errorifexists").parquet(self.path(t))

        # Six tiny independent jobs: submit them together.
        with ThreadPoolExecutor(max_workers=max(1, len(missing))) as pool:
            list(pool.map(create, missing))
        return missing

    def columns(self) -> DataFrame:
        """One row per warehouse column as stored: table_name, 1-based
        position, column_name, data_type."""
        rows = []
        for t in TABLE_ORDER:
            for i, f in enumerate(self.spark.read.parquet(self.path(t)).schema.fields, 1):
                rows.append((t, i, f.name, f.dataType.simpleString()))
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string")

    # -- loading ---------------------------------------------------------

    def _stage(self, df: DataFrame, stage_root: str, name: str) -> DataFrame:
        path = f"{stage_root}/{name}"
        df.write.mode("overwrite").option("compression", CODEC).parquet(path)
        return self.spark.read.parquet(path)

    def _check(self, table: str, new: DataFrame) -> None:
        """Run every check on a table's staged rows as one job and raise
        ``LoadError`` naming the table that lists every offending row."""
        pk, nk = PRIMARY_KEY[table], NATURAL_KEY[table]

        def problem(df: DataFrame, check: str, detail) -> DataFrame:
            return df.select(F.lit(check).alias("check"), detail.cast("string").alias("detail"))

        parts = [problem(C.unpacked(check_primary_key(C.packed(new, pk), pk), pk), f"primary key {pk} NULL or repeated",
                         F.to_json(F.struct(pk, "rows")))]
        if nk != pk:
            dup = new.groupBy(nk).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
            parts.append(problem(dup, f"natural key {nk} repeated", F.to_json(F.struct(nk, "rows"))))
        bounds = bound_violations(new, table, nk)
        parts.append(problem(bounds, "value out of bounds", F.to_json(F.struct(*bounds.columns))))
        if table == "fact_order":
            # Time, status and payment keys were just looked up in the stored
            # dimensions, so each non-NULL one has its member; checking them
            # again would join the fact to the time dimension a second time.
            for fk, (dim, dim_key) in FOREIGN_KEYS.items():
                if fk in LOOKED_UP_KEYS:
                    continue
                bad = C.unpacked(check_foreign_key(C.packed(new.select("order_id", fk), "order_id", fk), fk, C.packed(self.table(dim), dim_key), dim_key), "order_id", fk)
                parts.append(problem(bad, f"{fk} not in {dim}", F.to_json(F.struct("order_id", fk))))
            parts.append(problem(new.filter(F.col("order_customer_id").isNull()),
                                 "order without customer id", F.col("order_id")))
        problems = parts[0]
        for p in parts[1:]:
            problems = problems.unionByName(p)
        path = new_folder(self.spark, f"violations-{table}")
        problems.write.parquet(path)
        found = self.spark.read.parquet(path).groupBy("check").agg(
            F.count("*").alias("n"), F.min("detail").alias("detail")).orderBy("check").collect()
        if found:
            raise LoadError(f"{table}: " + " | ".join(f"{r.check}: {r.n} rows, such as {r.detail}" for r in found)
                            + f"; all are listed in {path}")
        delete_path(self.spark, path)

    def _new_rows(self, table: str, enriched: DataFrame, src: Sources) -> DataFrame:
        """Rows of ``table`` whose natural key is not yet stored (NULL equals
        NULL)."""
        if self.table(table).isEmpty():  # nothing to compare with, so no row has to move
            return self._candidates(table, enriched, src)
        if table in model.VALUE_DIMENSIONS:  # members are derived from new values only
            value = model.VALUE_DIMENSIONS[table]
            return self._candidates(table, anti_join_new_rows(enriched.select(value).distinct(), self.table(table), value), src)
        if table != "fact_order":
            key = NATURAL_KEY[table]
            return C.unpacked(anti_join_new_rows(C.packed(self._candidates(table, enriched, src), key), C.packed(self.table(table), key), key), key)
        # Orders already in the fact are dropped before their keys are looked
        # up, so a reload that brings few new orders joins only those to the
        # time dimension.
        ids = ("order_id", "customer_id", "product_id")
        keyed = C.packed(enriched, *ids[1:]).withColumn("order_id", C.packed_uuid(C.canonical_uuid_strict("order_id", "order_id")))
        unloaded = anti_join_new_rows(keyed, C.packed(self.table("fact_order"), "order_id"), "order_id")
        return self._candidates(table, C.unpacked(unloaded, *ids), src)

    def _candidates(self, table: str, enriched: DataFrame, src: Sources) -> DataFrame:
        if table == "dim_order_status":
            return model.dim_order_status(enriched)
        if table == "dim_time":
            return model.dim_time(enriched)
        if table == "dim_customer":
            return model.dim_customer(enriched)
        if table == "dim_product":
            return model.dim_product(src["catalog_products"])
        if table == "dim_payment_method":
            return model.dim_payment_method(enriched)
        return model.fact_rows(enriched, self.table("dim_order_status"), self.table("dim_time"),
                               self.table("dim_payment_method"))

    def load(self, src: Sources, tables: Sequence[str] = TABLE_ORDER,
             orders: Callable[[DataFrame], DataFrame] | None = None,
             enriched: DataFrame | None = None) -> DataFrame:
        """Load the sources into the named tables (all six by default, always
        in dimension-first order); return one row per table loaded with the
        rows it inserted.  ``orders`` optionally narrows the enriched orders
        to load (dimensions then hold only the values of those orders);
        ``enriched`` gives the sources' enriched orders if they are stored already.
        A table's rows are checked before any is appended; a failed check
        raises ``LoadError`` and leaves the tables that passed loaded (a
        failed dimension stops the fact)."""
        unknown = set(tables) - set(TABLE_ORDER)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        require_ansi(self.spark)
        self.create_tables()
        run_stage = f"{self.root}/_stage/run-{uuid.uuid4().hex[:12]}"
        try:
            if enriched is None or orders is not None:
                enriched = model.enriched_orders(src, strict=True) if enriched is None else enriched
                enriched = self._stage(orders(enriched) if orders else enriched, run_stage, "enriched_orders")

            def load_table(table: str) -> int:
                new = self._new_rows(table, enriched, src)
                staged = self._stage(new, run_stage, table)
                self._check(table, staged)
                n = staged.count()
                if n:
                    model.narrow_to_schema(staged, table).write.mode("append").option("compression", CODEC).parquet(self.path(table))
                return n

            # The dimensions depend only on the staged orders and the catalogue,
            # so their jobs are submitted together; the fact reads the stored
            # dimensions and goes last.
            dims = [t for t in TABLE_ORDER if t in tables and t != "fact_order"]
            with ThreadPoolExecutor(max_workers=max(1, len(dims))) as pool:
                futures = {t: pool.submit(load_table, t) for t in dims}
            errors = [f.exception() for f in futures.values() if f.exception() is not None]
            if errors:
                raise errors[0]
            counts = [(t, futures[t].result()) for t in dims]
            if "fact_order" in tables:
                counts.append(("fact_order", load_table("fact_order")))
        finally:
            delete_path(self.spark, run_stage)
        return self.spark.createDataFrame(counts, "table_name string, rows_inserted bigint")

    def resolved_fact(self, *columns: str) -> DataFrame:
        """Fact rows with their keys resolved back to natural values."""
        return resolve_fact(self.tables(), *columns)


RESOLVED = ("order_id", "order_status", "order_datetime", "payment_method", "customer_city", "customer_state",
            "product_category", "score", "installments", "number_of_items", "payment_value")


def resolve_fact(wh: dict[str, DataFrame], *columns: str) -> DataFrame:
    """Fact rows joined to their dimensions (left joins), natural values
    instead of keys: order_status, order_datetime, payment_method,
    customer_city, customer_state, product_category and the measures.  If
    ``columns`` are named, only those, joined to no more dimensions than they need."""
    columns = columns or RESOLVED
    dims = [d for d in ("dim_order_status", "dim_time", "dim_payment_method", "dim_customer", "dim_product")
            if {f.name for f in WAREHOUSE[d].fields} & set(columns)]
    if isinstance(wh, model.DerivedTables):
        return fact_with(wh, *dims).select(*columns)
    packed = {**wh, "fact_order": C.packed(wh["fact_order"], "order_id", "order_customer_id", "order_product_id"),
              "dim_customer": C.packed(wh["dim_customer"], "customer_id"), "dim_product": C.packed(wh["dim_product"], "product_id")}
    found = fact_with(packed, *dims).select(*columns)
    ids = [c for c in ("order_id", "order_customer_id", "order_product_id") if c in columns]
    return C.unpacked(found, *ids)
