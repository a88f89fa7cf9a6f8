"""Integrity checks that a relational database would enforce with keys.

Parquet tables carry no constraints, so each check is a job that returns the
offending rows (empty when all is well).  The loader runs them on a table's
new rows before appending any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import MONEY_COLUMNS, SMALLINT_COLUMNS, WIDTHS


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or appear on more than one row, with counts.
    Aggregated map-side first, so a repeated hot key is no burden."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col(key).isNull() | (F.col("rows") > 1))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL values that appear on more than one row (NULLs are exempt)."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1)


def check_foreign_key(df: DataFrame, fk: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Rows whose non-NULL ``fk`` has no row in ``dim``."""
    keys = dim.select(F.col(dim_key).alias("_dk")).distinct()
    return df.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_dk"), "left_anti")


def _money_violation(c):
    limit = F.lit(99999999.99).cast("decimal(10,2)")
    too_big = F.abs(c) > limit
    too_fine = (c * 100) != F.floor(c * 100)
    return c.isNotNull() & (too_big | too_fine)


def _smallint_violation(c):
    return c.isNotNull() & ((c < -32768) | (c > 32767))


def bound_violations(df: DataFrame, table: str, natural_key: str,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Values of ``table``'s rows that would not fit their declared width or
    range: text longer than its width (Unicode characters), SMALLINT
    columns outside -32768..32767, money outside ±99999999.99 or with more
    than two decimals.  One row per violating value: table_name,
    natural_key (as text), column_name, value (as text)."""
    cols = set(columns if columns is not None else df.columns)
    checks = []
    for (t, c), width in WIDTHS.items():
        if t == table and c in cols:
            checks.append((c, F.col(c).isNotNull() & (F.length(c) > width)))
    for c in SMALLINT_COLUMNS:
        if c in cols:
            checks.append((c, _smallint_violation(F.col(c))))
    for c in MONEY_COLUMNS:
        if c in cols:
            checks.append((c, _money_violation(F.col(c))))
    nk = F.col(natural_key)
    if dict(df.dtypes).get(natural_key, "").startswith("timestamp"):
        nk_text = F.date_format(nk, "yyyy-MM-dd HH:mm:ss")
    else:
        nk_text = nk.cast("string")
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, natural_key string, column_name string, value string")
    # One pass: each row yields the list of its violating columns.
    hits = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(c).alias("column_name"),
                                        F.col(c).cast("string").alias("value")))
                  for c, cond in checks]),
        lambda x: x.isNotNull())
    exploded = df.select(nk_text.alias("natural_key"), F.explode(hits).alias("h"))
    return exploded.select(F.lit(table).alias("table_name"), "natural_key",
                           F.col("h.column_name").alias("column_name"),
                           F.col("h.value").alias("value"))
