"""Relational building blocks: keep-first deduplication, grouped maxima,
insert-only anti joins, key lookups and size-checked broadcasts.

They are thin, declarative compositions of DataFrame operations so Catalyst
keeps pruning columns and pushing filters through them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORD = "_ord"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def keep_first(df: DataFrame, keys: str | Sequence[str], order: str | Column = ORD) -> DataFrame:
    """Keep the first row, in arrival order, of each key.

    NULL key parts group together.  Planned as a window group limit: every map
    task already keeps only its first row per key before the shuffle, so a hot
    key costs no more than any other."""
    order_col = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*_keys(keys)).orderBy(order_col)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_per_key(df: DataFrame, key: str, order: str = ORD) -> DataFrame:
    """``keep_first`` for few columns, without ``order``, as an aggregation: Spark then
    knows that ``key`` is unique and leaves out a left join that adds no column in use."""
    others = [c for c in df.columns if c not in (key, order)]
    return df.groupBy(key).agg(F.min(F.struct(order, *others)).alias("_first")).select(key, *[F.col("_first")[c].alias(c) for c in others])


def max_per_group(df: DataFrame, key: str | Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Highest value of ``col`` per key (partial aggregation before the shuffle)."""
    return df.groupBy(*_keys(key)).agg(F.max(col).alias(alias or col))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL equals NULL."""
    return df.select(*cols).distinct()


def null_safe_condition(left: DataFrame, right: DataFrame,
                        pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def anti_join_new_rows(source: DataFrame, target: DataFrame, key: str,
                       target_key: str | None = None) -> DataFrame:
    """Rows of ``source`` whose natural key is not yet in ``target``; NULL
    matches NULL, so a NULL member is inserted once."""
    tk = target_key or key
    tgt = target.select(F.col(tk).alias("_tk"))
    return source.join(tgt, source[key].eqNullSafe(tgt["_tk"]), "left_anti")


def lookup_key(df: DataFrame, dim: DataFrame, value_col: str, dim_value_col: str,
               key_col: str, alias: str) -> DataFrame:
    """Add ``alias`` = the dimension key whose natural value equals the row's
    value (NULL matches the NULL member); NULL when there is no member.

    The join strategy is left to adaptive execution: a dimension measured
    under the broadcast threshold (statuses, payment labels) is broadcast,
    one that grows with the fact (timestamps) is joined by shuffle."""
    d = dim.select(F.col(dim_value_col).alias("_lv"), F.col(key_col).alias(alias))
    out = df.join(d, df[value_col].eqNullSafe(d["_lv"]), "left")
    return out.drop("_lv")
