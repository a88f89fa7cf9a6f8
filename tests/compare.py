"""Helpers to compare Spark results with DuckDB results as multisets."""

import decimal
import math

import duckdb

SOURCE_TABLES = ("order_headers", "order_lines", "order_payments", "shop_customers",
                 "catalog_products", "order_reviews", "category_names")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)
