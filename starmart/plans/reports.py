"""Reports over the warehouse tables.

Each report takes the six tables as a dict of DataFrames (stored tables from
``Warehouse.tables()`` or the same rows from ``model.warehouse_tables``) and
joins the fact to its dimensions with left joins, so every order counts even
when a dimension has no member for it.

Common measures: ``order_count`` = fact rows, ``revenue`` = sum of
``payment_value`` (NULLs ignored), ``avg_score`` = mean score over orders
whose score is not -1.  Aggregations run partial-then-final, so a hot group
(one state or category with a large share of orders) is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.model import DerivedTables


Tables = dict[str, DataFrame]


def order_count() -> Column:
    return F.count(F.lit(1)).alias("order_count")


def revenue(col: str = "payment_value", name: str = "revenue") -> Column:
    return F.sum(col).cast("decimal(20,2)").alias(name)


def avg_score() -> Column:
    return F.avg(F.when(F.col("score") != -1, F.col("score"))).cast("double").alias("avg_score")


def fact_with(wh: Tables, *dims: str) -> DataFrame:
    """The fact joined (left) to the named dimensions on their keys.

    No join strategy is forced: adaptive execution broadcasts a dimension
    only when its measured size is under the broadcast threshold (statuses,
    payment labels) and joins the others (time, customers, products, which
    grow with the fact) by shuffle.  Tables derived from sources in the
    same plan (``model.DerivedTables``) compute the time, status and payment
    members from the order row instead of joining them."""
    if isinstance(wh, DerivedTables):
        return wh.fact_with(dims, lambda f, d: _join_dimension(f, wh, d))
    f = wh["fact_order"]
    for d in dims:
        f = _join_dimension(f, wh, d)
    return f


def _join_dimension(f: DataFrame, wh: Tables, d: str) -> DataFrame:
    """``f`` joined (left) to one dimension on its key."""
    if d == "dim_time":
        t = wh["dim_time"].withColumnRenamed("order_time_id", "_tk")
        f = f.join(t, f.order_time_id == t._tk, "left").drop("_tk")
    elif d == "dim_product":
        p = wh["dim_product"].withColumnRenamed("product_id", "_pk")
        f = f.join(p, f.order_product_id == p._pk, "left").drop("_pk")
    elif d == "dim_customer":
        c = wh["dim_customer"].withColumnRenamed("customer_id", "_ck")
        f = f.join(c, f.order_customer_id == c._ck, "left").drop("_ck")
    elif d == "dim_order_status":
        s = wh["dim_order_status"].withColumnRenamed("status_id", "_sk")
        f = f.join(s, f.order_status_id == s._sk, "left").drop("_sk")
    elif d == "dim_payment_method":
        m = wh["dim_payment_method"].withColumnRenamed("payment_method_id", "_mk")
        f = f.join(m, f.order_payment_method_id == m._mk, "left").drop("_mk")
    else:
        raise ValueError(d)
    return f


def _sales(wh: Tables, dims: tuple[str, ...], keys: list[str]) -> DataFrame:
    return fact_with(wh, *dims).groupBy(*keys).agg(order_count(), revenue(), avg_score())


def sales_by_period(wh: Tables) -> DataFrame:
    """Orders, revenue and average score by purchase year and quarter."""
    return _sales(wh, ("dim_time",), ["order_year", "order_trimester"])


def sales_by_location(wh: Tables) -> DataFrame:
    """Orders, revenue and average score by customer state and city (text as
    loaded; 'SP' and 'sp' are different groups)."""
    return _sales(wh, ("dim_customer",), ["customer_state", "customer_city"])


def sales_by_category(wh: Tables) -> DataFrame:
    """Orders, revenue and average score by product category of the order's
    first line and purchase year; orders without lines form the NULL
    category."""
    return _sales(wh, ("dim_product", "dim_time"), ["product_category", "order_year"])


def sales_by_payment_method(wh: Tables) -> DataFrame:
    """Orders, revenue and average score by payment combination."""
    return _sales(wh, ("dim_payment_method",), ["payment_method"])


def sales_by_status(wh: Tables) -> DataFrame:
    """Orders, revenue and average score by order status (exact text)."""
    return _sales(wh, ("dim_order_status",), ["order_status"])


def sales_by_category_english(wh: Tables, category_names: DataFrame) -> DataFrame:
    """Category sales over all years with the English category name; NULL
    when the translation table has no row for the category."""
    by_cat = _sales(wh, ("dim_product",), ["product_category"])
    names = category_names.select(
        F.col("product_category_name").alias("_pc"),
        F.col("product_category_name_english").alias("category_english"))
    return by_cat.join(names, by_cat.product_category == names._pc, "left").select(
        "product_category", "category_english", "order_count", "revenue", "avg_score")


def sales_cube_state_category_year(wh: Tables) -> DataFrame:
    """Orders and revenue over every grouping of state, category and year
    (a cube), with ``grouping`` naming the grouped columns."""
    f = fact_with(wh, "dim_customer", "dim_product", "dim_time")
    cube = f.cube("customer_state", "product_category", "order_year").agg(
        order_count(), revenue(),
        F.grouping("customer_state").alias("_gs"),
        F.grouping("product_category").alias("_gc"),
        F.grouping("order_year").alias("_gy"))
    grouping = F.concat_ws(",",
                           F.when(F.col("_gs") == 0, F.lit("customer_state")),
                           F.when(F.col("_gc") == 0, F.lit("product_category")),
                           F.when(F.col("_gy") == 0, F.lit("order_year")))
    return cube.select(grouping.alias("grouping"), "customer_state", "product_category",
                       "order_year", "order_count", "revenue")


def sales_rollup_state_city(wh: Tables) -> DataFrame:
    """Revenue and orders by state and city, with state subtotals and a
    grand total (a rollup); ``level`` is 'city', 'state' or 'all'."""
    f = fact_with(wh, "dim_customer")
    r = f.rollup("customer_state", "customer_city").agg(
        order_count(), revenue(), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state").otherwise("all")
    return r.select(level.alias("level"), "customer_state", "customer_city",
                    "order_count", "revenue")


def monthly_revenue_growth(wh: Tables) -> DataFrame:
    """Monthly orders and revenue from the first to the last month with an
    order (empty months included), with the previous month's revenue and the
    month-over-month growth."""
    f = fact_with(wh, "dim_time").filter(F.col("order_datetime").isNotNull())
    monthly = f.groupBy(F.trunc(F.to_date("order_datetime"), "month").alias("month_start")).agg(
        order_count(), revenue())
    bounds = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                           .alias("month_start"))
    full = months.join(monthly, "month_start", "left").select(
        "month_start", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    # One row per month: the window runs over a few hundred rows at most.
    w = Window.orderBy("month_start")
    prev = F.lag("revenue").over(w)
    return full.select(
        "month_start", "order_count", "revenue", prev.alias("prev_revenue"),
        F.when(prev.isNotNull() & (prev != 0),
               ((F.col("revenue") - prev) / prev).cast("double")).alias("growth"))


def orders_by_weekday_hour(wh: Tables) -> DataFrame:
    """Order counts and revenue by weekday name and hour of the wall-clock
    purchase time."""
    f = fact_with(wh, "dim_time").filter(F.col("order_datetime").isNotNull())
    return f.groupBy(F.col("order_day"), F.hour("order_datetime").alias("hour")).agg(
        order_count(), revenue())


def top_categories_per_state(wh: Tables, k: int = 3) -> DataFrame:
    """Per customer state, the ``k`` categories with the most orders (ties by
    category); orders without lines are left out."""
    f = fact_with(wh, "dim_customer", "dim_product").filter(F.col("order_product_id").isNotNull())
    counts = f.groupBy("customer_state", "product_category").agg(order_count())
    w = Window.partitionBy("customer_state").orderBy(F.col("order_count").desc(),
                                                     F.col("product_category"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("customer_state", "rank", "product_category", "order_count")


def integrity_report(wh: Tables) -> DataFrame:
    """Violation counts of the warehouse's keys: primary keys NULL or
    repeated (six tables), natural keys repeated (statuses, payment labels,
    timestamps) and fact keys absent from their dimension (five)."""
    from starmart.schemas import FOREIGN_KEYS, NATURAL_KEY, PRIMARY_KEY, TABLE_ORDER
    parts = []
    for t in TABLE_ORDER:
        pk = PRIMARY_KEY[t]
        g = wh[t].groupBy(pk).agg(F.count(F.lit(1)).alias("n"))
        v = g.agg(F.coalesce(F.sum(F.when(F.col(pk).isNull() | (F.col("n") > 1), F.col("n"))),
                             F.lit(0)).alias("violations"))
        parts.append(v.select(F.lit("primary_key").alias("check_name"), F.lit(t).alias("table_name"),
                              F.lit(pk).alias("column_name"), "violations"))
    for t in ("dim_order_status", "dim_payment_method", "dim_time"):
        nk = NATURAL_KEY[t]
        g = wh[t].filter(F.col(nk).isNotNull()).groupBy(nk).agg(F.count(F.lit(1)).alias("n"))
        v = g.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))
        parts.append(v.select(F.lit("unique").alias("check_name"), F.lit(t).alias("table_name"),
                              F.lit(nk).alias("column_name"), "violations"))
    f = wh["fact_order"]
    for fk, (dim, dk) in FOREIGN_KEYS.items():
        keys = wh[dim].select(F.col(dk).alias("_dk")).distinct()
        bad = f.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_dk"), "left_anti")
        v = bad.agg(F.count(F.lit(1)).alias("violations"))
        parts.append(v.select(F.lit("foreign_key").alias("check_name"),
                              F.lit("fact_order").alias("table_name"),
                              F.lit(fk).alias("column_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("bigint"))


def warehouse_sql(spark: SparkSession, wh: Tables, sql_text: str) -> DataFrame:
    """Run user SQL over the six tables, registered as temporary views under
    their own names."""
    for name, df in wh.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql_text)
