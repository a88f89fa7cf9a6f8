"""The order warehouse as pure transforms from sources to tables.

``enriched_orders`` reduces the raw sources to one cleaned row per order;
the five dimensions and the fact are derived from it (products from the
catalogue).  Nothing here writes: ``starmart.plans.load`` appends these rows
to stored tables, and the reports aggregate them.

Plan shape.  Every child table is reduced to one row per ``order_id``
*before* it is joined (first line and item count, payment label and first
payment, first review), so the joins are 1:1 and all hash-partitioned on
``order_id``: each input is shuffled once and the joins line up without
further exchanges.  Customers join last on ``customer_id``; a customer id
holding a large share of orders is split by adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.relational import first_per_key, keep_first, lookup_key
from starmart.schemas import NOT_INFORMED, WAREHOUSE
from starmart.sources.raw import ORD, Sources

ENRICHED_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_datetime", "number_of_items",
    "product_id", "product_price", "freight_value", "payment_value", "payment_method",
    "installments", "customer_city", "customer_state", "score",
)


def first_headers(headers: DataFrame) -> DataFrame:
    """First header row per order_id (exact text)."""
    return keep_first(headers, "order_id")


def line_summary(lines: DataFrame) -> DataFrame:
    """Per order: highest item number and the first line's product, price and
    freight.  One aggregation over the largest table: the first line is the
    minimum of (arrival position, line) and the item count a maximum, both
    reduced map-side before the shuffle."""
    agg = lines.groupBy("order_id").agg(
        F.max("order_item_id").alias("number_of_items"),
        F.min(F.struct(F.col(ORD).alias("o"), "product_id", "price", "freight_value")).alias("_f"))
    return agg.select("order_id", "number_of_items",
                      F.col("_f.product_id").alias("product_id"),
                      F.col("_f.price").alias("product_price"),
                      F.col("_f.freight_value").alias("freight_value"))


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: the payment-combination label over all payment rows and the
    installments of the first payment row (even when NULL there)."""
    agg = payments.groupBy("order_id").agg(
        C.payment_label("payment_type").alias("payment_label"),
        F.min(F.struct(F.col(ORD).alias("o"), "payment_installments")).alias("_f"))
    return agg.select("order_id", "payment_label",
                      F.col("_f.payment_installments").alias("first_installments"))


def first_review_scores(reviews: DataFrame) -> DataFrame:
    """Per order: the score of its first review document, as a number."""
    first = first_per_key(reviews.select("order_id", "review_score", ORD), "order_id")
    return first.select("order_id", C.score_number("review_score").alias("review_number"))


def first_customers(customers: DataFrame) -> DataFrame:
    """First shop_customers row per customer_id."""
    return first_per_key(customers, "customer_id")


def enriched_orders(src: Sources, strict: bool = True) -> DataFrame:
    """One cleaned row per order (first header row per ``order_id``).

    * ``number_of_items``: highest item number of the order's lines.
    * ``product_id``, ``product_price``, ``freight_value``: the first line's.
    * ``payment_value`` = number_of_items × (product_price + freight_value),
      exact decimal, NULL if any part is NULL (see ``columns.order_value``).
    * ``payment_method``: the order's distinct payment types, sorted and
      joined with ', ', else 'Not defined'; ``installments``: the first
      payment row's, -1 when NULL or absent.
    * ``customer_city``/``customer_state``: first customer row's, 'Not
      informed' when missing; ``score``: first review's, -1 when missing.

    Children match on exact ``order_id`` text.  With ``strict`` an
    unparseable purchase time raises; otherwise it is NULL.  ``payment_value``
    stays unnarrowed here so bounds can be checked before loading.
    """
    headers = first_headers(C.packed(src["order_headers"].select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", ORD), "order_id", "customer_id"))
    lines = line_summary(C.packed(src["order_lines"].select(
        "order_id", "order_item_id", "product_id", "price", "freight_value", ORD), "order_id", "product_id"))
    pays = payment_summary(C.packed(src["order_payments"].select(
        "order_id", "payment_type", "payment_installments", ORD), "order_id"))
    reviews = first_review_scores(C.packed(src["order_reviews"], "order_id"))
    customers = first_customers(C.packed(src["shop_customers"].select(
        "customer_id", "customer_city", "customer_state", ORD), "customer_id"))

    def parse(c):
        return C.parse_timestamp_strict(c, "purchase time") if strict else C.parse_timestamp(c)

    orders = (headers.drop(ORD)
              .join(lines, "order_id", "left")
              .join(pays, "order_id", "left")
              .join(reviews, "order_id", "left")
              .join(customers, "customer_id", "left"))
    return orders.select(
        C.unpacked_id("order_id").alias("order_id"), C.unpacked_id("customer_id").alias("customer_id"), "order_status",
        parse(F.col("order_purchase_timestamp")).alias("order_datetime"),
        "number_of_items", C.unpacked_id("product_id").alias("product_id"), "product_price", "freight_value",
        C.order_value("number_of_items", "product_price", "freight_value").alias("payment_value"),
        C.payment_method("payment_label").alias("payment_method"),
        C.fill_sentinel("first_installments").alias("installments"),
        C.fill_label("customer_city", NOT_INFORMED).alias("customer_city"),
        C.fill_label("customer_state", NOT_INFORMED).alias("customer_state"),
        C.fill_sentinel("review_number").alias("score"),
    )


def enriched_orders_output(enriched: DataFrame) -> DataFrame:
    """``enriched_orders`` with money narrowed to decimal(10,2)."""
    return enriched.withColumn("payment_value", F.col("payment_value").cast("decimal(10,2)"))


def dim_order_status(enriched: DataFrame) -> DataFrame:
    """One member per status seen on an order's first header row (exact
    text; NULL is one member)."""
    d = enriched.select("order_status").distinct()
    return d.select(C.surrogate_key("dim_order_status", "order_status").alias("status_id"),
                    "order_status")


def dim_time(enriched: DataFrame) -> DataFrame:
    """One member per distinct purchase timestamp with calendar fields
    (wall-clock; a NULL timestamp is one member with all fields NULL)."""
    d = enriched.select("order_datetime").distinct()
    ts = F.col("order_datetime")
    return d.select(C.surrogate_key("dim_time", ts).alias("order_time_id"),
                    *[c.alias(name) for name, c in _member_columns("dim_time", ts)])


def _member_columns(table: str, value: Column) -> list[tuple[str, Column]]:
    """The non-key columns, by name, of the member of a value dimension
    (time, status, payment method) for one natural value."""
    if table == "dim_time":
        return [("order_datetime", value),
                ("order_day", C.weekday_name(value)),
                ("order_month", C.month_name(value)),
                ("order_trimester", F.quarter(value)),
                ("order_year", F.year(value)),
                ("order_date", F.to_date(value)),
                ("order_hour", C.time_of_day(value))]
    return [(VALUE_DIMENSIONS[table], value)]


def dim_customer(enriched: DataFrame, strict: bool = True) -> DataFrame:
    """Customers that have an order, with the city and state of their first
    customer row; ids canonicalised (a malformed id raises when ``strict``)."""
    canon = C.canonical_uuid_strict("customer_id", "customer_id") if strict \
        else C.canonical_uuid("customer_id")
    d = C.unpacked(C.packed(enriched.select("customer_id", "customer_city", "customer_state"), "customer_id").distinct(), "customer_id")
    return d.select(canon.alias("customer_id"), "customer_city", "customer_state")


def dim_product(products: DataFrame, strict: bool = True) -> DataFrame:
    """The whole catalogue, sold or not: first row per product_id, category
    with missing tokens and NULL as 'Not informed'."""
    canon = C.canonical_uuid_strict("product_id", "product_id") if strict \
        else C.canonical_uuid("product_id")
    first = keep_first(products.select("product_id", "product_category_name", ORD), "product_id")
    return first.select(canon.alias("product_id"),
                        C.category_label("product_category_name").alias("product_category"))


def dim_payment_method(enriched: DataFrame) -> DataFrame:
    """One member per payment-combination label seen on an order."""
    d = enriched.select("payment_method").distinct()
    return d.select(C.surrogate_key("dim_payment_method", "payment_method").alias("payment_method_id"),
                    "payment_method")


def fact_rows(enriched: DataFrame, status: DataFrame, time: DataFrame,
              payment: DataFrame, strict: bool = True) -> DataFrame:
    """Fact rows before narrowing: enriched orders with their dimension keys
    looked up from the given (stored) dimensions.  Money stays wide and item
    counts stay int so bounds can be checked before the cast."""
    canon = C.canonical_uuid_strict if strict else (lambda c, _w: C.canonical_uuid(c))
    ids = ("order_id", "customer_id", "product_id")
    f = lookup_key(C.packed(enriched, *ids), status, "order_status", "order_status", "status_id",
                   "order_status_id")
    f = lookup_key(f, payment, "payment_method", "payment_method", "payment_method_id",
                   "order_payment_method_id")
    f = lookup_key(f, C.packed(time, "order_time_id"), "order_datetime", "order_datetime", "order_time_id", "order_time_id")
    f = C.unpacked(f, *ids, "order_time_id")
    return f.select(
        canon(F.col("order_id"), "order_id").alias("order_id"),
        "score", "payment_value", "product_price", "freight_value",
        "installments", "number_of_items", "order_time_id",
        canon(F.col("customer_id"), "customer_id").alias("order_customer_id"),
        canon(F.col("product_id"), "product_id").alias("order_product_id"),
        "order_payment_method_id", "order_status_id",
    )


def fact_rows_direct(enriched: DataFrame, strict: bool = True,
                     with_values: bool = False) -> DataFrame:
    """Fact rows for a load into an empty target: generated keys hash the
    natural values (exactly the keys the dimensions of that load hold), so no
    lookup join is needed.  ``with_values`` also keeps the natural values of
    the value dimensions (see ``VALUE_DIMENSIONS``) under ``_value_<table>``
    and the customer's place under ``_value_<column>``."""
    canon = C.canonical_uuid_strict if strict else (lambda c, _w: C.canonical_uuid(c))
    values = [F.col(c).alias(_value_column(t)) for t, c in VALUE_DIMENSIONS.items()] \
        + [F.when(F.col("customer_id").isNotNull(), F.col(c)).alias(_value_column(c)) for c in CUSTOMER_PLACE] \
        if with_values else []
    return enriched.select(
        canon(F.col("order_id"), "order_id").alias("order_id"),
        "score", "payment_value", "product_price", "freight_value",
        "installments", "number_of_items",
        C.surrogate_key("dim_time", "order_datetime").alias("order_time_id"),
        canon(F.col("customer_id"), "customer_id").alias("order_customer_id"),
        canon(F.col("product_id"), "product_id").alias("order_product_id"),
        C.surrogate_key("dim_payment_method", "payment_method").alias("order_payment_method_id"),
        C.surrogate_key("dim_order_status", "order_status").alias("order_status_id"),
        *values,
    )


def require_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """``fact`` unchanged; raises, naming the product, if a row's product is not
    in the catalogue ``products``."""
    known = products.select(F.col("product_id").alias("_known"))
    missing = F.col("order_product_id").isNotNull() & F.col("_known").isNull()
    error = F.raise_error(F.concat(F.lit("product missing from the catalogue: "), F.col("order_product_id")))
    return fact.join(known, F.col("order_product_id") == F.col("_known"), "left") \
        .withColumn("order_product_id", F.when(missing, error.cast("string")).otherwise(F.col("order_product_id"))) \
        .select(fact.columns)


def narrow_to_schema(df: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Cast each column to the declared warehouse type (money to
    decimal(10,2), counts to smallint); ANSI mode makes overflow raise.
    Columns named in ``keep`` follow unchanged."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in WAREHOUSE[table].fields], *keep)


# Columns of the customer dimension that the order row itself holds.
CUSTOMER_PLACE = ("customer_city", "customer_state")

# Dimensions whose generated key hashes one natural value of the order row,
# with the enriched column holding that value.
VALUE_DIMENSIONS = {"dim_time": "order_datetime", "dim_order_status": "order_status",
                    "dim_payment_method": "payment_method"}


def _value_column(name: str) -> str:
    return f"_value_{name}"


CARRIED = [_value_column(n) for n in (*VALUE_DIMENSIONS, *CUSTOMER_PLACE)]


class DerivedTables(dict):
    """The six tables of a load into an empty warehouse, all derived from one
    enriched-orders plan.

    Every member of a value dimension (time, status, payment method) is a
    function of one value of the order row, and the fact's key for it hashes
    that same value, so the member a fact row points at can be computed from
    the row itself.  The customer's city and state are on the row as well.  ``fact_with`` returns the fact with those members'
    columns without joining back: the time dimension has about as many
    members as there are orders, and a join to it would shuffle the fact and
    the dimension again for every report."""

    def __init__(self, tables: dict[str, DataFrame], fact_with_values: DataFrame):
        super().__init__(tables)
        self._fact_with_values = fact_with_values

    def fact_with(self, dims: tuple[str, ...],
                  join: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        """The fact with the columns of the named dimensions; ``join`` adds
        a dimension that is not a value dimension."""
        f = self._fact_with_values
        for d in dims:
            if d in VALUE_DIMENSIONS:
                f = f.select("*", *_member_columns_as_stored(d, F.col(_value_column(d))))
            elif d == "dim_customer":
                f = f.select("*", *[F.col(_value_column(c)).alias(c) for c in CUSTOMER_PLACE])
            else:
                f = join(f, d)
        return f.drop(*CARRIED)


def _member_columns_as_stored(table: str, value: Column) -> list[Column]:
    types = {f.name: f.dataType for f in WAREHOUSE[table].fields}
    return [c.cast(types[name]).alias(name) for name, c in _member_columns(table, value)]


def warehouse_tables(src: Sources, strict: bool = True, enriched: DataFrame | None = None) -> DerivedTables:
    """All six tables as a load into an empty target would write them;
    ``enriched`` gives the sources' enriched orders if they are stored already."""
    e = enriched_orders(src, strict) if enriched is None else enriched
    fact = fact_rows_direct(e, strict, with_values=True)
    tables = {
        "dim_order_status": dim_order_status(e),
        "dim_time": dim_time(e),
        "dim_customer": dim_customer(e, strict),
        "dim_product": dim_product(src["catalog_products"], strict),
        "dim_payment_method": dim_payment_method(e),
        "fact_order": fact,
    }
    narrowed = {t: narrow_to_schema(df, t) for t, df in tables.items()}
    fact_with_values = narrow_to_schema(fact, "fact_order", keep=CARRIED)
    return DerivedTables(narrowed, fact_with_values)
