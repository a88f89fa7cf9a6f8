"""Order analytics over the cleaned sources: products, sellers, buyers,
deliveries, reviews, payments and categories.

Shared building blocks:

* ``orders``: the enriched orders (one row per order); an unparseable
  purchase time is NULL here rather than an error.
* ``order_lines``: the first row per (order_id, order_item_id) of the lines
  whose order exists.
* ``persons``: the person (``customer_unique_id``) of each customer id,
  from its first customer row.
* ``categories``: each catalogue product's category from its first row,
  missing tokens and NULL as 'Not informed'.

Aggregations over hot keys (a best-selling product, a large seller, a busy
state) are partial-then-final; distinct counts are written as two-level
aggregations; exact medians and quintiles use distributed positions
(``operators.ranking``) instead of gathering a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.ranking import exact_median, global_positions
from starmart.operators.relational import first_per_key, keep_first
from starmart.plans import model as M
from starmart.plans import quality as Q
from starmart.sources.raw import ORD, Sources


def money(col: str | Column, name: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("decimal(20,2)").alias(name)


# -- building blocks -----------------------------------------------------------------

def orders(src: Sources) -> DataFrame:
    return M.enriched_orders(src, strict=False)


def order_lines(src: Sources) -> DataFrame:
    """First line per (order_id, order_item_id), for orders that exist."""
    lines = src["order_lines"].join(src["order_headers"].select("order_id"), "order_id", "left_semi")
    return keep_first(lines, ["order_id", "order_item_id"])


def persons(src: Sources) -> DataFrame:
    """customer_id -> customer_unique_id of its first customer row."""
    return keep_first(src["shop_customers"].select("customer_id", "customer_unique_id", ORD),
                      "customer_id").drop(ORD)


def categories(src: Sources) -> DataFrame:
    """product_id -> category of its first catalogue row ('Not informed'
    for missing)."""
    first = first_per_key(src["catalog_products"].select("product_id", "product_category_name", ORD), "product_id")
    return first.select("product_id", C.category_label("product_category_name").alias("product_category"))


def first_header_details(src: Sources) -> DataFrame:
    """Delivery and approval columns of each order's first header row,
    parsed (other forms than 'YYYY-MM-DD HH:MM:SS' count as missing)."""
    h = M.first_headers(src["order_headers"])
    return h.select(
        "order_id",
        C.parse_timestamp("order_purchase_timestamp").alias("purchase_time"),
        C.parse_timestamp("order_approved_at").alias("approved_at"),
        C.parse_timestamp("order_delivered_customer_date").alias("delivered_at"),
        C.parse_timestamp("order_estimated_delivery_date").alias("estimated_at"))


def delivered_orders(src: Sources) -> DataFrame:
    """Enriched orders with status exactly 'delivered' whose first header row
    has a delivered and an estimated date, with delivery_days (fractional,
    NULL without a purchase time) and late (delivered date after estimated
    date)."""
    o = orders(src).filter(F.col("order_status") == "delivered")
    d = first_header_details(src).filter(F.col("delivered_at").isNotNull() &
                                         F.col("estimated_at").isNotNull())
    j = o.join(d, "order_id")
    return j.withColumn("delivery_days", C.days_between("delivered_at", "order_datetime")) \
        .withColumn("late", F.to_date("delivered_at") > F.to_date("estimated_at"))


def order_category(src: Sources) -> DataFrame:
    """Enriched orders with the category of their first line's product (NULL
    without lines or when the product is not in the catalogue)."""
    cats = categories(src)
    o = orders(src)
    return o.join(cats, "product_id", "left")


# -- products, sellers, categories ---------------------------------------------------

def top_products_by_revenue(src: Sources, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue (sum of price), ties
    by product_id; with category (NULL when not in the catalogue)."""
    per = order_lines(src).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"), money("price", "revenue"))
    top = per.orderBy(F.col("revenue").desc(), F.col("product_id")).limit(k)
    cats = categories(src)
    # At most k rows: the window and the join below stay tiny.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("product_id"))))
    return ranked.join(cats, "product_id", "left").select(
        F.col("rank").cast("int"), "product_id", "product_category",
        F.col("units").cast("bigint"), "revenue")


def seller_scorecard(src: Sources) -> DataFrame:
    """Per seller: orders, lines, revenue, freight and the mean review score
    of the orders it took part in (-1 left out)."""
    scores = orders(src).select("order_id", "score")
    per_order = order_lines(src).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev"), F.sum("freight_value").alias("fr"))
    j = per_order.join(scores, "order_id", "left")
    return j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n").cast("bigint").alias("lines"),
        money("rev", "revenue"), money("fr", "freight"),
        F.avg(F.when(F.col("score") != -1, F.col("score"))).cast("double").alias("avg_score"))


def unsold_products(src: Sources) -> DataFrame:
    """Catalogue products no order line carries (orphan lines included)."""
    sold = src["order_lines"].select("product_id").distinct()
    return categories(src).join(sold, "product_id", "left_anti") \
        .select("product_id", F.col("product_category").alias("category"))


def category_translation_gaps(src: Sources) -> DataFrame:
    """Catalogue categories without an English name ('untranslated', with
    their product count) and translation rows no product uses ('unused')."""
    first = first_per_key(src["catalog_products"].select("product_id", "product_category_name", ORD), "product_id")
    cats = first.filter(F.col("product_category_name").isNotNull()) \
        .groupBy(F.col("product_category_name").alias("category")) \
        .agg(F.count(F.lit(1)).alias("products"))
    names = src["category_names"].select(F.col("product_category_name").alias("category")).distinct()
    untranslated = cats.join(names, "category", "left_anti").select(
        "category", F.lit("untranslated").alias("gap"), F.col("products").cast("bigint"))
    unused = names.join(cats, "category", "left_anti").select(
        "category", F.lit("unused").alias("gap"), F.lit(0).cast("bigint").alias("products"))
    return untranslated.unionByName(unused)


def freight_ratio_by_state_category(src: Sources) -> DataFrame:
    """Freight relative to price per customer state and product category."""
    states = orders(src).select("order_id", "customer_state")
    lines = order_lines(src).join(states, "order_id", "left").join(categories(src), "product_id", "left")
    g = lines.groupBy("customer_state", F.col("product_category").alias("category")).agg(
        F.count(F.lit(1)).alias("lines"), money("freight_value", "freight"), money("price", "price"))
    return g.withColumn("freight_ratio", F.when(F.col("price") != 0,
                                                (F.col("freight") / F.col("price")).cast("double")))


def product_daily_sales(src: Sources) -> DataFrame:
    """Units, orders and revenue per product and purchase day."""
    dates = first_header_details(src).filter(F.col("purchase_time").isNotNull()) \
        .select("order_id", F.to_date("purchase_time").alias("purchase_date"))
    lines = order_lines(src).join(dates, "order_id")
    per_order = lines.groupBy("product_id", "purchase_date", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev"))
    return per_order.groupBy("product_id", "purchase_date").agg(
        F.sum("n").cast("bigint").alias("units"), F.count(F.lit(1)).alias("orders"),
        money("rev", "revenue"))


def basket_size_distribution(src: Sources) -> DataFrame:
    """Orders per number of items, with the mean number of distinct products
    on such orders (0 for orders without lines)."""
    distinct_products = order_lines(src).select("order_id", "product_id").distinct() \
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("dp"))
    o = orders(src).select("order_id", "number_of_items").join(distinct_products, "order_id", "left")
    return o.groupBy("number_of_items").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.coalesce("dp", F.lit(0))).cast("double").alias("avg_distinct_products"))


def order_value_anomalies(src: Sources, k: float = 10.0) -> DataFrame:
    """Orders whose value exceeds their category's median by more than ``k``
    median absolute deviations."""
    o = order_category(src).filter(F.col("payment_value").isNotNull()) \
        .select("order_id", "product_category", F.col("payment_value").cast("decimal(10,2)").alias("payment_value"))
    med = exact_median(o, ["product_category"], "payment_value", "median")
    with_med = o.join(med, o.product_category.eqNullSafe(med.product_category)) \
        .select(o.order_id, o.product_category, o.payment_value, med.median)
    dev = with_med.withColumn("_dev", F.abs(F.col("payment_value").cast("double") - F.col("median")))
    mad = exact_median(dev, ["product_category"], "_dev", "mad")
    j = dev.join(mad, dev.product_category.eqNullSafe(mad.product_category)) \
        .select(dev.order_id, dev.product_category, dev.payment_value, dev.median, mad.mad)
    anomalies = j.filter((F.col("mad") > 0) &
                         (F.col("payment_value").cast("double") > F.col("median") + k * F.col("mad")))
    return anomalies.withColumn(
        "score", (F.col("payment_value").cast("double") - F.col("median")) / F.col("mad"))


# -- buyers ----------------------------------------------------------------------------

def orders_with_person(src: Sources) -> DataFrame:
    """Enriched orders with their person; orders whose customer id has no
    customer row are left out."""
    return orders(src).join(persons(src), "customer_id")


def repeat_buyers(src: Sources) -> DataFrame:
    """People with two or more orders: count, first and last purchase, total."""
    g = orders_with_person(src).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_datetime").alias("first_purchase"),
        F.max("order_datetime").alias("last_purchase"),
        money("payment_value", "total_value"))
    return g.filter(F.col("order_count") >= 2)


RFM_REFERENCE_DATE = "2018-10-01"


def rfm_table(src: Sources) -> DataFrame:
    """Per person: recency_days to the reference date, frequency, monetary."""
    o = orders_with_person(src).filter(F.col("order_datetime").isNotNull())
    g = o.groupBy("customer_unique_id").agg(
        F.max(F.to_date("order_datetime")).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(20,2)").alias("monetary"))
    return g.select("customer_unique_id",
                    F.datediff(F.lit(RFM_REFERENCE_DATE).cast("date"), "_last").alias("recency_days"),
                    "frequency", "monetary")


def quintile(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Score 1..5 = 1 + ⌊5(p−1)/n⌋ for the position p in ``order``."""
    n = df.count()
    pos = global_positions(df, order, "_p")
    return pos.withColumn(name, (1 + F.floor(5 * (F.col("_p") - 1) / F.lit(n))).cast("int")).drop("_p")


def rfm_segments(src: Sources) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every buyer."""
    t = rfm_table(src).checkpoint(eager=True)
    uid = F.col("customer_unique_id")
    r = quintile(t, [F.col("recency_days").desc(), uid], "r_score").select("customer_unique_id", "r_score")
    f = quintile(t, [F.col("frequency"), uid], "f_score").select("customer_unique_id", "f_score")
    m = quintile(t, [F.col("monetary"), uid], "m_score").select("customer_unique_id", "m_score")
    return t.join(r, "customer_unique_id").join(f, "customer_unique_id").join(m, "customer_unique_id") \
        .select("customer_unique_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def cohort_retention(src: Sources) -> DataFrame:
    """Monthly cohorts by first purchase month and the share of each cohort
    buying in each later month."""
    heads = first_header_details(src).filter(F.col("purchase_time").isNotNull())
    cust = M.first_headers(src["order_headers"].select("order_id", "customer_id", ORD)).drop(ORD)
    o = heads.join(cust, "order_id").join(persons(src), "customer_id") \
        .select("customer_unique_id", F.trunc(F.to_date("purchase_time"), "month").alias("month"))
    active = o.distinct()
    cohort = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohort, "customer_unique_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    g = j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_buyers"))
    return g.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_buyers", "cohort_size",
        (F.col("active_buyers") / F.col("cohort_size")).cast("double").alias("retention"))


def buyers_with_several_states(src: Sources) -> DataFrame:
    """People whose orders carry two or more distinct states."""
    cust = keep_first(src["shop_customers"].select("customer_id", "customer_unique_id",
                                                   "customer_state", ORD), "customer_id").drop(ORD)
    heads = M.first_headers(src["order_headers"].select("order_id", "customer_id", ORD)).drop(ORD)
    o = heads.join(cust, "customer_id")
    person_orders = o.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("orders"))
    states = o.filter(F.col("customer_state").isNotNull()) \
        .select("customer_unique_id", "customer_state").distinct() \
        .groupBy("customer_unique_id").agg(
            F.array_sort(F.collect_list("customer_state")).alias("states"),
            F.count(F.lit(1)).alias("distinct_states"))
    return states.filter(F.col("distinct_states") >= 2).join(person_orders, "customer_unique_id") \
        .select("customer_unique_id", "orders", "states", "distinct_states")


def category_baskets(src: Sources) -> DataFrame:
    """Per order, the set of distinct categories of its lines' products
    (products missing from the catalogue add nothing); empty baskets left
    out.  A basket is bounded by the number of categories."""
    lines = order_lines(src).select("order_id", "product_id").join(categories(src), "product_id")
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_category")).alias("items"))


def _frequent_pairs(src: Sources, min_share: float = 0.0005) -> tuple[DataFrame, DataFrame, int]:
    """Frequent category pairs with FP-growth: (pairs, single-item counts, B).

    The support bar is max(2, ceil(min_share × B)) baskets."""
    import math

    from pyspark.ml.fpm import FPGrowth
    baskets = category_baskets(src).checkpoint(eager=True)
    b = baskets.count()
    if b == 0:
        empty_pairs = baskets.sparkSession.createDataFrame(
            [], "category_a string, category_b string, orders bigint")
        return empty_pairs, baskets.sparkSession.createDataFrame([], "item string, n bigint"), 0
    bar = max(2, math.ceil(min_share * b))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (bar - 0.5) / b), minConfidence=0.0).fit(baskets)
    sets = model.freqItemsets.filter(F.col("freq") >= bar)
    pairs = sets.filter(F.size("items") == 2).select(
        F.col("items")[0].alias("x"), F.col("items")[1].alias("y"), F.col("freq").alias("orders"))
    pairs = pairs.select(F.least("x", "y").alias("category_a"), F.greatest("x", "y").alias("category_b"),
                         F.col("orders").cast("bigint").alias("orders"))
    singles = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("n"))
    return pairs, singles, b


def frequent_category_pairs(src: Sources) -> DataFrame:
    """Unordered category pairs bought together in at least
    max(2, ceil(0.0005 × B)) of the B non-empty baskets, with their support."""
    pairs, _singles, b = _frequent_pairs(src)
    return pairs.withColumn("support", (F.col("orders") / F.lit(max(b, 1))).cast("double"))


def category_association_rules(src: Sources, min_confidence: float = 0.05) -> DataFrame:
    """Both directions of every frequent category pair as a rule
    antecedent → consequent, with confidence and lift; rules with
    confidence below ``min_confidence`` are dropped."""
    pairs, singles, b = _frequent_pairs(src)
    both = pairs.select(F.col("category_a").alias("antecedent"), F.col("category_b").alias("consequent"),
                        "orders").unionByName(
        pairs.select(F.col("category_b").alias("antecedent"), F.col("category_a").alias("consequent"),
                     "orders"))
    ante = singles.select(F.col("item").alias("antecedent"), F.col("n").alias("n_a"))
    cons = singles.select(F.col("item").alias("consequent"), F.col("n").alias("n_c"))
    r = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("orders") / F.col("n_a")
    r = r.select("antecedent", "consequent", "orders", confidence.cast("double").alias("confidence"),
                 (confidence / (F.col("n_c") / F.lit(max(b, 1)))).cast("double").alias("lift"))
    return r.filter(F.col("confidence") >= min_confidence)


def customer_identity_groups(src: Sources) -> DataFrame:
    """Group customer ids and person ids linked directly or through chains
    of customer rows.  One row per customer id: group_id (smallest person id
    of its group), and the group's numbers of customer ids and persons."""
    from starmart.operators.graph import connected_components
    rows = src["shop_customers"].filter(F.col("customer_id").isNotNull() &
                                        F.col("customer_unique_id").isNotNull())
    edges = rows.select(F.concat(F.lit("c:"), "customer_id").alias("src"),
                        F.concat(F.lit("p:"), "customer_unique_id").alias("dst"))
    comp = connected_components(edges)
    kind = F.substring("node", 1, 2)
    value = F.expr("substring(node, 3)")
    per_group = comp.groupBy("component").agg(
        F.min(F.when(kind == "p:", value)).alias("group_id"),
        F.count(F.when(kind == "c:", 1)).alias("group_customers"),
        F.count(F.when(kind == "p:", 1)).alias("group_persons"))
    customers = comp.filter(kind == "c:").select(value.alias("customer_id"), "component")
    return customers.join(per_group, "component").select(
        "customer_id", "group_id", "group_customers", "group_persons")


def stratified_order_sample(src: Sources, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each enriched order kept independently with probability ``fraction``
    within its state, decided by a hash of (seed, state, order id) so the
    same seed gives the same sample however the data is partitioned."""
    scale = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("customer_state", F.lit("")), "order_id"),
               F.lit(scale))
    o = orders(src).filter(h < F.lit(int(round(fraction * scale))))
    return o.select("order_id", "customer_state", "order_status", "order_datetime",
                    F.col("payment_value").cast("decimal(10,2)").alias("payment_value"), "score")


# -- deliveries ------------------------------------------------------------------------

def delivery_performance_by_state(src: Sources) -> DataFrame:
    """Delivered orders, mean delivery days and late share per state."""
    d = delivered_orders(src)
    g = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.count(F.when(F.col("late"), 1)).alias("late_orders"))
    return g.withColumn("late_share", (F.col("late_orders") / F.col("delivered_orders")).cast("double"))


def delivery_delay_vs_score(src: Sources) -> DataFrame:
    """Mean score and low-score share per day of delay (clipped to ±30)."""
    d = delivered_orders(src).filter(F.col("score") != -1)
    delay = F.datediff(F.to_date("delivered_at"), F.to_date("estimated_at"))
    d = d.withColumn("delay_days", F.least(F.greatest(delay, F.lit(-30)), F.lit(30)))
    return d.groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("score").cast("double").alias("avg_score"),
        F.avg(F.when(F.col("score") <= 2, 1.0).otherwise(0.0)).cast("double").alias("low_share"))


def seller_delivery_performance(src: Sources) -> DataFrame:
    """Per seller: delivered orders it took part in, late orders and share,
    mean delivery days."""
    d = delivered_orders(src).select("order_id", "delivery_days", "late")
    pairs = order_lines(src).select("seller_id", "order_id").distinct().join(d, "order_id")
    g = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("late"), 1)).alias("late_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"))
    return g.select("seller_id", "delivered_orders", "late_orders",
                    (F.col("late_orders") / F.col("delivered_orders")).cast("double").alias("late_share"),
                    "avg_delivery_days")


def approx_delivery_days_quantiles(src: Sources, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p90, p99 of delivery days per state (bounded-memory
    quantile sketch per group)."""
    d = delivered_orders(src).filter(F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    g = d.groupBy("customer_state").agg(q.alias("q"))
    return g.select("customer_state", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approval_lag_by_payment_type(src: Sources) -> DataFrame:
    """Hours from purchase to approval per payment combination: count, mean,
    exact median and maximum."""
    d = first_header_details(src).filter(F.col("purchase_time").isNotNull() &
                                         F.col("approved_at").isNotNull())
    o = orders(src).select("order_id", "payment_method").join(d, "order_id") \
        .withColumn("lag", C.hours_between("approved_at", "purchase_time"))
    g = o.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("lag").cast("double").alias("avg_hours"),
        F.max("lag").cast("double").alias("max_hours"))
    med = exact_median(o, ["payment_method"], "lag", "median_hours")
    return g.join(med, "payment_method").select("payment_method", "orders", "avg_hours",
                                                "median_hours", "max_hours")


# -- reviews ---------------------------------------------------------------------------

def review_score_distribution(src: Sources) -> DataFrame:
    """Share of each score 1..5 within each category of the first line."""
    o = order_category(src).filter(F.col("score").between(1, 5))
    g = o.groupBy("product_category", "score").agg(F.count(F.lit(1)).alias("orders"))
    # One row per (category, score): the window sees at most five rows per category.
    total = F.sum("orders").over(Window.partitionBy("product_category"))
    return g.withColumn("share", (F.col("orders") / total).cast("double"))


def review_response_time(src: Sources) -> DataFrame:
    """Hours from review creation to answer per score (first document per
    review and order): count, mean, exact median, maximum."""
    r = keep_first(src["order_reviews"], ["review_id", "order_id"])
    r = r.filter(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    r = r.select(C.score_number("review_score").alias("score"),
                 C.hours_between("review_answer_timestamp", "review_creation_date").alias("hours"))
    g = r.groupBy("score").agg(F.count(F.lit(1)).alias("reviews"),
                               F.avg("hours").cast("double").alias("avg_hours"),
                               F.max("hours").cast("double").alias("max_hours"))
    med = exact_median(r, ["score"], "hours", "median_hours")
    return g.join(med, g.score.eqNullSafe(med.score)).select(
        g.score, "reviews", "avg_hours", "median_hours", "max_hours")


def sentiment_group(score: Column) -> Column:
    return F.when(score <= 2, "negative").when(score == 3, "neutral").otherwise("positive")


def review_word_counts(src: Sources) -> DataFrame:
    """Word frequencies of review comments by sentiment group (1–2 negative,
    3 neutral, 4–5 positive): occurrences and documents per word."""
    from starmart.functions.text import nfc
    r = src["order_reviews"].filter(F.col("review_comment_message").isNotNull())
    r = r.withColumn("score", C.score_number("review_score")).filter(F.col("score").between(1, 5))
    words = F.split(F.lower(nfc(F.col("review_comment_message"))), r"[^\p{L}\p{N}]+")
    w = r.select("_id", sentiment_group(F.col("score")).alias("sentiment"),
                 F.explode(words).alias("word")).filter(F.col("word") != "")
    per_doc = w.groupBy("sentiment", "word", "_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("sentiment", "word").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("documents"))


def normalized_comment(col: str | Column) -> Column:
    """Comment trimmed, inner white-space runs collapsed to one space,
    lower-cased; NULL when empty."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(t != "", t)


def repeated_review_texts(src: Sources) -> DataFrame:
    """Normalised comment texts found on two or more distinct orders."""
    r = src["order_reviews"].select("order_id", normalized_comment("review_comment_message").alias("t")) \
        .filter(F.col("t").isNotNull())
    per = r.groupBy("t", "order_id").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("t").agg(F.count("order_id").alias("orders"), F.sum("n").cast("bigint").alias("documents"))
    return g.filter(F.col("orders") >= 2).select(F.col("t").alias("normalized_text"), "orders", "documents")


# -- payments ---------------------------------------------------------------------------

def installment_mix(src: Sources) -> DataFrame:
    """Payments and amounts by payment type and installments."""
    p = Q.distinct_payments(src["order_payments"])
    return p.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), money("payment_value", "total_value"))


def voucher_usage_by_month(src: Sources) -> DataFrame:
    """Per purchase month: orders, orders with a voucher payment and voucher
    value."""
    heads = first_header_details(src).filter(F.col("purchase_time").isNotNull()) \
        .select("order_id", F.trunc(F.to_date("purchase_time"), "month").alias("month_start"))
    vouchers = Q.distinct_payments(src["order_payments"]).filter(F.col("payment_type") == "voucher") \
        .groupBy("order_id").agg(F.sum("payment_value").alias("vv"))
    o = heads.join(vouchers, "order_id", "left")
    g = o.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("orders"), F.count("vv").alias("voucher_orders"),
        F.coalesce(F.sum("vv"), F.lit(0)).cast("decimal(20,2)").alias("voucher_value"))
    return g.withColumn("voucher_share", (F.col("voucher_orders") / F.col("orders")).cast("double"))


def order_totals_reconciliation(src: Sources) -> DataFrame:
    """Per order: sum of lines, amount paid and the warehouse's derived value."""
    items = order_lines(src).groupBy("order_id").agg(
        F.sum(F.col("price") + F.coalesce("freight_value", F.lit(0))).alias("items_total"))
    paid = Q.distinct_payments(src["order_payments"]).groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_total"))
    o = orders(src).select("order_id", "payment_value").join(items, "order_id", "left") \
        .join(paid, "order_id", "left")
    return o.select("order_id", F.col("items_total").cast("decimal(20,2)"),
                    F.col("paid_total").cast("decimal(20,2)"),
                    F.col("payment_value").cast("decimal(10,2)").alias("warehouse_value"),
                    (F.col("paid_total") - F.col("items_total")).cast("decimal(20,2)").alias("paid_minus_items"))


def cumulative_revenue_by_day(src: Sources) -> DataFrame:
    """Daily orders and revenue with the running year-to-date revenue."""
    o = orders(src).filter(F.col("order_datetime").isNotNull())
    d = o.groupBy(F.to_date("order_datetime").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    # One row per day: each year's window holds at most 366 rows.
    w = Window.partitionBy(F.year("purchase_date")).orderBy("purchase_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.withColumn("year_to_date", F.sum("revenue").over(w).cast("decimal(20,2)"))


# -- approximate -----------------------------------------------------------------------

def approx_buyers_by_month(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons buying per purchase month (HyperLogLog++)."""
    heads = first_header_details(src).filter(F.col("purchase_time").isNotNull())
    cust = M.first_headers(src["order_headers"].select("order_id", "customer_id", ORD)).drop(ORD)
    o = heads.join(cust, "order_id").join(persons(src), "customer_id")
    return o.groupBy(F.trunc(F.to_date("purchase_time"), "month").alias("month_start")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers_estimate"))


def approx_top_products(src: Sources, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines.

    Counts are partial-aggregated per task before the shuffle (Spark's hash
    aggregation spills, so memory stays bounded), which makes the reported
    counts exact: every heavy hitter is found and none below the bar."""
    lines = src["order_lines"].select("product_id")
    total = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= F.lit(total * share)) \
        .select("product_id", F.col("n").cast("double").alias("lines_estimate"))
