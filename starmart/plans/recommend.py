"""Product recommendations per buying person.

Model: a person's interest in a product is their share of purchased lines
in the product's category times the product's number of distinct buyers.
Each person gets the ``k`` highest-scoring products they have not bought
(ties by product id).

The top ``k`` is exact for that score without scoring every person against
every product: within one category the score orders products by
popularity, so if a person bought ``m`` products of a category, their best
``k`` unbought products there are among the category's ``k + m`` most
popular.  Each (person, category) therefore expands to exactly those ranks
and joins the category ranking on (category, rank), which keeps the work
linear in purchase history.  Ranks inside a category come from distributed
positions, and the final per-person top ``k`` is a window group limit that
trims map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import global_positions
from starmart.plans import analytics as A
from starmart.sources.raw import Sources


def purchases(src: Sources) -> DataFrame:
    """(person, product, category, lines) of every purchase of a catalogue
    product by a person with a customer row."""
    lines = A.order_lines(src).select("order_id", "product_id")
    heads = A.M.first_headers(src["order_headers"].select("order_id", "customer_id", "_ord")).drop("_ord")
    p = lines.join(heads, "order_id").join(A.persons(src), "customer_id").join(A.categories(src), "product_id")
    return p.groupBy("customer_unique_id", "product_id", "product_category").agg(
        F.count(F.lit(1)).alias("lines"))


def product_recommendations(src: Sources, k: int = 10) -> DataFrame:
    """Per person, ranks 1..k of unbought products by category affinity ×
    product popularity."""
    bought = purchases(src).checkpoint(eager=True)
    popularity = bought.groupBy("product_id", "product_category").agg(
        F.count(F.lit(1)).alias("buyers"))
    ranked = global_positions(popularity, [F.col("product_category"), F.col("buyers").desc(),
                                           F.col("product_id")], "_pos")
    starts = ranked.groupBy(F.col("product_category").alias("_c")).agg(F.min("_pos").alias("_start"))
    ranked = ranked.join(starts, ranked.product_category == starts._c) \
        .select("product_id", "product_category", "buyers",
                (F.col("_pos") - F.col("_start") + 1).alias("cat_rank"))
    person_cat = bought.groupBy("customer_unique_id", "product_category").agg(
        F.sum("lines").alias("cat_lines"), F.count(F.lit(1)).alias("cat_products"))
    totals = bought.groupBy("customer_unique_id").agg(F.sum("lines").alias("all_lines"))
    person_cat = person_cat.join(totals, "customer_unique_id") \
        .withColumn("affinity", F.col("cat_lines") / F.col("all_lines"))
    wanted = person_cat.select("customer_unique_id", "product_category", "affinity",
                               F.explode(F.sequence(F.lit(1), F.col("cat_products") + k)).alias("cat_rank"))
    cand = wanted.join(ranked, ["product_category", "cat_rank"])
    cand = cand.join(bought.select("customer_unique_id", "product_id"),
                     ["customer_unique_id", "product_id"], "left_anti")
    cand = cand.withColumn("score", (F.col("affinity") * F.col("buyers")).cast("double"))
    w = Window.partitionBy("customer_unique_id").orderBy(F.col("score").desc(), F.col("product_id"))
    top = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("customer_unique_id", F.col("rank").cast("int"), "product_id", "product_category",
                      "score")
