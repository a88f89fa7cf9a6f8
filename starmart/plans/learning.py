"""Models over the order data, trained and scored with Spark ML.

Every model is trained only on orders (or documents) dated before a cut-off
and scored on the rest; fitted pipelines are saved to and loaded back from
a folder, so scoring runs from the stored model.  Features come from Spark
expressions; categorical columns are indexed and one-hot encoded (their
vocabularies, a few dozen states, categories and payment labels, are the
only things gathered on the driver).
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.relational import keep_first
from starmart.plans import analytics as A
from starmart.plans import quality as Q
from starmart.sources.raw import ORD, Sources

CUTOFF = "2018-06-01 00:00:00"
CATEGORICAL = ("customer_state", "product_category", "payment_method")
NUMERIC = ("product_price", "freight_value", "number_of_items", "installments", "payment_value",
           "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
           "product_photos_qty", "product_description_length", "purchase_month", "purchase_weekday",
           "purchase_hour", "promised_days", "freight_ratio")
ROWS_PER_PART = 100_000


def order_features(src: Sources) -> DataFrame:
    """Per order, what is known at purchase: place, first product and its
    category and measurements, prices, freight, items, payments, purchase
    calendar and the promised delivery time; plus the delivery outcome
    columns used as labels."""
    o = A.orders(src)
    d = A.first_header_details(src)
    first = src["catalog_products"].select(
        "product_id", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        "product_photos_qty", "product_description_length", "product_category_name", ORD)
    first = keep_first(first, "product_id").drop(ORD) \
        .withColumn("product_category", C.category_label("product_category_name"))
    # One join by product, so that Spark can split the orders of a best-seller.
    j = o.join(d, "order_id").join(first, "product_id", "left")
    t = F.col("purchase_time")
    return j.select(
        "order_id", "score", "order_status", "purchase_time", "delivered_at", "estimated_at",
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC[:11]],
        F.month(t).cast("double").alias("purchase_month"),
        F.dayofweek(t).cast("double").alias("purchase_weekday"),
        F.hour(t).cast("double").alias("purchase_hour"),
        C.days_between("estimated_at", "purchase_time").alias("promised_days"),
        (F.col("freight_value") / F.nullif(F.col("product_price"), F.lit(0))).cast("double").alias("freight_ratio"))


def stored_examples(df: DataFrame, orders: int) -> DataFrame:
    """``df`` (at most one row per order) computed once, in parts of at most some
    ``ROWS_PER_PART`` rows: training reads the examples hundreds of times, a part
    in one task."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, orders // ROWS_PER_PART + 1)
    return df.repartition(parts, "order_id").sortWithinPartitions("order_id").checkpoint(eager=True)


def fill_missing(df: DataFrame, numeric: tuple[str, ...]) -> DataFrame:
    """Missing numeric features as -1 (a value the trees can split off)."""
    return df.select(*[F.coalesce(F.col(c), F.lit(-1.0)).alias(c) if c in numeric else F.col(c)
                       for c in df.columns])


def _feature_stages(numeric: tuple[str, ...]) -> list:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                        outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(numeric),
                          outputCol="features", handleInvalid="keep")
    return [*idx, ohe, asm]


def _fit_save_score(pipeline: Pipeline, train: DataFrame, test: DataFrame, model_dir: str) -> DataFrame:
    pipeline.fit(train).write().overwrite().save(model_dir)
    return PipelineModel.load(model_dir).transform(test)


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(CUTOFF).cast("timestamp_ntz")
    return df.filter(F.col("purchase_time") < cut), df.filter(F.col("purchase_time") >= cut)


def review_score_classifier(src: Sources, model_dir: str) -> DataFrame:
    """Probability that an order's review is negative (score 1 or 2), from
    order facts including its delivery, never from the review itself."""
    f = order_features(src).filter(F.col("score").between(1, 5) & F.col("purchase_time").isNotNull())
    f = f.withColumn("label", (F.col("score") <= 2).cast("double")) \
        .withColumn("delay_days", F.coalesce(C.days_between("delivered_at", "estimated_at"), F.lit(0.0))) \
        .withColumn("undelivered", F.col("delivered_at").isNull().cast("double")) \
        .withColumn("is_delivered", (F.col("order_status") == "delivered").cast("double"))
    numeric = NUMERIC + ("delay_days", "undelivered", "is_delivered")
    train, test = _split(stored_examples(fill_missing(f, numeric), src["order_headers"].count()))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=7)
    scored = _fit_save_score(Pipeline(stages=[*_feature_stages(numeric), gbt]), train, test, model_dir)
    return scored.select("order_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_negative"))


def delivered_examples(src: Sources) -> DataFrame:
    f = order_features(src).filter((F.col("order_status") == "delivered") & F.col("delivered_at").isNotNull()
                                   & F.col("estimated_at").isNotNull() & F.col("purchase_time").isNotNull())
    f = f.withColumn("late", (F.to_date("delivered_at") > F.to_date("estimated_at")).cast("double")) \
        .withColumn("actual_days", C.days_between("delivered_at", "purchase_time"))
    return stored_examples(fill_missing(f, NUMERIC), src["order_headers"].count())


def late_delivery_classifier(src: Sources, model_dir: str) -> DataFrame:
    """Probability, at purchase, that a delivered order arrives after its
    promised date."""
    train, test = _split(delivered_examples(src))
    gbt = GBTClassifier(featuresCol="features", labelCol="late", maxIter=40, maxDepth=5, seed=7)
    scored = _fit_save_score(Pipeline(stages=[*_feature_stages(NUMERIC), gbt]), train, test, model_dir)
    return scored.select("order_id", F.col("late").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_late"))


def delivery_days_regression(src: Sources, model_dir: str) -> DataFrame:
    """Predicted delivery time in days, from what is known at purchase."""
    train, test = _split(delivered_examples(src))
    gbt = GBTRegressor(featuresCol="features", labelCol="actual_days", maxIter=40, maxDepth=5, seed=7)
    scored = _fit_save_score(Pipeline(stages=[*_feature_stages(NUMERIC), gbt]), train, test, model_dir)
    return scored.select("order_id", "actual_days", F.col("prediction").alias("predicted_days"))


def review_text_sentiment(src: Sources, model_dir: str) -> DataFrame:
    """Probability that a review text is negative, from its message and
    title only, folded to be blind to case, accents and outer white space.
    Trained on documents that arrived before the cut-off."""
    from starmart.functions.text import fold_text
    r = src["order_reviews"].withColumn("score", C.score_number("review_score")) \
        .filter(F.col("review_comment_message").isNotNull() & F.col("score").isin(1, 2, 4, 5))
    text = fold_text(F.concat_ws(" ", F.coalesce("review_comment_title", F.lit("")), "review_comment_message"))
    r = r.select("_id", (F.col("score") <= 2).cast("double").alias("label"), text.alias("text"),
                 Q.arrival_second("_id").alias("arrival_second"))
    cut = 1_527_811_200  # 2018-06-01 00:00:00 UTC, in seconds since 1970
    train, test = r.filter(F.col("arrival_second") < cut), r.filter(F.col("arrival_second") >= cut)
    stages = [RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
              HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
              IDF(inputCol="tf", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]
    scored = _fit_save_score(Pipeline(stages=stages), train, test, model_dir)
    return scored.select("_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_negative"))


def buyer_segments_kmeans(src: Sources, k: int = 5, seed: int = 11) -> DataFrame:
    """Five buyer segments by standardised recency, frequency and log spend.

    Spark ML's k-means finds the centroids; a few exact Lloyd steps then
    make every centroid the mean of its members and every buyer's segment a
    nearest centroid."""
    t = A.rfm_table(src).select("customer_unique_id", F.col("recency_days").cast("double").alias("r"),
                                F.col("frequency").cast("double").alias("f"),
                                F.log1p(F.col("monetary").cast("double")).alias("m"))
    stats = t.agg(*[F.avg(c).alias(f"{c}_mu") for c in "rfm"],
                  *[F.stddev_pop(c).alias(f"{c}_sd") for c in "rfm"]).collect()[0]

    def z(c: str):
        sd = stats[f"{c}_sd"] or 1.0
        return ((F.col(c) - F.lit(stats[f"{c}_mu"])) / F.lit(sd if sd > 0 else 1.0))

    x = t.select("customer_unique_id", z("r").alias("x1"), z("f").alias("x2"), z("m").alias("x3"))
    x = x.checkpoint(eager=True)
    vec = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(x)
    model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-12, featuresCol="features").fit(vec)
    centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    while True:  # until the centroids stand still
        assigned = x.withColumn("segment", _nearest(centers))
        means = {r.segment: (r.c1, r.c2, r.c3) for r in assigned.groupBy("segment").agg(
            F.avg("x1").alias("c1"), F.avg("x2").alias("c2"), F.avg("x3").alias("c3")).collect()}
        new = [means.get(i, centers[i]) for i in range(len(centers))]
        moved = max(math.dist(a, b) for a, b in zip(centers, new))
        centers = new
        if moved < 1e-12:
            break
    out = x.withColumn("segment", _nearest(centers))
    cent = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    return out.select("customer_unique_id", "x1", "x2", "x3", "segment",
                      cent[F.col("segment")][0].alias("c1"), cent[F.col("segment")][1].alias("c2"),
                      cent[F.col("segment")][2].alias("c3"))


def _nearest(centers: list[tuple[float, float, float]]):
    """Index of the nearest centre (first on ties), as a column expression."""
    d = [sum((F.col(f"x{j + 1}") - F.lit(c[j])) ** 2 for j in range(3)) for c in centers]
    best = F.lit(0)
    best_d = d[0]
    for i in range(1, len(d)):
        best = F.when(d[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d[i])
    return best.cast("int")
