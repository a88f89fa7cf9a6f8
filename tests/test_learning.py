"""Held-out quality of the models and the fixed point of the buyer
segments, on the largest sample (enough test rows for stable measures)."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import learning
from starmart.sources.raw import Sources
from tests.conftest import data_dir


def _auc(df, score):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label").evaluate(
        df.withColumn("label", F.col("label").cast("double")))


@pytest.mark.parametrize("name,score,bar", [
    ("review_score_classifier", "p_negative", 0.60),
    ("late_delivery_classifier", "p_late", 0.62),
    ("review_text_sentiment", "p_negative", 0.85),
])
def test_classifier_auc(spark, scratch, name, score, bar):
    df = getattr(jobs, name)(spark, data_dir("sf0.1"), scratch + "/model").cache()
    assert df.count() >= 500
    assert df.filter((F.col(score) < 0) | (F.col(score) > 1)).count() == 0
    assert _auc(df, score) >= bar


def test_regression_beats_the_mean(spark, scratch):
    folder = data_dir("sf0.1")
    pred = jobs.delivery_days_regression(spark, folder, scratch + "/model").cache()
    train, _test = learning._split(learning.delivered_examples(Sources(spark, folder)))
    mean = train.agg(F.avg("actual_days")).first()[0]
    rmse = pred.select(F.sqrt(F.avg((F.col("actual_days") - F.col("predicted_days")) ** 2))).first()[0]
    base = pred.select(F.sqrt(F.avg((F.col("actual_days") - F.lit(mean)) ** 2))).first()[0]
    assert pred.count() >= 1000
    assert rmse <= 0.95 * base


def test_segments_are_a_fixed_point(spark):
    seg = jobs.buyer_segments_kmeans(spark, data_dir("sf0.01")).cache()
    rows = seg.collect()
    centers = {r.segment: (r.c1, r.c2, r.c3) for r in rows}
    assert len(centers) <= 5
    members = {}
    for r in rows:
        x = (r.x1, r.x2, r.x3)
        best = min(math.dist(x, c) for c in centers.values())
        assert math.dist(x, centers[r.segment]) <= best + 1e-9
        members.setdefault(r.segment, []).append(x)
    for s, xs in members.items():
        mean = tuple(sum(v[j] for v in xs) / len(xs) for j in range(3))
        assert math.dist(mean, centers[s]) < 1e-6


def test_examples_are_stored_in_parts_of_bounded_size(spark, monkeypatch):
    """However many examples share a product, no task reads a large share of them."""
    monkeypatch.setattr(learning, "ROWS_PER_PART", 100)
    examples = learning.delivered_examples(Sources(spark, data_dir("sf0.01")))
    sizes = [r["count"] for r in examples.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == examples.select("order_id").distinct().count()
    assert max(sizes) <= 200
