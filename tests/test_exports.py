"""Exported review lines in the three forms, made up for the tests."""

from datetime import datetime

from starmart import jobs

LINES = [
    (1, '{"_id":{"$oid":"a1"},"order_id":"o1","review_score":4,"review_comment_message":" é {x} ","review_creation_date":{"$date":"2018-02-01T00:00:00Z"}}'),
    (2, '{"review_score":{"$numberInt":"5"},"_id":"plain","review_creation_date":{"$date":{"$numberLong":"1500076800123"}},"app":{"order_id":"no"}}'),
    (3, '{"_id":null,"order_id":"o3","review_score":"3.0","review_answer_timestamp":{"$date":"2018-02-01T22:30:00.250-0300"}}'),
    (4, '{"_id":{"$oid":"a4"},"review_score":NaN}'),
    (5, '{"_id":{"$oid":"a5"},"review_sc'),
    (6, '{"_id":"a6"} {"_id":"a7"}'), (7, '["a"]'), (8, None), (9, ""), (10, "{}"),
    (11, '{"review_score":{"$numberDouble":"NaN"},"review_creation_date":"soon"}'),
]


def test_sql_over_a_stored_warehouse(spark, scratch):
    from tests.conftest import data_dir
    source, root = data_dir("sf0.001"), f"{scratch}/warehouse"
    total = sum(r.order_count for r in jobs.stored_warehouse_sql(spark, source, root).collect())
    assert total == spark.read.parquet(f"{source}/order_headers.parquet").select("order_id").distinct().count()
    assert jobs.query_warehouse(spark, root, "SELECT count(*) n FROM fact_order").first().n == total
