"""Late arrivals in an arrival-ordered stream of order headers.

A row is late when the newest purchase time among all earlier rows is more
than a day after its own.  That "newest so far" is a prefix maximum over the
whole arrival order; it is computed without one task seeing every row:

1. rows get their 1-based arrival position and fall into chunks of
   ``chunk_rows`` consecutive positions;
2. each chunk's maximum time goes into a small table whose exclusive prefix
   maximum gives, per chunk, the newest time before the chunk;
3. inside a chunk a window over at most ``chunk_rows`` rows supplies the
   newest time before each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.sources.raw import ORD, with_row_number


def late_arrivals(headers: DataFrame, threshold_seconds: int = 86_400,
                  chunk_rows: int = 1_000_000) -> DataFrame:
    """Rows whose purchase time is more than ``threshold_seconds`` behind the
    newest parseable purchase time of all earlier rows: row_number,
    order_id, purchase_time and lateness_seconds.  Rows without a parseable
    time are never late and do not move the newest time."""
    rows = with_row_number(headers.select("order_id", "order_purchase_timestamp", ORD))
    rows = rows.select("row_number", "order_id",
                       C.parse_timestamp("order_purchase_timestamp").alias("purchase_time"),
                       F.floor((F.col("row_number") - 1) / chunk_rows).alias("_chunk"))
    chunk_max = rows.groupBy("_chunk").agg(F.max("purchase_time").alias("_cmax"))
    # One row per chunk of a million rows: a window over it stays small.
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prev = chunk_max.select("_chunk", F.max("_cmax").over(before).alias("_prev"))
    within = Window.partitionBy("_chunk").orderBy("row_number").rowsBetween(Window.unboundedPreceding, -1)
    j = rows.join(chunk_prev, "_chunk").withColumn("_inner", F.max("purchase_time").over(within))
    newest = F.greatest("_prev", "_inner")
    lateness = F.timestamp_diff("SECOND", F.col("purchase_time"), newest)
    out = j.filter(F.col("purchase_time").isNotNull()).withColumn("lateness_seconds", lateness)
    return out.filter(F.col("lateness_seconds") > threshold_seconds) \
        .select("row_number", "order_id", "purchase_time", F.col("lateness_seconds").cast("bigint"))
