"""Continuous warehouse load from streaming sources.

The six sources arrive as folders of Parquet files.  One streaming query per
source copies each micro-batch, with its arrival position, into a bronze
table under its own epoch folder (overwritten on replay, so a restart never
duplicates rows).

An order's lines, payments and reviews may arrive at any time, and no order is
changed once it is written.  So orders wait until the caller says that they are
complete: ``run(closed_before=...)`` loads those purchased before that time, and
``run(final=True)`` loads all that remain once the sources are exhausted.  Without
either, a run only takes in what has arrived.

Because loads only insert and keys hash natural values, an order is written
once, and the final warehouse equals a batch load of the complete sources.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.load import CODEC, Warehouse, path_exists
from starmart.schemas import LOAD_SOURCES, SOURCES
from starmart.sources.raw import ORD, Sources
from starmart.streaming.streams import _trigger, read_stream


class StreamingFactLoad:
    """Bronze copies, checkpoints and the warehouse under one ``root``."""

    def __init__(self, spark: SparkSession, inputs: dict[str, str], root: str,
                 max_files_per_trigger: int = 1):
        self.spark = spark
        self.inputs = inputs
        self.root = root.rstrip("/")
        self.max_files = max_files_per_trigger
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")

    def _bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def ingest(self, available_now: bool = True, interval: str | None = None) -> list[StreamingQuery]:
        """Start one copying stream per source (drained when
        ``available_now``); returns the running queries."""
        queries = []
        for name in LOAD_SOURCES:
            s = read_stream(self.spark, self.inputs[name], name, self.max_files)
            s = s.select(*[f.name for f in SOURCES[name].fields],
                         F.col(f"{ORD}.file").alias("_file"), F.col(f"{ORD}.idx").alias("_idx"))
            target = self._bronze(name)

            def write_epoch(batch: DataFrame, epoch_id: int, target: str = target) -> None:
                batch.write.mode("overwrite").option("compression", CODEC).parquet(f"{target}/epoch={epoch_id}")

            queries.append(s.writeStream.foreachBatch(write_epoch)
                           .option("checkpointLocation", f"{self.root}/checkpoints/{name}")
                           .trigger(**_trigger(available_now, interval)).start())
        return queries

    def bronze_sources(self) -> Sources:
        """The bronze copies as sources, in arrival order."""
        frames = {}
        for name in LOAD_SOURCES:
            path = self._bronze(name)
            schema = T.StructType(SOURCES[name].fields + [
                T.StructField("_file", T.StringType()), T.StructField("_idx", T.LongType()),
                T.StructField("epoch", T.LongType())])
            if path_exists(self.spark, path):
                df = self.spark.read.schema(schema).parquet(path)
            else:
                df = self.spark.createDataFrame([], schema)
            frames[name] = df.withColumn(ORD, F.struct(F.col("_file").alias("file"),
                                                       F.lit(0).cast("bigint").alias("block"),
                                                       F.col("_idx").alias("idx"))) \
                .drop("_file", "_idx", "epoch")
        return Sources(self.spark, overrides=frames)

    def load_closed(self, closed_before: datetime) -> DataFrame:
        """Append the orders purchased before ``closed_before`` (wall-clock time), for
        which every line, payment, review, customer and product has arrived."""
        limit = F.lit(closed_before.isoformat(sep=" ")).cast("timestamp_ntz")
        return self.warehouse.load(self.bronze_sources(), orders=lambda enriched: enriched.filter(F.col("order_datetime") < limit))

    def drain(self) -> DataFrame:
        """Append every order not yet loaded (the sources are exhausted)."""
        return self.warehouse.load(self.bronze_sources())

    def run(self, final: bool = False, closed_before: datetime | None = None) -> DataFrame | None:
        """Catch the streams up, then load the orders that are complete: all when
        ``final``, those purchased before ``closed_before`` if given, else none."""
        for q in self.ingest(available_now=True):
            q.awaitTermination()
        if final:
            return self.drain()
        return self.load_closed(closed_before) if closed_before else None
