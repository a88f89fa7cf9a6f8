"""Readers for the raw order sources and the review document collection.

Every source is read by column name against its declared schema: extra
columns are ignored and a missing declared column is an error.  Text columns
have their missing-value tokens turned into NULL.  Each row carries ``_ord``,
its arrival position, because "first row" decides which duplicate wins:

* Parquet: ``(file path, 0, row index within the file)``, exact and stable
  however the file is split.
* CSV and JSON Lines: ``(file path, split start, monotonically increasing
  id)``, which orders rows within a split and splits within a file.

``_ord`` is meant for ordering only; ``with_row_number`` turns it into a
1-based position without moving the rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import null_tokens
from starmart.schemas import SOURCES

ORD = "_ord"
FORMATS = ("parquet", "csv", "json")


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a source inside a folder of sources: ``<dir>/<name>.<ext>``."""
    ext = {"parquet": "parquet", "csv": "csv", "json": "json"}[fmt]
    return f"{source_dir.rstrip('/')}/{name}.{ext}"


def _ord_column(fmt: str) -> Column:
    meta = F.col("_metadata")
    if fmt == "parquet":
        return F.struct(meta.file_path.alias("file"), F.lit(0).cast("bigint").alias("block"),
                        meta.row_index.alias("idx"))
    return F.struct(meta.file_path.alias("file"), meta.file_block_start.alias("block"),
                    F.monotonically_increasing_id().alias("idx"))


def bind_schema(df: DataFrame, schema: T.StructType, name: str = "source",
                tokens: bool = True) -> DataFrame:
    """Select the declared columns by name, cast them to their declared types
    and turn missing tokens into NULL, in text columns only with ``tokens``.
    Extra columns are dropped; a missing declared column raises
    ``ValueError``."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{name}: declared columns missing from the input: {missing}")
    cols = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            if not isinstance(types[f.name], T.StringType):
                c = c.cast("string")
            elif tokens:
                c = null_tokens(f.name)
            if tokens and not isinstance(types[f.name], T.StringType):
                c = null_tokens(c)
        elif types[f.name] != f.dataType:
            if isinstance(types[f.name], T.StringType):
                c = null_tokens(f.name)
                if isinstance(f.dataType, T.IntegralType):  # exports write 3 as 3.0 beside missing values
                    c = c.cast("decimal(38,6)")
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    keep = [ORD] if ORD in present else []
    return df.select(*cols, *keep)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               name: str = "source", multi_line: bool = False, tokens: bool = True) -> DataFrame:
    """Read one source file or folder with its declared schema and ``_ord``.

    CSV is read as text with a header and bound by header name, so a file
    whose columns come in another order still reads right; doubled quotes
    inside a quoted field are honoured and blanks around values are kept.  JSON Lines documents may omit fields;
    absent fields are NULL."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = (spark.read.option("header", True).option("escape", '"')
               .option("multiLine", multi_line).option("inferSchema", False)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("nullValue", None).option("emptyValue", "").csv(path))
    else:
        json_schema = T.StructType([T.StructField(f.name, T.StringType(), True)
                                    if not isinstance(f.dataType, (T.TimestampNTZType,))
                                    else f for f in schema.fields])
        raw = (spark.read.schema(json_schema).option("multiLine", multi_line)
               .option("primitivesAsString", True).json(path))
    raw = raw.withColumn(ORD, _ord_column(fmt))
    return bind_schema(raw, schema, name, tokens)


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
                tokens: bool = True) -> DataFrame:
    """Read a named source (``order_headers``, ``order_lines``, ...) from a
    folder of sources; ``tokens=False`` keeps missing tokens as text."""
    return read_table(spark, source_path(source_dir, name, fmt), SOURCES[name], fmt, name,
                      tokens=tokens)


def with_row_number(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Add the 1-based arrival position of each row, computed from ``_ord``.

    Rows are counted per file split (a small table, one row per split), the
    splits' offsets are summed in arrival order, and each row adds its offset
    to its index within the split.  No row leaves its partition except
    through the join with the per-split table."""
    o = F.col(ORD)
    splits = (df.groupBy(o.file.alias("_file"), o.block.alias("_block"))
              .agg(F.min(o.idx).alias("_base"), F.count(F.lit(1)).alias("_n")))
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per file split.  Left to its measured size, Spark would shuffle all
    # of ``df`` by file before it finds that the table is small.
    offsets = F.broadcast(offsets.select("_file", "_block", "_base", "_offset"))
    joined = df.join(offsets, (o.file == F.col("_file")) & (o.block == F.col("_block")))
    return joined.withColumn(name, F.col("_offset") + o.idx - F.col("_base") + 1) \
        .drop("_file", "_block", "_base", "_offset")


class Sources:
    """The raw sources of one load, read lazily from a folder and reused.

    ``fmt`` is one format for all sources or a mapping from source name to
    format (for instance CSV exports with a JSON Lines review collection).
    ``overrides`` replaces a source by a DataFrame the caller built (for
    instance a first batch); it must carry the declared columns and ``_ord``."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 fmt: str | dict[str, str] = "parquet",
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def format_of(self, name: str) -> str:
        if isinstance(self.fmt, str):
            return self.fmt
        return self.fmt.get(name, "parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source_dir is None:
                raise KeyError(f"no source {name!r} given")
            self._frames[name] = read_source(self.spark, self.source_dir, name, self.format_of(name))
        return self._frames[name]

    def raw(self, name: str) -> DataFrame:
        """The source as stored, missing tokens kept as text."""
        return read_source(self.spark, self.source_dir, name, self.format_of(name), tokens=False)

    def replace(self, **frames: DataFrame) -> "Sources":
        return Sources(self.spark, self.source_dir, self.fmt, {**self._frames, **frames})
