"""A Merkle manifest of a corpus: one root hash for all rows, and for each row a
proof of a few kilobytes that it belongs to them.

Every group of rows (such as a source) is a tree of its own whose leaves are the
rows in order of their ids; the groups' roots are the leaves of one last tree.
Each 16 consecutive nodes are hashed into the node above.

Trees are built storey by storey.  A builder takes one aligned block of 256
consecutive nodes and writes them and the two levels above in the order in which
they are complete: a node follows its last child at once.  So the place of any
node in the log follows from the sizes of the subtrees before it, and a proof
finds a node's siblings by calculation, without pointers or an index.  The
blocks' top nodes are the next storey.  Blocks have a fixed size, so no task
grows with a group, and few storeys suffice for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from starmart.operators.ranking import global_positions

FAN = 16
LEVELS = 2  # above the nodes of a block
BLOCK = FAN ** LEVELS
PROOF = ArrayType(StructType().add("before", StringType()).add("after", StringType()))


def record_hash(*values: Column) -> Column:
    """Hash of a row's values: each is written as ``-`` if NULL, else as its length
    in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def position(level: int, index: int, leaves: int) -> int:
    """The place in its log, from 0, of node ``index`` of ``level`` (0: leaves) of a
    tree over ``leaves`` leaves: after its last leaf and all that was complete by
    then, and after the nodes between that leaf and itself."""
    last = min((index + 1) * FAN ** level, leaves) - 1
    done, size = 0, FAN
    while size <= last:
        done += last // size
        size *= FAN
    return last + done + level


def append_log(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` up to ``levels`` above them, in order of completion."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        for run in waiting:
            run.append(node)
            if len(run) < FAN and i < len(leaves):
                break
            node = sha256("".join(run).encode()).hexdigest()
            run.clear()
            log.append(node)
    return log


def steps(log: Sequence[str], leaves: int, levels: int) -> list[list[dict[str, str]]]:
    """For each leaf of a log its siblings level by level: the hashes ``before``
    and ``after`` it in its run, joined."""
    runs = []
    for level in range(levels):
        nodes = [log[position(level, i, leaves)] for i in range(-(-leaves // FAN ** level))]
        runs.append([{"before": "".join(nodes[i - i % FAN:i]), "after": "".join(nodes[i + 1:i - i % FAN + FAN])} for i in range(len(nodes))])
    return [[runs[level][i // FAN ** level] for level in range(levels)] for i in range(leaves)]


def _levels(nodes: int) -> int:
    """Levels that a block adds in a group of ``nodes`` nodes."""
    levels = 0
    while levels < LEVELS and nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def _storey(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (``part``, ``place`` from 0, ``n`` nodes in the
    part, ``hash``, ``item``): ``part``, ``block``, ``n``, ``log`` and ``items``."""
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").combine_chunks()
        head = rows.slice(0, 1)
        log = append_log(rows["hash"].to_pylist(), _levels(head["n"][0].as_py()))
        items = rows["item"].combine_chunks()
        return pa.table({"part": head["part"], "block": head["block"], "n": head["n"], "log": pa.array([log]),
                         "items": pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)})

    schema = StructType().add("part", nodes.schema["part"].dataType).add("block", LongType()).add("n", LongType()) \
        .add("log", ArrayType(StringType())).add("items", ArrayType(nodes.schema["item"].dataType))
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("part", "block").applyInArrow(build, schema)


def _write(nodes: DataFrame, path: str) -> list[str]:
    """Write all storeys over ``nodes``, the lowest first; returns their folders."""
    folders: list[str] = []
    while True:
        folders.append(f"{path}-{len(folders)}")
        _storey(nodes).write.parquet(folders[-1])
        above = nodes.sparkSession.read.parquet(folders[-1]).filter(F.col("n") > BLOCK)
        if above.isEmpty():
            return folders
        nodes = above.select("part", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"),
                             F.element_at("log", -1).alias("hash"), F.struct("block").alias("item"))


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place`` in their ``part`` and the part's number of rows, ``n``.
    Rows equal in all of ``order`` may stand in any order."""
    found = global_positions(rows.withColumn("tie", F.monotonically_increasing_id()), ["part", *order, "tie"], "overall")
    parts = found.groupBy(F.col("part").alias("of")).agg(F.min("overall").alias("start"), F.count("*").alias("n"))
    return found.join(parts, F.col("part").eqNullSafe(F.col("of"))).withColumn("place", F.col("overall") - F.col("start"))


def write_manifest(leaves: DataFrame, path: str, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> None:
    """Write the trees over ``leaves`` to the new folder ``path``.

    ``leaf`` is the row's hash, ``group`` its tree and ``order`` its place there; NULL
    is a group, and the first id.  Rows that repeat an id stand in order of their
    hashes.  Other columns are kept beside the leaf and come back with its proof,
    but for ``subroot``, ``root`` and ``proof``.  A table without rows has no root."""
    spark, leaves = leaves.sparkSession, leaves.drop("subroot", "root", "proof")
    rows = leaves.select(F.col(group).alias("part"), F.col(order).alias("id"), F.col(leaf).alias("hash"), F.struct(*leaves.columns).alias("item"))
    lower = _write(_ranked(rows, ["id", "hash"]), f"{path}/group")
    tops = [spark.read.parquet(f).filter(F.col("n") <= BLOCK).select("part", F.element_at("log", -1).alias("hash")) for f in lower]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.unionByName(more)
    roots = roots.select(F.lit(0).alias("part"), F.col("part").alias("name"), "hash", F.struct(F.col("part").alias("name"), F.col("hash").alias("subroot")).alias("item"))
    upper = _write(_ranked(roots, ["name"]), f"{path}/all")
    spark.createDataFrame([(len(lower), len(upper))], "groups int, all int").write.parquet(f"{path}/storeys")


def _proved(storey: DataFrame, above: DataFrame | None) -> DataFrame:
    """``part``, ``item`` and ``proof`` of every node under ``storey``; ``above`` has the
    proofs of its blocks' top nodes (``part``, ``block``, ``tail``, ``known``)."""
    if above is None:
        above = storey.select("part", "block", F.array().cast(PROOF).alias("tail"),
                              F.struct(F.element_at("log", -1).alias("root")).alias("known"))
    joined = storey.withColumnRenamed("part", "p").withColumnRenamed("block", "b") \
        .join(above, F.col("part").eqNullSafe(F.col("p")) & (F.col("block") == F.col("b"))).select("part", "n", "log", "items", "tail", "known")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                n, log, tail = (row.column(c)[0].as_py() for c in ("n", "log", "tail"))
                items = row.column("items").flatten()
                proofs = pa.array([own + tail for own in steps(log, len(items), _levels(n))], batch.schema.field("tail").type)
                same = pa.array([0] * len(items))
                yield pa.RecordBatch.from_arrays([row.column("part").take(same), items, proofs, row.column("known").take(same)], ["part", "item", "proof", "known"])

    return joined.mapInArrow(prove, StructType().add("part", joined.schema["part"].dataType).add("item", joined.schema["items"].dataType.elementType)
                             .add("proof", PROOF).add("known", joined.schema["known"].dataType))


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """One row per leaf of the manifest at ``path``: its columns, ``subroot``, the root
    of its group, ``root``, that of all, and ``proof``, its siblings from the leaf to
    the root, which ``fold`` takes."""
    count = spark.read.parquet(f"{path}/storeys").first()

    def descend(kind: str, storeys: int, above: DataFrame | None) -> DataFrame:
        for i in reversed(range(storeys)):
            found = _proved(spark.read.parquet(f"{path}/{kind}-{i}"), above)
            above = found.select("part", F.col("item.block").alias("block"), F.col("proof").alias("tail"), "known") if i else None
        return found

    groups = descend("all", count["all"], None).select("item.name", "item.subroot", "proof", "known.root")
    tops = None
    for i in reversed(range(count["groups"])):
        storey = spark.read.parquet(f"{path}/group-{i}")
        whole = storey.filter(F.col("n") <= BLOCK).select("part", "block").join(groups, F.col("part").eqNullSafe(F.col("name"))) \
            .select("part", "block", F.col("proof").alias("tail"), F.struct("subroot", "root").alias("known"))
        found = _proved(storey, whole if tops is None else whole.unionByName(tops))
        if i:
            tops = found.select("part", F.col("item.block").alias("block"), F.col("proof").alias("tail"), "known")
    return found.select("item.*", "known.subroot", "known.root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
