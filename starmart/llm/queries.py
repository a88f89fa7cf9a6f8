"""One runnable job per text operator: takes a session and the folder of
tables, applies the operator to a whole table and returns what it found."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, collocations, decontaminate, lattice, lines, prefix_tree, shards, simhash, suffixes, toxicity
from starmart.plans.load import new_folder


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_documents(spark, sf_dir), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every whole document and the bytes they decode to, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.encode(_documents(spark, sf_dir).select("doc_id", "text"), ranks).drop("text")
    return bpe.decode(tokens, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _part(modulus: int) -> Column:
    """The documents' fixed split: a checksum of the id, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def lattice_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a subword lattice learned from
    six sevenths of them, next to an add-one word model."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", (_part(7) != 2).alias("learn"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lattice.score(docs, vocabulary).select(
        "doc_id", (_part(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier that learned from the labels
    of two thirds of them."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(_part(3) != 1)
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", (_part(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "lang", "is_toxic")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontaminate.contained_items(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shuffled shards, written and read back."""
    written = shards.write_shards(_documents(spark, sf_dir), new_folder(spark, "shards"), 16)
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), shards.shard_of("doc_id", 17).alias("grown_shard"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return lines.drop_repeated_lines(_documents(spark, sf_dir))


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes or more
    that an earlier one has."""
    found = suffixes.removed_spans(_documents(spark, sf_dir))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share 85 % of their four-word shingles, directly or through others."""
    return prefix_tree.near_duplicates(_documents(spark, sf_dir), words=4, percent=85)


def phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that stand out most from their parts."""
    return collocations.collocations(_documents(spark, sf_dir), least=100, top=2000)
