"""From raw documents to token ids: filter, remove repeats, mix sources, encode.

``run`` applies the stages of ``STAGES`` in order. Each takes the documents that the
one before has kept, and its result is written as a table before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe, line_dedup, mixing, ngram_join, quality
from tablewright.session import read_table, run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged."""
    return quality.judge(docs).where("kept").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without any word go."""
    kept = line_dedup.drop_repeated_lines(docs).where(F.rlike("text", F.lit(mixing.WORD)))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Different texts that share an id, or have none, are documents of their own; of rows
    that repeat both id and text one stays. Where a group has an id, a row without one goes.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    groups = ngram_join.near_duplicate_components(docs.select(key.alias("doc_id"), "text"), words=5, percent=80)
    group_of = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = docs.select("doc_id", key).join(group_of, "key").groupBy("component_id").agg(F.min(order).getField("key").alias("key"))
    return docs.select("*", key).join(first, "key", "left_semi").dropDuplicates(["key"]).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, at most three times."""
    size = F.regexp_count("text", F.lit(mixing.WORD))
    mixed = mixing.mix(docs, size, ("doc_id", "source")).where("copies > 0").distinct()
    taken = mixed.select(*[F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "size", "copies")])
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.coalesce(size, F.lit(0)) == F.col("_size"))
    return docs.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", "lang", "source", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; the tables between them go to a new folder of the session's warehouse."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
