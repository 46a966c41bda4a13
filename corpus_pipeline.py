"""Prepares the documents table for training: filter, deduplicate, redact and pack.

``run`` applies the stages to all documents. Each stage works on what the one before it
kept, and its result is stored in the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.llm.near_duplicates import near_duplicates
from tallyring.llm.packing import pack
from tallyring.llm.quality_model import labelled_texts, score, train
from tallyring.llm.quality_rules import rule_verdicts
from tallyring.llm.secret_scan import redact, scan
from tallyring.session import new_run_dir, table


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality rules together find good."""
    return rule_verdicts(docs).where("kept").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality network, trained on the labelled ones, finds good."""
    documents, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    network = train(*labelled_texts(documents, labels))
    return score(docs, network).where("score >= 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates.

    Where ids repeat or are missing, rows are numbered first, and stored to keep the numbers.
    """
    key, rows = "doc_id", docs
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if not repeated.isEmpty():
        path, key = new_run_dir(spark, "numbered-documents"), "row number"
        docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
        rows = spark.read.parquet(path)
    classes = near_duplicates(rows, id_col=key)
    kept = classes.where(F.col(key) == F.col("class_id")).select(key)
    return rows.join(kept, key, "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder."""
    redacted = scan(docs).withColumn("text", redact(F.col("text"), F.col("spans")))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents, packed into training sequences."""
    return pack(docs.select("doc_id", "text"))


STAGES = [
    ("quality rules", drop_rule_breakers),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
