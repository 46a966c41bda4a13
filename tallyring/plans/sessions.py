"""Replay of the tree's mutating requests: strictly in order, or in monthly batches.

In a batch, requests on one path apply in ``req_id`` order. Whether a path has a parent or children is
judged from the tree before the batch, so that paths are independent of each other and a
batch runs in parallel over them. ``delete_all`` takes effect at the end of its batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.functions.paths import ROOT, is_valid_path, parent_path
from tallyring.functions.timefn import utc_date
from tallyring.operators.ordered_requests import READS, WRITES, apply_in_order, request_problem
from tallyring.operators.tree import TREE_COLUMNS, delete_subtrees
from tallyring.plans.tree import snapshot, tree_requests_of_all_kinds
from tallyring.session import new_run_dir

JUDGED = "req_id long, path string, reason string, version long, source long"


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply requests sorted by path and ``req_id``; only the state of one path is held.

    ``version`` is the path's version after each request (none: absent), ``source`` the
    request whose payload it then has (none: that of the tree before the batch).
    """
    path, version, source = None, None, None
    for batch in batches:
        results = []
        for row in batch.to_pylist():
            if row["path"] != path:
                path, version, source = row["path"], row["version"], None
            reason = request_problem(row, version, row["has_parent"], row["has_child"])
            if reason is None and row["op"] == "delete":
                version, source = None, None
            elif reason is None:
                version, source = (0 if row["op"] == "create" else version + 1), row["req_id"]
            results.append((row["req_id"], path, reason, version, source))
        if results:
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*results), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["req_id", "path", "reason", "version", "source"])


def replay_batch(tree: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(tree, rejected)`` after one batch of requests (``req_id, path, op, data, expected_version``)."""
    asked = requests.where(~F.col("op").isin(READS))
    known, valid = F.col("op").isin([*WRITES, "delete_all"]), is_valid_path("path")
    refused = asked.where(~(known & valid)).select("req_id", "path", F.when(known, "bad_path").otherwise("bad_op").alias("reason"))

    writes = asked.where(valid & F.col("op").isin(WRITES)).select("req_id", "path", "op", "expected_version")
    parents = tree.select("path").union(writes.where("op = 'create'").select("path"))
    parents = parents.select(parent_path("path").alias("path"), F.lit(True).alias("has_child")).distinct()
    paths = writes.select("path", parent_path("path").alias("parent")).distinct()
    above = tree.select(F.col("path").alias("parent"), F.lit(True).alias("above"))
    facts = (
        paths.join(above, "parent", "left").join(tree.select("path", "version"), "path", "left").join(parents, "path", "left")
        .select("path", "version", (F.col("above").isNotNull() | (F.col("parent") == ROOT)).alias("has_parent"), F.col("has_child").isNotNull().alias("has_child"))
    )
    ordered = writes.join(facts, "path").repartition("path").sortWithinPartitions("path", "req_id")
    judged = ordered.mapInArrow(_judge, JUDGED).checkpoint()

    last = judged.groupBy("path").agg(F.max_by(F.struct("version", "source"), "req_id").alias("last"))
    payloads = requests.select(F.col("req_id").alias("source"), F.col("data").alias("written"))
    written = last.select("path", "last.*").withColumnRenamed("version", "new_version").join(payloads, "source", "left")
    after = tree.join(written.withColumn("touched", F.lit(True)), "path", "full")
    data = F.when(F.col("source").isNull(), F.col("data")).otherwise(F.col("written")).alias("data")
    version = F.when(F.col("touched"), F.col("new_version")).otherwise(F.col("version")).alias("version")
    after = after.select("path", data, version).where("version is not null")
    removed = asked.where("op = 'delete_all'").select("path")
    return delete_subtrees(after, removed), refused.union(judged.where("reason is not null").select("req_id", "path", "reason"))


def session_replay_batched(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """``batch, path, data, version``: the tree after each month's requests.

    Below ``out_dir``, ``tree`` and ``rejected`` (``req_id, path, reason``) hold a folder for
    each batch.
    """
    out_dir = out_dir or new_run_dir(spark, "session-replay")
    requests = tree_requests_of_all_kinds(spark, tables).withColumn("batch", F.trunc(utc_date("issued_at"), "month"))
    tree, results = snapshot(spark, tables), []
    for month in [row["batch"] for row in requests.select("batch").distinct().orderBy("batch").collect()]:
        after, rejected = replay_batch(tree, requests.where(F.col("batch") == F.lit(month)))
        after.write.parquet(f"{out_dir}/tree/batch={month}")
        rejected.write.parquet(f"{out_dir}/rejected/batch={month}")
        tree = spark.read.parquet(f"{out_dir}/tree/batch={month}")
        results.append(tree.select(F.lit(month).alias("batch"), *TREE_COLUMNS))
    nothing = snapshot(spark, tables).limit(0).select(F.lit(None).cast("date").alias("batch"), *TREE_COLUMNS)
    return reduce(DataFrame.union, results) if results else nothing


def znode_session(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """``path, data, version``: the tree after all requests, applied one after another.

    Below ``out_dir``, ``tree`` is the final tree, ``rejected`` holds the refused requests
    and why, and ``events`` one row for every request that changed the tree.
    """
    out_dir = out_dir or new_run_dir(spark, "znode-session")
    tree, rejected, events = apply_in_order(snapshot(spark, tables), tree_requests_of_all_kinds(spark, tables))
    for name, rows in (("rejected", rejected), ("events", events), ("tree", tree)):
        rows.write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/tree")
