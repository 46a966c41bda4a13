"""Streaming shard load: per-node request counts while requests arrive.

The ring is resolved once from the static configuration and joined to the
stream as a broadcast lookup; only the de-duplicated request ids and the
per-node counts are streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.functions.hashing import ring_hash
from tallyring.operators.ring import RingLookup, resolve_ring
from tallyring.plans.shards import PRIMARY, SHARD_BALANCE_SQL, ring_config
from tallyring.session import new_run_dir
from tallyring.streaming.runner import named_table_stream, run_updates


def running_shard_load(requests: DataFrame, lookup: RingLookup) -> DataFrame:
    """Streaming ``node, cnt`` over a stream of ``request_id, key`` (NULL keys under node NULL)."""
    distinct = requests.select("request_id", "key").dropDuplicates(["request_id"])
    placed = lookup.assign(distinct.withColumn("key_hash", ring_hash("key")))
    return placed.groupBy("node").agg(F.count(F.lit(1)).alias("cnt"))


def shard_load_stream(spark: SparkSession, tables: str, out_dir: str | None = None, ring_name: str = PRIMARY) -> DataFrame:
    """Run the per-node count over ``routing_keys`` to completion; return ``node, cnt``."""
    out_dir = out_dir or new_run_dir(spark, "shard_load_stream")
    ring, sizes = resolve_ring(ring_config(spark, tables, [ring_name]))
    lookup = RingLookup(ring, sizes=sizes)
    requests = named_table_stream(spark, tables, "routing_keys")
    counts = running_shard_load(requests, lookup)
    return run_updates(counts, ["node"], f"{out_dir}/counts", f"{out_dir}/checkpoint")


# DuckDB test SQL: the final per-node counts equal the batch shard balance.
SHARD_LOAD_STREAM_SQL = SHARD_BALANCE_SQL
