"""Shard-assignment jobs: routing requests over the configured consistent-hash rings.

Inputs are ``ring_nodes`` (ring configuration) and ``routing_keys`` (requests).
Rows sharing ``request_id`` are redelivered copies and count once. Jobs that only
need totals hash each distinct key once: requests are first counted per key
(combined map-side, so the hottest key costs one row per task), and only those
per-key counts meet the ring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyring.functions.hashing import ring_hash
from tallyring.functions.timefn import utc_hour_start
from tallyring.operators.counts import top_k_per_group
from tallyring.operators import ring as ring_ops
from tallyring.operators.ring import RingLookup, resolve_ring, ring_arcs
from tallyring.operators.ring_limit import assign_within_limit
from tallyring.session import table

PRIMARY = "primary"
GROWN = "grown"
HASH_SPACE = 2**31


def ring_config(spark: SparkSession, tables: str, names: list[str] | None = None) -> DataFrame:
    """Ring configuration rows, optionally only the rings named in ``names``."""
    nodes = table(spark, tables, "ring_nodes")
    if names is not None:
        nodes = nodes.filter(F.col("ring_name").isin(names))
    return nodes


def requests(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    """Distinct requests (one row per ``request_id``) with ``columns``."""
    keep = ["request_id"] + [c for c in columns if c != "request_id"]
    return table(spark, tables, "routing_keys").select(*keep).distinct()


def _lookup(spark: SparkSession, tables: str, names: list[str] | None) -> tuple[RingLookup, DataFrame]:
    nodes = ring_config(spark, tables, names)
    ring, sizes = resolve_ring(nodes)
    return RingLookup(ring, sizes=sizes), nodes.select("ring_id", "ring_name").distinct()


def _key_counts(spark: SparkSession, tables: str, keep_null: bool = False) -> DataFrame:
    """``key, key_hash, requests`` per key, hashed once per key (the NULL key,
    when kept, gets a NULL hash and so no node)."""
    per_key = requests(spark, tables, ["key"])
    if not keep_null:
        per_key = per_key.filter(F.col("key").isNotNull())
    per_key = per_key.groupBy("key").agg(F.count(F.lit(1)).alias("requests"))
    return per_key.withColumn("key_hash", ring_hash("key"))


def build_ring(spark: SparkSession, tables: str) -> DataFrame:
    """Every ring's points: ``ring_id, node_ord, node, replica, vnode, pos, moved``."""
    return ring_ops.build_ring(ring_config(spark, tables))


def assign_shards(spark: SparkSession, tables: str, ring_name: str = PRIMARY) -> DataFrame:
    """``request_id, key, key_hash, vnode, node`` for every distinct request."""
    lookup, _ = _lookup(spark, tables, [ring_name])
    keyed = requests(spark, tables, ["key"]).withColumn("key_hash", ring_hash("key"))
    return lookup.assign(keyed).select("request_id", "key", "key_hash", "vnode", "node")


def assign_keys_within_limit(spark: SparkSession, tables: str, ring_name: str = PRIMARY) -> DataFrame:
    """``key, cnt, home, node``: every key placed so that no node takes much more than 1.25 times
    its share of the requests; ``home`` is where the ring alone would put it."""
    keys = _key_counts(spark, tables).withColumnRenamed("requests", "cnt")
    return assign_within_limit(keys, ring_ops.build_ring(ring_config(spark, tables, [ring_name])))


def shard_balance(spark: SparkSession, tables: str, ring_name: str = PRIMARY) -> DataFrame:
    """``node, cnt``: distinct requests per physical node; NULL keys under node NULL."""
    lookup, _ = _lookup(spark, tables, [ring_name])
    placed = lookup.assign(_key_counts(spark, tables, keep_null=True))
    return placed.groupBy("node").agg(F.sum("requests").cast("bigint").alias("cnt"))


def distinct_keys_per_node(spark: SparkSession, tables: str, ring_name: str = PRIMARY) -> DataFrame:
    """``node, keys, requests``: distinct keys and requests per node (NULL keys left out)."""
    lookup, _ = _lookup(spark, tables, [ring_name])
    placed = lookup.assign(_key_counts(spark, tables))
    return placed.groupBy("node").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("requests").cast("bigint").alias("requests")
    )


def approx_distinct_keys_per_node(
    spark: SparkSession, tables: str, ring_name: str = PRIMARY, rsd: float = 0.01
) -> DataFrame:
    """``node, distinct_keys``: HyperLogLog++ estimate of distinct keys per node.

    Each request is hashed and placed where it stands (no exact per-key
    shuffle); each node then keeps a sketch rather than its set of keys.
    """
    lookup, _ = _lookup(spark, tables, [ring_name])
    keyed = (
        table(spark, tables, "routing_keys")
        .select("key")
        .filter(F.col("key").isNotNull())
        .withColumn("key_hash", ring_hash("key"))
    )
    placed = lookup.assign(keyed)
    return placed.groupBy("node").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys")
    )


def hot_keys_per_node(spark: SparkSession, tables: str, k: int = 3, ring_name: str = PRIMARY) -> DataFrame:
    """``node, rank, key, cnt``: each node's ``k`` busiest keys, ties by key."""
    lookup, _ = _lookup(spark, tables, [ring_name])
    placed = lookup.assign(_key_counts(spark, tables))
    ranked = top_k_per_group(
        placed.select("node", "key", F.col("requests").alias("cnt")),
        ["node"],
        [F.col("cnt").desc(), F.col("key").asc()],
        k,
    )
    return ranked.select("node", F.col("rank").cast("int"), "key", "cnt")


def shard_balance_by_ring(spark: SparkSession, tables: str) -> DataFrame:
    """``ring_id, node, cnt, share`` for every configured ring (NULL keys left out).

    Every non-NULL key lands on exactly one node of each ring, so a ring's node
    counts add up to the request total; the share divides by that sum, taken
    over the small per-node result rather than by a second pass over the keys.
    """
    lookup, _ = _lookup(spark, tables, None)
    placed = lookup.assign(_key_counts(spark, tables))
    per_node = placed.groupBy("ring_id", "node").agg(F.sum("requests").cast("bigint").alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy("ring_id"))
    return per_node.select("ring_id", "node", "cnt", (F.col("cnt") / total).alias("share"))


def ring_arc_share(spark: SparkSession, tables: str) -> DataFrame:
    """``ring_id, node, vnodes, share``: points and owned fraction of the hash space per node."""
    ring = ring_ops.build_ring(ring_config(spark, tables))
    owned = ring_arcs(ring).groupBy("ring_id", "node").agg(
        F.sum(F.col("hi") - F.col("lo") + 1).alias("owned")
    )
    points = ring.groupBy("ring_id", "node").agg(F.count(F.lit(1)).alias("vnodes"))
    return points.join(owned, ["ring_id", "node"]).select(
        "ring_id", "node", "vnodes", (F.col("owned") / F.lit(float(HASH_SPACE))).alias("share")
    )


def ring_rebalance_moves(
    spark: SparkSession, tables: str, before: str = PRIMARY, after: str = GROWN
) -> DataFrame:
    """``from_node, to_node, cnt``: requests whose node changes when ``before`` becomes ``after``."""
    moves = ring_key_moves(spark, tables, before, after)
    return moves.groupBy("from_node", "to_node").agg(F.sum("requests").cast("bigint").alias("cnt"))


def shard_load_hourly(spark: SparkSession, tables: str, ring_name: str = PRIMARY) -> DataFrame:
    """``window_start, node, cnt``: requests per node and UTC hour (NULL keys left out)."""
    lookup, _ = _lookup(spark, tables, [ring_name])
    per_key_hour = (
        requests(spark, tables, ["key", "requested_at"])
        .filter(F.col("key").isNotNull())
        .groupBy("key", utc_hour_start("requested_at").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .withColumn("key_hash", ring_hash("key"))
    )
    placed = lookup.assign(per_key_hour)
    return placed.groupBy("window_start", "node").agg(F.sum("requests").cast("bigint").alias("cnt"))



def client_load_per_node(spark: SparkSession, tables: str, ring_name: str = PRIMARY) -> DataFrame:
    """``node, client, cnt, share``: distinct requests per node and calling client
    (a NULL client is its own group; NULL keys are left out). ``share`` is the
    client's part of that node's requests, to see which application loads a node."""
    lookup, _ = _lookup(spark, tables, [ring_name])
    per_key = (
        requests(spark, tables, ["key", "client"])
        .filter(F.col("key").isNotNull())
        .groupBy("key", "client")
        .agg(F.count(F.lit(1)).alias("requests"))
        .withColumn("key_hash", ring_hash("key"))
    )
    placed = lookup.assign(per_key)
    per_client = placed.groupBy("node", "client").agg(F.sum("requests").cast("bigint").alias("cnt"))
    per_node = per_client.groupBy("node").agg(F.sum("cnt").alias("node_cnt"))
    return per_client.join(per_node, "node").select(
        "node", "client", "cnt", (F.col("cnt") / F.col("node_cnt")).alias("share")
    )


def ring_key_moves(spark: SparkSession, tables: str, before: str = PRIMARY, after: str = GROWN) -> DataFrame:
    """``key, requests, from_node, to_node``: every distinct non-NULL key whose node
    changes when ring ``before`` becomes ring ``after``, with its request count,
    as a migration list (the per-key form of :func:`ring_rebalance_moves`)."""
    lookup, names = _lookup(spark, tables, [before, after])
    ids = {r["ring_name"]: r["ring_id"] for r in names.collect()}
    placed = lookup.assign(_key_counts(spark, tables))
    both = placed.groupBy("key").agg(
        F.first("requests").alias("requests"),
        F.max(F.when(F.col("ring_id") == ids.get(before), F.col("node"))).alias("from_node"),
        F.max(F.when(F.col("ring_id") == ids.get(after), F.col("node"))).alias("to_node"),
    )
    return both.filter(~F.col("from_node").eqNullSafe(F.col("to_node"))).select(
        "key", F.col("requests").cast("bigint").alias("requests"), "from_node", "to_node"
    )

# DuckDB test SQL. The ring hash is written out in DuckDB's dialect (list_transform
# over a one-element list binds an intermediate value to a name), collisions are
# resolved by a recursive query that lets every point compete again each round,
# and lookups use DuckDB's ASOF join.


def _duck_s32(x: str) -> str:
    return f"((({x}) + 2147483648) & 4294967295) - 2147483648"


def _duck_bind(value: str, name: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def _duck_ring_hash(x: str) -> str:
    units = (
        f"flatten(list_transform(regexp_extract_all({x}, '(?s).'), lambda c: "
        "CASE WHEN unicode(c) > 65535 THEN [55296 + ((unicode(c) - 65536) >> 10), "
        "56320 + ((unicode(c) - 65536) & 1023)] ELSE [unicode(c)] END))"
    )
    h0 = (
        f"list_reduce(list_prepend(CAST(2166136261 AS BIGINT), "
        f"list_transform({units}, lambda u: CAST(u AS BIGINT))), "
        "lambda a, u: (xor(a, u) * 16777619) & 4294967295)"
    )
    h2 = _duck_bind(_duck_s32(f"{h0} * 8193"), "p", "xor(p, p >> 7)")
    h4 = _duck_bind(_duck_s32(f"{h2} * 9"), "q", "xor(q, q >> 17)")
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE abs({_duck_s32(f'{h4} * 33')}) END"


_ROUNDS = 16

DUCKDB_RING = f"""
WITH RECURSIVE pts AS (
  SELECT ring_id, node_ord, node, replica, vnode, {_duck_ring_hash('vnode')} AS home
  FROM (SELECT *, node || 'vn' || CAST(replica AS VARCHAR) AS vnode
        FROM (SELECT ring_id, node_ord, node, unnest(range(1, replicas + 1)) AS replica
              FROM (SELECT DISTINCT ON (ring_id, node_ord) * FROM ring_nodes) WHERE replicas >= 1))
), it(round, ring_id, node_ord, node, replica, vnode, home, pos) AS (
  SELECT 0, ring_id, node_ord, node, replica, vnode, home, home FROM pts
  UNION ALL
  SELECT round + 1, ring_id, node_ord, node, replica, vnode, home,
         CASE WHEN rk > 1 THEN {_duck_ring_hash('CAST(pos AS VARCHAR)')} ELSE pos END
  FROM (SELECT *, row_number() OVER (PARTITION BY ring_id, pos ORDER BY node_ord, replica) AS rk
        FROM it)
  WHERE round < {_ROUNDS}
)
SELECT ring_id, node_ord, node, CAST(replica AS INTEGER) AS replica, vnode, pos, pos <> home AS moved
FROM it WHERE round = {_ROUNDS}
"""

BUILD_RING_SQL = DUCKDB_RING

_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM routing_keys)"


def _duck_assign(ring_filter: str, keys: str) -> str:
    """DuckDB: ``keys`` (with column ``key``) placed on the rings passing ``ring_filter``."""
    return f"""(
  WITH r AS (SELECT * FROM ({DUCKDB_RING}) WHERE ring_id IN (SELECT ring_id FROM ring_nodes WHERE {ring_filter})),
       lowest AS (SELECT ring_id, arg_min(vnode, pos) AS vnode, arg_min(node, pos) AS node FROM r GROUP BY 1),
       k AS (SELECT x.*, {_duck_ring_hash('x.key')} AS key_hash, l.ring_id FROM {keys} x, (SELECT ring_id FROM lowest) l)
  SELECT k.*, CASE WHEN k.key_hash IS NULL THEN NULL ELSE coalesce(a.vnode, lowest.vnode) END AS vnode,
         CASE WHEN k.key_hash IS NULL THEN NULL ELSE coalesce(a.node, lowest.node) END AS node
  FROM k ASOF LEFT JOIN r a ON k.ring_id = a.ring_id AND k.key_hash <= a.pos
  JOIN lowest ON k.ring_id = lowest.ring_id
)"""


_PRIMARY_PLACED = _duck_assign("ring_name = 'primary'", _REQUESTS)

ASSIGN_SHARDS_SQL = f"SELECT request_id, key, key_hash, vnode, node FROM {_PRIMARY_PLACED}"

SHARD_BALANCE_SQL = f"SELECT node, count(*) AS cnt FROM {_PRIMARY_PLACED} GROUP BY 1"

DISTINCT_KEYS_PER_NODE_SQL = f"""
SELECT node, count(DISTINCT key) AS keys, count(*) AS requests
FROM {_PRIMARY_PLACED} WHERE key IS NOT NULL GROUP BY 1
"""

HOT_KEYS_PER_NODE_SQL = f"""
SELECT node, CAST(row_number() OVER (PARTITION BY node ORDER BY cnt DESC, key) AS INTEGER) AS rank, key, cnt
FROM (SELECT node, key, count(*) AS cnt FROM {_PRIMARY_PLACED} WHERE key IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 3
"""

SHARD_BALANCE_BY_RING_SQL = f"""
SELECT ring_id, node, count(*) AS cnt,
       count(*) / (SELECT count(*) FROM {_REQUESTS} WHERE key IS NOT NULL) AS share
FROM {_duck_assign("true", f"(SELECT * FROM {_REQUESTS} WHERE key IS NOT NULL)")}
GROUP BY 1, 2
"""

RING_ARC_SHARE_SQL = f"""
WITH r AS ({DUCKDB_RING}),
     o AS (SELECT ring_id, node, pos - coalesce(lag(pos) OVER (PARTITION BY ring_id ORDER BY pos), -1)
                  + CASE WHEN row_number() OVER (PARTITION BY ring_id ORDER BY pos) = 1
                         THEN 2147483647 - max(pos) OVER (PARTITION BY ring_id) ELSE 0 END AS owned
           FROM r)
SELECT ring_id, node, count(*) AS vnodes, sum(owned) / 2147483648 AS share FROM o GROUP BY 1, 2
"""

RING_REBALANCE_MOVES_SQL = f"""
WITH p AS (SELECT * FROM {_duck_assign("ring_name IN ('primary', 'grown')", f"(SELECT * FROM {_REQUESTS} WHERE key IS NOT NULL)")}),
     n AS (SELECT DISTINCT ring_id, ring_name FROM ring_nodes),
     b AS (SELECT request_id,
                  max(node) FILTER (WHERE ring_name = 'primary') AS from_node,
                  max(node) FILTER (WHERE ring_name = 'grown') AS to_node
           FROM p JOIN n USING (ring_id) GROUP BY 1)
SELECT from_node, to_node, count(*) AS cnt FROM b WHERE from_node IS DISTINCT FROM to_node GROUP BY 1, 2
"""

SHARD_LOAD_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, node, count(*) AS cnt
FROM {_PRIMARY_PLACED} WHERE key IS NOT NULL GROUP BY 1, 2
"""

CLIENT_LOAD_PER_NODE_SQL = f"""
WITH c AS (SELECT node, client, count(*) AS cnt FROM {_PRIMARY_PLACED} WHERE key IS NOT NULL GROUP BY 1, 2)
SELECT node, client, cnt, cnt / sum(cnt) OVER (PARTITION BY node) AS share FROM c
"""

RING_KEY_MOVES_SQL = f"""
WITH p AS (SELECT * FROM {_duck_assign("ring_name IN ('primary', 'grown')", f"(SELECT * FROM {_REQUESTS} WHERE key IS NOT NULL)")}),
     n AS (SELECT DISTINCT ring_id, ring_name FROM ring_nodes),
     b AS (SELECT key, request_id,
                  max(node) FILTER (WHERE ring_name = 'primary') AS from_node,
                  max(node) FILTER (WHERE ring_name = 'grown') AS to_node
           FROM p JOIN n USING (ring_id) GROUP BY 1, 2)
SELECT key, count(*) AS requests, min(from_node) AS from_node, min(to_node) AS to_node
FROM b WHERE from_node IS DISTINCT FROM to_node GROUP BY 1
"""
