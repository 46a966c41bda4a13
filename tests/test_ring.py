"""Ring hash, ring construction, collision handling and key assignment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyring.functions.hashing import ring_hash
from tallyring.operators.ring import RingLookup, assign_shards, build_ring, ring_arcs

# Hash values of the ring hash for sample keys (ASCII, CJK, surrogate pair, empty).
HASHES = {
    "": 1494218850,
    "a": 649470159,
    "hello": 350638217,
    "0": 1360261864,
    "42": 1852330956,
    "-1": 1133472209,
    "你好": 1433550024,
    "😀": 1804067645,
    "192.168.1.2:6379vn1": 1119712122,
    "598": 2141779966,
}

# The four-node sample ring with 100 virtual nodes each, and where sample keys land.
SAMPLE_NODES = ["192.168.1.2:6379", "192.168.1.3:6379", "192.168.1.4:6379", "192.168.1.5:6379"]
PLACEMENTS = {
    "": "192.168.1.2:6379vn22",
    "a": "192.168.1.5:6379vn99",
    "hello": "192.168.1.4:6379vn47",
    "0": "192.168.1.5:6379vn29",
    "42": "192.168.1.3:6379vn69",
    "-1": "192.168.1.2:6379vn80",
    "你好": "192.168.1.4:6379vn18",
    "😀": "192.168.1.4:6379vn98",
    "192.168.1.2:6379vn1": "192.168.1.2:6379vn1",
    "598": "192.168.1.4:6379vn88",
}


def nodes_df(spark, names, replicas=100, ring_id=1):
    rows = [(ring_id, "r", i, n, replicas) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "ring_id int, ring_name string, node_ord int, node string, replicas int")


def test_hash_values(spark):
    df = spark.createDataFrame([(k,) for k in HASHES] + [(None,)], "k string")
    got = {r[0]: r[1] for r in df.select("k", ring_hash("k")).collect()}
    assert got.pop(None) is None
    assert got == HASHES


def test_hash_matches_python_model(spark):
    def model(s: str) -> int:
        h = 2166136261
        for u in [int.from_bytes(s.encode("utf-16-be")[i : i + 2], "big") for i in range(0, len(s.encode("utf-16-be")), 2)]:
            h = ((h ^ u) * 16777619) & 0xFFFFFFFF

        def s32(x):
            x &= 0xFFFFFFFF
            return x - (1 << 32) if x >= 1 << 31 else x

        h = s32(h * 8193)
        h ^= h >> 7
        h = s32(h * 9)
        h ^= h >> 17
        h = s32(h * 33)
        return abs(h)

    keys = ["user:%d" % i for i in range(200)] + ["item:ß😀x", "tenant:global:config", "  007 ", "Ω≈ç√"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r[0]: r[1] for r in df.select("k", ring_hash("k")).collect()}
    assert got == {k: model(k) for k in keys}


def test_sample_ring_placements(spark):
    ring = build_ring(nodes_df(spark, SAMPLE_NODES))
    assert ring.count() == 400 and ring.select("pos").distinct().count() == 400
    keys = spark.createDataFrame([(k,) for k in PLACEMENTS] + [(None,)], "k string")
    got = {r["k"]: r["vnode"] for r in assign_shards(keys, "k", ring).collect()}
    assert got.pop(None) is None
    assert got == PLACEMENTS


def test_collision_first_node_keeps_position(spark):
    ring = build_ring(nodes_df(spark, ["n40506", "n44939"], replicas=1)).orderBy("node_ord").collect()
    assert ring[0]["pos"] == 402097947 and not ring[0]["moved"]
    assert ring[1]["pos"] == 1597268164 and ring[1]["moved"]


def test_node_listed_twice_moves_later_points(spark):
    ring = build_ring(nodes_df(spark, ["a", "b", "a"], replicas=5))
    assert ring.select("pos").distinct().count() == 15
    assert ring.filter("node_ord = 2 and not moved").count() == 0


def test_arcs_cover_hash_space(spark):
    ring = build_ring(nodes_df(spark, SAMPLE_NODES, replicas=7))
    total = ring_arcs(ring).select(F.sum(F.col("hi") - F.col("lo") + 1)).first()[0]
    assert total == 2**31


def test_single_point_ring_owns_everything(spark):
    ring = build_ring(nodes_df(spark, ["solo"], replicas=1))
    keys = spark.createDataFrame([(str(i),) for i in range(50)], "k string")
    assert {r.node for r in assign_shards(keys, "k", ring).collect()} == {"solo"}


def test_adding_a_node_moves_keys_only_to_it(spark):
    keys = spark.createDataFrame([("k%d" % i,) for i in range(3000)], "k string")
    before = build_ring(nodes_df(spark, SAMPLE_NODES[:3], replicas=20))
    after = build_ring(nodes_df(spark, SAMPLE_NODES, replicas=20))
    a = {r.k: r.node for r in assign_shards(keys, "k", before).collect()}
    b = {r.k: r.node for r in assign_shards(keys, "k", after).collect()}
    moved = {k for k in a if a[k] != b[k]}
    assert moved and all(b[k] == SAMPLE_NODES[3] for k in moved)


def test_lookup_is_a_broadcast_hash_join(spark):
    ring = build_ring(nodes_df(spark, SAMPLE_NODES, replicas=10))
    keys = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    plan = assign_shards(keys, "k", ring)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Python" not in plan


def test_lookup_keeps_every_row(spark):
    ring = build_ring(nodes_df(spark, SAMPLE_NODES, replicas=10))
    keys = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    assert assign_shards(keys, "k", ring).count() == 5000


def test_lookup_without_broadcast_gives_same_rows(spark):
    ring = build_ring(nodes_df(spark, SAMPLE_NODES, replicas=10))
    keys = spark.range(2000).select(F.col("id").cast("string").alias("k")).withColumn("key_hash", ring_hash("k"))
    small = RingLookup(ring, broadcast_row_limit=0)
    big = RingLookup(ring)
    assert not small.broadcast and big.broadcast
    a = {tuple(r) for r in small.assign(keys).collect()}
    b = {tuple(r) for r in big.assign(keys).collect()}
    assert a == b


def test_empty_ring_is_an_error(spark):
    empty = build_ring(nodes_df(spark, ["x"], replicas=0))
    with pytest.raises(ValueError):
        RingLookup(empty)


def test_vnode_owner(spark):
    from tallyring.functions.hashing import vnode_owner

    df = spark.createDataFrame([("svn1vn3",), ("192.168.1.2:6379vn100",), ("hostvn12vn7",), (None,)], "v string")
    assert [r[0] for r in df.select(vnode_owner("v")).collect()] == ["svn1", "192.168.1.2:6379", "hostvn12", None]
