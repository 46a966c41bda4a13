"""Consistent-hash ring: virtual-node positions and key-to-node assignment.

Ring rules:

* Each node of a ring (taken in ``node_ord`` order) contributes ``replicas``
  points labelled ``node + 'vn' + r`` for r = 1..replicas, placed at
  ``ring_hash(label)``.
* When a point's position is already held by an earlier point (lower
  ``node_ord``, then lower replica), it moves to ``ring_hash`` of the decimal
  text of that position, repeatedly.
* A key goes to the first position at or after ``ring_hash(key)``; a hash beyond
  the last position wraps round to the lowest one.

Rings are configuration-sized (thousands to a few hundred thousand points), so
they are resolved with a few small Spark jobs and then broadcast; the key table
is never shuffled for the lookup.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyring.functions.hashing import ring_hash

# Positions are the integers 0 .. 2^31 - 1.
MAX_POSITION = 2**31 - 1
# A broadcast lookup table above this many rows is joined by a shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000


def ring_points(nodes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Expand ``ring_id, node_ord, node, replicas`` into one row per virtual node:
    ``ring_id, node_ord, node, replica, vnode, home`` (home = hash of the label).

    The node list is tiny but expands to many points, so it is spread over
    ``partitions`` tasks (default: the context's parallelism) before expanding
    and hashing; an explicit count keeps adaptive execution from merging them.
    """
    parts = partitions or nodes.sparkSession.sparkContext.defaultParallelism
    nodes = (
        nodes.select("ring_id", "node_ord", "node", "replicas")
        .distinct()
        .filter(F.col("replicas") >= 1)
        .repartition(parts, "ring_id", "node_ord")
    )
    pts = nodes.select(
        "ring_id",
        "node_ord",
        "node",
        F.explode(F.sequence(F.lit(1), F.col("replicas"))).alias("replica"),
    )
    vnode = F.concat(F.col("node"), F.lit("vn"), F.col("replica").cast("string"))
    return pts.withColumn("vnode", vnode).withColumn("home", ring_hash(vnode))


def resolve_collisions_with_sizes(points: DataFrame) -> tuple[DataFrame, dict]:
    """Give every point a distinct position within its ring; also return the
    number of points of each ring.

    Each round, the earliest point (``node_ord``, then ``replica``) at a contested
    position keeps it and every other point there moves one step along its
    rehash chain. Points always compete again, because a point that moved can
    land on a later point's position and evict it. The fixed point equals
    inserting the points one by one in priority order. Adds ``pos`` and ``moved``.

    One small job per round checks for collisions and counts points per ring;
    a ring without collisions needs a single round. Rounds go on until nothing
    collides; only a state that returns, which would repeat forever, is an error.
    """
    by_position = Window.partitionBy("ring_id", "pos").orderBy("node_ord", "replica")
    current = points.withColumn("pos", F.col("home")).cache()
    settled: list[DataFrame] = []
    sizes: dict = {}
    seen: set = set()
    while True:
        ranked = current.withColumn("_rank", F.row_number().over(by_position))
        stats = ranked.groupBy("ring_id").agg(
            F.count(F.lit(1)).alias("n"), F.max("_rank").alias("worst"),
            F.bit_xor(F.xxhash64("node_ord", "replica", "pos")).alias("state"),
        ).collect()
        done = [r["ring_id"] for r in stats if r["worst"] == 1]
        pending = [r["ring_id"] for r in stats if r["worst"] > 1]
        sizes.update({r["ring_id"]: r["n"] for r in stats if r["worst"] == 1})
        if done:
            settled.append(current.filter(F.col("ring_id").isin(done)))
        if not pending:
            ring = settled[0] if settled else current
            for part in settled[1:]:
                ring = ring.unionByName(part)
            return ring.withColumn("moved", F.col("pos") != F.col("home")), sizes
        state = frozenset((r["ring_id"], r["state"]) for r in stats if r["worst"] > 1)
        if state in seen:
            raise RuntimeError(f"positions of rings {sorted(pending)} collide in a cycle")
        seen.add(state)
        stepped = F.when(F.col("_rank") > 1, ring_hash(F.col("pos").cast("string"))).otherwise(
            F.col("pos")
        )
        # Only rings that still collide go on (filtered before ranking, so settled
        # rings are not shuffled again); each round's lineage is cut.
        current = (
            current.filter(F.col("ring_id").isin(pending))
            .withColumn("_rank", F.row_number().over(by_position))
            .withColumn("pos", stepped)
            .drop("_rank")
            .checkpoint()
        )


def resolve_collisions(points: DataFrame) -> DataFrame:
    """:func:`resolve_collisions_with_sizes` without the sizes."""
    return resolve_collisions_with_sizes(points)[0]


def resolve_ring(nodes: DataFrame) -> tuple[DataFrame, dict]:
    """The resolved ring (as :func:`build_ring`) and its point count per ``ring_id``."""
    ring, sizes = resolve_collisions_with_sizes(ring_points(nodes))
    cols = ["ring_id", "node_ord", "node", "replica", "vnode", "pos", "moved"]
    return ring.select(*cols), sizes


def build_ring(nodes: DataFrame) -> DataFrame:
    """``ring_id, node_ord, node, replica, vnode, pos, moved`` for every ring in ``nodes``."""
    return resolve_ring(nodes)[0]


def ring_arcs(ring: DataFrame) -> DataFrame:
    """Closed hash intervals ``[lo, hi]`` owned by each point: ``ring_id, vnode, node, pos, lo, hi``.

    A point owns the integers above the next lower position up to itself; the
    lowest point also owns everything above the highest position (wraparound).
    """
    by_pos = Window.partitionBy("ring_id").orderBy("pos")
    arcs = ring.select(
        "ring_id",
        "vnode",
        "node",
        "pos",
        (F.coalesce(F.lag("pos").over(by_pos), F.lit(-1)) + 1).alias("lo"),
        F.col("pos").alias("hi"),
    )
    ends = ring.groupBy("ring_id").agg(
        F.min("pos").alias("pos"),
        F.max("pos").alias("top"),
        F.min_by("vnode", "pos").alias("vnode"),
        F.min_by("node", "pos").alias("node"),
    )
    wrap = ends.filter(F.col("top") < MAX_POSITION).select(
        "ring_id",
        "vnode",
        "node",
        "pos",
        (F.col("top") + 1).alias("lo"),
        F.lit(MAX_POSITION).cast("bigint").alias("hi"),
    )
    return arcs.unionByName(wrap)


class RingLookup:
    """A resolved ring (or several) prepared for as-of lookups of hashed keys.

    The hash space of each ring is cut into 2^b equal buckets, with 2^b about the
    ring's point count; every arc is listed under each bucket it overlaps. A key
    then joins on ``(ring_id, bucket)`` equality with a ``between`` check, which
    Spark runs as a hash join instead of a nested loop. The table holds at most
    about three rows per point, and its size is checked before it is broadcast.
    """

    def __init__(
        self, ring: DataFrame, broadcast_row_limit: int = BROADCAST_ROW_LIMIT, sizes: dict | None = None
    ):
        if sizes is None:
            rows = ring.groupBy("ring_id").agg(F.count(F.lit(1)).alias("n")).collect()
            sizes = {r["ring_id"]: r["n"] for r in rows}
        if not sizes:
            raise ValueError("the ring has no points")
        self.shifts = {}
        for ring_id, n in sizes.items():
            bits = max(1, min(24, math.ceil(math.log2(max(n, 2)))))
            self.shifts[ring_id] = 31 - bits
        shift_col = F.create_map(
            *[x for rid, s in self.shifts.items() for x in (F.lit(rid), F.lit(s))]
        )
        arcs = ring_arcs(ring).withColumn("_shift", shift_col[F.col("ring_id")])
        self.table = arcs.select(
            "ring_id",
            F.explode(F.expr("sequence(shiftright(lo, _shift), shiftright(hi, _shift))")).alias(
                "_bucket"
            ),
            F.col("lo").alias("_lo"),
            F.col("hi").alias("_hi"),
            "vnode",
            "node",
        )
        rows = sum(sizes.values()) + sum(2 ** (31 - s) for s in self.shifts.values())
        self.broadcast = rows <= broadcast_row_limit

    def assign(self, keyed: DataFrame, key_hash: str = "key_hash") -> DataFrame:
        """Add ``ring_id, vnode, node`` to every row, once per ring (a left join:
        rows with a NULL hash keep NULL vnode and node)."""
        rings = F.array(
            *[F.struct(F.lit(rid).alias("ring_id"), F.lit(s).alias("shift")) for rid, s in self.shifts.items()]
        )
        fanned = keyed.withColumn("_ring", F.explode(rings))
        fanned = fanned.withColumn("ring_id", F.col("_ring.ring_id")).withColumn(
            "_bucket", F.expr(f"shiftright(`{key_hash}`, _ring.shift)")
        ).drop("_ring")
        lookup = F.broadcast(self.table) if self.broadcast else self.table
        k, t = fanned.alias("k"), lookup.alias("t")
        cond = (
            (F.col("k.ring_id") == F.col("t.ring_id"))
            & (F.col("k._bucket") == F.col("t._bucket"))
            & F.col(f"k.{key_hash}").between(F.col("t._lo"), F.col("t._hi"))
        )
        joined = k.join(t, cond, "left")
        return joined.select("k.*", "t.vnode", "t.node").drop("_bucket")


def assign_shards(df: DataFrame, key: str, ring: DataFrame) -> DataFrame:
    """Add ``key_hash, vnode, node`` for a single resolved ring."""
    lookup = RingLookup(ring)
    if len(lookup.shifts) != 1:
        raise ValueError("assign_shards takes one ring; use RingLookup for several")
    keyed = df.withColumn("key_hash", ring_hash(key))
    return lookup.assign(keyed).drop("ring_id")
