"""Assignment of keys to the nodes of a ring so that no node takes far more than its share.

Keys take turns, the busiest first. A key goes to the first node at or after its hash whose
load is still below the limit. Once a node is full it stays full, so the whole outcome
follows from one number per node: the last turn at which it still takes a key.

These numbers are found in passes over all keys. Each pass places the keys by the numbers
known so far and finds where nodes overflow. A node that overflows in one pass also does in
the next, when it can only get more keys that come earlier. The passes end when no number
changes, which is what placing the keys one after another gives.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyring.session import new_run_dir

NEVER_FULL = np.iinfo(np.int64).max
BLOCK_BITS = 16  # turns are counted in blocks of at most 2^16 keys


def take_turns(keys: DataFrame) -> DataFrame:
    """Store ``key, key_hash, cnt`` with ``turn``, which rises in the order of the keys' turns."""
    path = new_run_dir(keys.sparkSession, "key-turns")
    ordered = keys.orderBy(F.desc("cnt"), "key")
    ordered.withColumn("turn", F.monotonically_increasing_id()).write.parquet(path)
    return keys.sparkSession.read.parquet(path)


def _last_turns(placed: DataFrame, limit: int) -> dict[int, int]:
    """The turn at which each overflowing node reaches the limit (one row per node at most)."""
    block = F.shiftright("turn", BLOCK_BITS).alias("block")
    loads = placed.groupBy("place", block).agg(F.sum("cnt").alias("load"))
    loads = loads.withColumn("reached", F.sum("load").over(Window.partitionBy("place").orderBy("block")))
    full = loads.where((F.col("reached") >= limit) & (F.col("reached") - F.col("load") < limit))
    full = full.select("place", "block", (F.col("reached") - F.col("load")).alias("before"))
    inside = placed.select("place", block, "turn", "cnt").join(F.broadcast(full), ["place", "block"])
    reached = F.col("before") + F.sum("cnt").over(Window.partitionBy("place", "block").orderBy("turn"))
    last = inside.withColumn("reached", reached).where(F.col("reached") >= limit).groupBy("place").agg(F.min("turn").alias("turn"))
    return {row["place"]: row["turn"] for row in last.collect()}


def assign_within_limit(keys: DataFrame, ring: DataFrame, share: Fraction = Fraction(5, 4)) -> DataFrame:
    """``key, cnt, home, node`` for distinct ``key, key_hash, cnt`` rows and one resolved ring.

    ``home`` is the node that the ring alone gives. A node takes no further key once its load has
    reached ``share`` (at least 1) times the average load, rounded up. Only the ring, which is
    configuration, and one number per node are held by the driver.
    """
    if share < 1:
        raise ValueError("the nodes cannot take all keys with a share below 1")
    points = ring.select("pos", "node").orderBy("pos").toPandas()
    owners, names = pd.factorize(points["node"])
    positions = points["pos"].to_numpy()
    if not len(names):
        raise ValueError("the ring has no points")
    turns = take_turns(keys)
    total = turns.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    limit = -((-total * share.numerator) // (share.denominator * len(names)))

    def place(last: np.ndarray) -> Column:
        @F.pandas_udf("int")
        def walk(key_hash: pd.Series, turn: pd.Series) -> pd.Series:
            at = np.searchsorted(positions, key_hash.to_numpy()) % len(positions)
            left = np.flatnonzero(turn.to_numpy() > last[owners[at]])
            while len(left):
                at[left] = (at[left] + 1) % len(positions)
                left = left[turn.to_numpy()[left] > last[owners[at[left]]]]
            return pd.Series(owners[at].astype(np.int32))

        return walk("key_hash", "turn")

    last = np.full(len(names), NEVER_FULL)
    while True:
        found = last.copy()
        for node, turn in _last_turns(turns.withColumn("place", place(last)), limit).items():
            found[node] = turn
        if (found == last).all():
            break
        last = found
    labels = F.array(*(F.lit(name) for name in names))
    home, node = place(np.full(len(names), NEVER_FULL)), place(last)
    placed = turns.select("key", "cnt", home.alias("home"), node.alias("node"))
    return placed.select("key", "cnt", labels[F.col("home")].alias("home"), labels[F.col("node")].alias("node"))
