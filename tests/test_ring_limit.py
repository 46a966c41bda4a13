"""Keys placed under a load limit, compared with placing them one after another."""

from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction

import pytest

from tallyring.operators.ring_limit import assign_within_limit


def one_after_another(keys, points, share):
    positions = [pos for pos, _ in points]
    nodes = {node for _, node in points}
    limit = -(-sum(cnt for *_, cnt in keys) * share // len(nodes))
    load, placed = dict.fromkeys(nodes, 0), set()
    for key, key_hash, cnt in sorted(keys, key=lambda k: (-k[2], k[0].encode())):
        at = first = bisect_left(positions, key_hash) % len(points)
        while load[points[at][1]] >= limit:
            at = (at + 1) % len(points)
        load[points[at][1]] += cnt
        placed.add((key, cnt, points[first][1], points[at][1]))
    return placed


@pytest.mark.parametrize("share", [Fraction(1), Fraction(5, 4)])
@pytest.mark.parametrize("hot", [1, 5_000])
def test_equals_placing_one_by_one(spark, share, hot):
    # Most hashes lie before the first node's points, so that overflow passes from node to node.
    points = sorted((i * 7919 % 10_007, f"n{i % 6}") for i in range(1, 40))
    keys = [(f"k{i}é" if i % 7 else f"K{i}", i * i % (3_000 if i % 3 else 10_100), 1 + i % 5) for i in range(800)]
    keys.append(("hot", 17, hot))
    placed = assign_within_limit(
        spark.createDataFrame(keys, "key string, key_hash long, cnt long"), spark.createDataFrame(points, "pos long, node string"), share
    )
    assert {tuple(row) for row in placed.collect()} == one_after_another(keys, points, share)


def test_no_keys_and_no_room(spark):
    ring = spark.createDataFrame([(5, "a")], "pos long, node string")
    none = spark.createDataFrame([], "key string, key_hash long, cnt long")
    assert assign_within_limit(none, ring).count() == 0
    with pytest.raises(ValueError):
        assign_within_limit(none, ring, Fraction(1, 2))
