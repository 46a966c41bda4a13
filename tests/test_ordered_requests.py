"""Ordered tree requests against one plain pass over the whole log."""

from __future__ import annotations

import random
import re

import pytest

from tallyring.operators.ordered_requests import READS, apply_in_order
from tallyring.plans.sessions import znode_session
from tallyring.plans.tree import snapshot, tree_requests_of_all_kinds

TREE = "path string, data binary, version long"
REQUESTS = "req_id long, path string, op string, data binary, expected_version long"


def plain_pass(nodes, requests):
    tree = {path: (data, version) for path, data, version in nodes}
    rejected, events = set(), set()
    for req_id, path, op, data, expected in sorted(requests, key=lambda row: row[0]):
        if op in READS:
            continue
        reason, before = None, tree.get(path)
        parent = (path or "").rpartition("/")[0]
        if op not in ("create", "set", "set_versioned", "delete", "delete_all"):
            reason = "bad_op"
        elif not re.fullmatch(r"(/[^/]+)+", path or ""):
            reason = "bad_path"
        elif op == "delete_all":
            for name in [name for name in tree if name == path or name.startswith(f"{path}/")]:
                del tree[name]
        elif op == "create":
            reason = "exists" if before else "no_parent" if parent and parent not in tree else None
            if not reason:
                tree[path] = data, 0
        elif not before:
            reason = "missing"
        elif op != "set" and expected not in (-1, before[1]):
            reason = "bad_version"
        elif op == "delete":
            reason = "not_empty" if any(name.startswith(f"{path}/") for name in tree) else None
            if not reason:
                del tree[path]
        else:
            tree[path] = data, before[1] + 1
        if reason:
            rejected.add((req_id, path, reason))
        elif tree.get(path) != before or op.startswith("set"):
            events.add((req_id, path, op, tree[path][1] if path in tree else None))
    return {(path, data, version) for path, (data, version) in tree.items()}, rejected, events


def _plain(rows):
    return {tuple(bytes(value) if isinstance(value, bytearray) else value for value in row) for row in rows}


def _compare(tree, requests):
    columns = ["req_id", "path", "op", "data", "expected_version"]
    expected = plain_pass(_plain(tree.collect()), _plain(requests.select(*columns).collect()))
    for found, wanted in zip(apply_in_order(tree, requests), expected):
        assert _plain(found.collect()) == wanted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_of_the_tables(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    _compare(snapshot(spark, tables), tree_requests_of_all_kinds(spark, tables))


@pytest.mark.parametrize("seed", range(4))
def test_requests_that_depend_on_each_other(spark, seed):
    draw = random.Random(seed)
    paths = ["".join(f"/{draw.choice('abc')}" for _ in range(draw.randint(1, 4))) for _ in range(60)]
    tree = {"/a": 3, "/b": 0, "/a/a": 1, "/a/a/a": 2, "/b/c": 5, "/b/c/a": 0}
    nodes = [(path, b"old", version) for path, version in tree.items()]
    ops = ["create"] * 6 + ["set", "set_versioned", "delete", "delete", "delete", "get", "rename"] + ["delete_all"] * (seed % 2)
    requests = [
        (at, draw.choice([*paths, None, "", "/", "a/", "/a//b"]), draw.choice(ops), draw.choice([None, b"", b"x"]), draw.choice([-1, 0, 1, None]))
        for at in range(700)
    ]
    _compare(spark.createDataFrame(nodes, TREE), spark.createDataFrame(requests, REQUESTS))


def test_stored_results_and_empty_log(spark, sf0001, scratch_dir):
    tree = znode_session(spark, sf0001, f"{scratch_dir}/session")
    assert tree.columns == ["path", "data", "version"]
    rejected, events = (spark.read.parquet(f"{scratch_dir}/session/{name}") for name in ("rejected", "events"))
    assert rejected.count() and events.count() and not rejected.join(events, "req_id").count()
    nodes = spark.createDataFrame([("/a", b"x", 1)], TREE)
    after, rejected, events = apply_in_order(nodes, spark.createDataFrame([], REQUESTS))
    assert _plain(after.collect()) == {("/a", b"x", 1)} and rejected.isEmpty() and events.isEmpty()
