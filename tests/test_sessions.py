"""Monthly replay of tree requests against a plain loop over the same requests."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from tallyring.plans.sessions import session_replay_batched


def _replayed(tables: str):
    """Expected (batch, path, data, version) rows and rejected (req_id, reason) pairs."""
    nodes, requests = (pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist() for name in ("znodes", "znode_requests"))
    tree = {row["path"]: (row["data"], row["version"]) for row in nodes if row["snapshot_id"] == 2}
    requests = sorted({row["req_id"]: row for row in requests}.values(), key=lambda row: row["req_id"])
    rows, rejected = [], set()

    def above(path):
        return path.rsplit("/", 1)[0]

    for month in sorted({row["issued_at"].date().replace(day=1) for row in requests}):
        batch = [row for row in requests if row["issued_at"].date().replace(day=1) == month]
        before, removed = dict(tree), []
        writes = ("create", "set", "set_versioned", "delete", "delete_all")
        valid = {row["req_id"]: re.fullmatch(r"(/[^/]+)+", row["path"] or "") for row in batch}
        full = {above(path) for path in before} | {above(row["path"]) for row in batch if row["op"] == "create" and valid[row["req_id"]]}
        for row in batch:
            path, op, expected, reason = row["path"], row["op"], row["expected_version"], None
            if op in ("get", "exists", "children"):
                continue
            if op not in writes:
                reason = "bad_op"
            elif not valid[row["req_id"]]:
                reason = "bad_path"
            elif op == "delete_all":
                removed.append(path)
            elif op == "create":
                reason = "exists" if path in tree else "no_parent" if above(path) and above(path) not in before else None
                if reason is None:
                    tree[path] = (row["data"], 0)
            elif path not in tree:
                reason = "missing"
            elif op != "set" and expected != -1 and expected != tree[path][1]:
                reason = "bad_version"
            elif op == "delete":
                reason = "not_empty" if path in full else None
                if reason is None:
                    del tree[path]
            else:
                tree[path] = (row["data"], tree[path][1] + 1)
            if reason:
                rejected.add((row["req_id"], reason))
        for root in removed:
            for path in [path for path in tree if path == root or path.startswith(root + "/")]:
                del tree[path]
        rows += [(month, path, *node) for path, node in tree.items()]
    return rows, rejected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_matches_a_plain_loop(spark, data_dir, scratch_dir, name):
    tables = os.path.join(data_dir, name)
    expected, rejected = _replayed(tables)
    got = [(r.batch, r.path, None if r.data is None else bytes(r.data), r.version) for r in session_replay_batched(spark, tables, scratch_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    stored = spark.read.parquet(f"{scratch_dir}/rejected").select("req_id", "reason").collect()
    assert {tuple(row) for row in stored} == rejected and len(stored) == len(rejected)
