"""Applying tree requests one after another, as a server would, but spread over tasks.

Two requests can only affect each other through a path that both name, through a parent
that is created or deleted, or through a subtree that is removed. The log therefore falls
into groups that are independent of each other. Each group is applied in request order;
different groups run in parallel. Requests that do depend on each other stay in one task,
which holds the versions of the paths they name, but no payloads.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyring.functions.paths import ROOT, depth, is_valid_path, parent_path, self_and_ancestors
from tallyring.operators.tree import TREE_COLUMNS, delete_subtrees

READS = ["get", "exists", "children"]
WRITES = ["create", "set", "set_versioned", "delete"]
REMOVE = "delete_all"
STRUCTURAL = ["create", "delete", REMOVE]  # operations that can change which paths exist

OUTCOMES = "req_id long, path string, op string, reason string, changed boolean, version long, source long"


def request_groups(requests: DataFrame) -> DataFrame:
    """``path, top``: the group of each path named by ``requests`` (``path, op``, valid ones only).

    ``top`` is the depth at which the group's common ancestor lies: from the highest
    ancestor whose subtree is removed (or else the path itself) up, as long as the parent is
    created, deleted or removed by any request.
    """
    named = requests.select("path").distinct()
    structural = requests.where(F.col("op").isin(STRUCTURAL)).groupBy(F.col("path").alias("above"))
    structural = structural.agg(F.bool_or(F.col("op") == REMOVE).alias("removed"))
    above = named.select("path", F.explode(self_and_ancestors("path")).alias("above")).join(structural, "above", "left")
    level = F.struct(depth("above").alias("level"), "removed")
    levels = above.groupBy("path").agg(F.collect_list(level).alias("levels"))
    start = F.expr("coalesce(array_min(transform(filter(levels, x -> x.removed), x -> x.level)), array_max(levels.level))")
    fixed = F.expr("array_max(transform(filter(levels, x -> x.removed is null and x.level < start), x -> x.level))")
    return levels.withColumn("start", start).select("path", (F.coalesce(fixed, F.lit(0)) + 1).alias("top"))


def request_problem(row: dict, version: int | None, has_parent: bool, has_child: bool) -> str | None:
    """Why a write can't be applied to a path that has ``version`` (none: absent)."""
    if row["op"] == "create":
        return "exists" if version is not None else None if has_parent else "no_parent"
    if version is None:
        return "missing"
    if row["op"] != "set" and row["expected_version"] not in (-1, version):
        return "bad_version"
    return "not_empty" if row["op"] == "delete" and has_child else None


class _Group:
    """State of the paths that one group of requests names."""

    def __init__(self) -> None:
        self.nodes: dict[str, tuple[int | None, int | None, int]] = {}  # path: version, source, when set
        self.removed: dict[str, int] = {}  # path: when its subtree was last removed
        self.children: defaultdict[str, set[str]] = defaultdict(set)
        self.now = 0

    def _removed_since(self, path: str, time: int) -> bool:
        while path:
            if self.removed.get(path, -1) > time:
                return True
            path = path.rpartition("/")[0]
        return False

    def version(self, path: str) -> int | None:
        version, _, time = self.nodes.get(path, (None, None, 0))
        return None if version is None or self._removed_since(path, time) else version

    def put(self, path: str, version: int | None, source: int | None) -> None:
        self.nodes[path] = version, source, self.now
        siblings = self.children[path.rpartition("/")[0]]
        siblings.discard(path) if version is None else siblings.add(path)

    def _has_parent(self, row: dict) -> bool:
        parent = row["path"].rpartition("/")[0]
        if parent in self.nodes:
            return self.version(parent) is not None
        return row["has_parent"] and not self._removed_since(parent, 0)

    def _has_child(self, row: dict) -> bool:
        children = self.children[row["path"]]
        while children:  # those removed with a subtree are forgotten on the way
            child = children.pop()
            if self.version(child) is not None:
                children.add(child)
                return True
        return row["has_child"] and not self._removed_since(row["path"], 0)

    def apply(self, row: dict) -> tuple:
        """Apply a request; returns its outcome."""
        self.now += 1
        path, op = row["path"], row["op"]
        version = self.version(path)
        if op == REMOVE:
            self.removed[path] = self.now
            return row["req_id"], path, op, None, version is not None, None, None
        has_parent, has_child = op == "create" and self._has_parent(row), op == "delete" and self._has_child(row)
        reason = request_problem(row, version, has_parent, has_child)
        if reason is None and op == "delete":
            self.put(path, None, None)
        elif reason is None:
            self.put(path, 0 if op == "create" else version + 1, row["req_id"])
        return row["req_id"], path, op, reason, reason is None, self.nodes.get(path, (None,))[0] if reason is None else None, None

    def final(self) -> Iterator[tuple]:
        """The paths that exist in the end, with the request that wrote their payload (none: as before)."""
        for path, (_, source, _) in self.nodes.items():
            version = self.version(path)
            if version is not None:
                yield None, path, None, None, None, version, source


def _apply_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply rows sorted by group and ``req_id``; a group's existing paths come first, without one."""
    names = [part.split(" ")[0] for part in OUTCOMES.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[part.split(" ")[1]] for part in OUTCOMES.split(", ")]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(part, kind) for part, kind in zip(zip(*rows), kinds)], names)

    name, group, rows = None, _Group(), []
    for batch in batches:
        for row in batch.to_pylist():
            if row["group"] != name:
                rows += group.final()
                name, group = row["group"], _Group()
            if row["req_id"] is None:
                group.put(row["path"], row["version"], None)
            else:
                rows.append(group.apply(row))
            if len(rows) >= 10_000:
                yield pack(rows)
                rows = []
    rows += group.final()
    if rows:
        yield pack(rows)


def apply_in_order(tree: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(tree, rejected, events)`` after all requests (``req_id, path, op, data, expected_version``).

    Requests apply in ``req_id`` order (never null, no value twice), each judged against the
    tree that the earlier ones left. ``rejected`` is ``req_id, path, reason``. ``events`` has
    a row ``req_id, path, op, version`` for every request that changed the tree, with the
    path's version after it (null: removed).
    """
    asked = requests.where(~F.col("op").isin(READS)).select("req_id", "path", "op", "expected_version")
    known, valid = F.col("op").isin([*WRITES, REMOVE]), is_valid_path("path")
    refused = asked.where(~(known & valid)).select("req_id", "path", F.when(known, "bad_path").otherwise("bad_op").alias("reason"))
    # Every later step reads these small rows, without payloads.
    asked = asked.where(known & valid).checkpoint()

    groups = request_groups(asked)
    existing = tree.select("path", "version").join(groups.select("path"), "path", "left_semi")
    unnamed = tree.select("path").join(groups, "path", "left_anti")
    parents = unnamed.select(parent_path("path").alias("path"), F.lit(True).alias("has_child")).distinct()
    present = tree.select(F.col("path").alias("parent"), F.lit(True).alias("has_parent"))
    facts = (
        groups.withColumn("parent", parent_path("path")).join(present, "parent", "left").join(parents, "path", "left")
        .select(
            "path", F.expr("substring_index(path, '/', top + 1)").alias("group"),
            (F.col("has_parent").isNotNull() | (F.col("parent") == ROOT)).alias("has_parent"), F.col("has_child").isNotNull().alias("has_child"),
        )
    )
    rows = asked.withColumn("version", F.lit(None).cast("long")).unionByName(existing, allowMissingColumns=True).join(facts, "path")
    rows = rows.repartition("group").sortWithinPartitions("group", F.asc_nulls_first("req_id"))
    outcomes = rows.mapInArrow(_apply_groups, OUTCOMES).checkpoint()

    final = outcomes.where("req_id is null").select("path", "version", "source")
    payloads = requests.select(F.col("req_id").alias("source"), F.col("data").alias("written"))
    before = tree.select("path", F.col("data").alias("kept"))
    data = F.when(F.col("source").isNull(), F.col("kept")).otherwise(F.col("written")).alias("data")
    named = final.join(payloads, "source", "left").join(before, "path", "left").select("path", data, "version")
    untouched = tree.select(*TREE_COLUMNS).join(groups, "path", "left_anti")
    untouched = delete_subtrees(untouched, asked.where(F.col("op") == REMOVE).select("path"))
    judged = outcomes.where("req_id is not null")
    rejected = refused.unionByName(judged.where("reason is not null").select("req_id", "path", "reason"))
    return untouched.unionByName(named), rejected, judged.where("changed").select("req_id", "path", "op", "version")
