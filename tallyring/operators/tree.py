"""Batch operations on a path-keyed tree table.

A tree is a DataFrame ``path, data, version`` with one row per path; the root
``/`` is implicit. Requests are DataFrames too, with ``req_id`` identifying each
request. Mutations return ``(new_tree, rejected)`` where ``rejected`` holds
``req_id, path, reason`` for every request that was not applied; all requests of
a batch are judged against the input tree.

Every operation is joins and aggregations keyed by path. Per-path request counts
are computed by aggregation and joined back (never by a window over the path),
so a path that receives a third of all requests is combined map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyring.functions.paths import (
    ROOT,
    depth,
    is_valid_path,
    last_segment,
    parent_path,
    proper_ancestors,
    self_and_ancestors,
)

TREE_COLUMNS = ["path", "data", "version"]


def _rejected(df: DataFrame, reason: F.Column) -> DataFrame:
    return df.select("req_id", "path", reason.alias("reason"))


def lookup_paths(tree: DataFrame, requests: DataFrame) -> DataFrame:
    """``req_id, path, data, version`` for each read; absent paths give NULLs."""
    return requests.select("req_id", "path").join(tree.select(*TREE_COLUMNS), "path", "left").select(
        "req_id", "path", "data", "version"
    )


def paths_exist(tree: DataFrame, requests: DataFrame) -> DataFrame:
    """``req_id, path, found``: the exact path is in the tree or is the root."""
    present = tree.select("path", F.lit(True).alias("_present"))
    joined = requests.select("req_id", "path").join(present, "path", "left")
    found = F.coalesce(F.col("_present"), F.lit(False)) | F.coalesce(F.col("path") == ROOT, F.lit(False))
    return joined.select("req_id", "path", found.alias("found"))


def list_children(tree: DataFrame, requests: DataFrame) -> DataFrame:
    """``req_id, parent, path, data``: direct children of each requested path."""
    kids = tree.select(parent_path("path").alias("parent"), "path", "data")
    reqs = requests.select("req_id", F.col("path").alias("parent")).filter(F.col("parent").isNotNull())
    return reqs.join(kids, "parent").select("req_id", "parent", "path", "data")


def insert_paths(tree: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create absent paths whose ancestors exist in the tree or in the same batch.

    Rejections: ``bad_path``, ``exists``, ``duplicate`` (all but the lowest
    ``req_id`` for one absent path) and ``no_parent``. A candidate is accepted
    exactly when each proper ancestor is in the tree or is itself a candidate:
    such an ancestor's own ancestors are ancestors of the candidate too.
    """
    reqs = requests.select("req_id", "path", "data")
    valid = reqs.filter(is_valid_path("path"))
    bad = _rejected(reqs.filter(~is_valid_path("path")), F.lit("bad_path"))

    existing = tree.select("path", F.lit(True).alias("_exists"))
    flagged = valid.join(existing, "path", "left")
    exists = _rejected(flagged.filter(F.col("_exists").isNotNull()), F.lit("exists"))
    absent = flagged.filter(F.col("_exists").isNull()).drop("_exists")

    first = absent.groupBy("path").agg(F.min("req_id").alias("_first"))
    ranked = absent.join(first, "path")
    dup = _rejected(ranked.filter(F.col("req_id") != F.col("_first")), F.lit("duplicate"))
    used = ranked.filter(F.col("req_id") == F.col("_first")).drop("_first")

    known = tree.select("path").unionByName(used.select("path"))
    needed = used.select("req_id", F.explode(proper_ancestors("path")).alias("anc"))
    missing_anc = (
        needed.select("anc").distinct().join(known.withColumnRenamed("path", "anc"), "anc", "left_anti")
    )
    orphans = needed.join(missing_anc, "anc", "left_semi").select("req_id").distinct()
    no_parent = _rejected(used.join(orphans, "req_id", "left_semi"), F.lit("no_parent"))
    accepted = used.join(orphans, "req_id", "left_anti")

    new_tree = tree.select(*TREE_COLUMNS).unionByName(
        accepted.select("path", "data", F.lit(0).cast("bigint").alias("version"))
    )
    rejected = bad.unionByName(exists).unionByName(dup).unionByName(no_parent)
    return new_tree, rejected


def update_paths(tree: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite payloads of present paths; the highest ``req_id`` wins and the
    version rises by the number of writes. Absent paths are rejected ``missing``."""
    reqs = requests.select("req_id", "path", "data")
    per_path = reqs.groupBy("path").agg(
        F.max_by("data", "req_id").alias("_data"), F.count(F.lit(1)).alias("_writes")
    )
    present = tree.select("path").withColumn("_present", F.lit(True))
    missing = _rejected(
        reqs.join(present, "path", "left").filter(F.col("_present").isNull()), F.lit("missing")
    )
    joined = tree.select(*TREE_COLUMNS).join(per_path, "path", "left")
    touched = F.col("_writes").isNotNull()
    new_tree = joined.select(
        "path",
        F.when(touched, F.col("_data")).otherwise(F.col("data")).alias("data"),
        (F.col("version") + F.coalesce(F.col("_writes"), F.lit(0))).alias("version"),
    )
    return new_tree, missing


def _judge_versioned(tree: DataFrame, reqs: DataFrame, check_children: bool) -> DataFrame:
    """``req_id, path, data, reason`` with reason NULL for accepted requests."""
    counts = reqs.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    current = tree.select("path", F.col("version").alias("_version"))
    judged = reqs.join(counts, "path", "left").join(current, "path", "left")
    exp = F.col("expected_version")
    version_ok = exp.isNotNull() & ((exp == -1) | (exp == F.col("_version")))
    reason = (
        F.when(F.col("_n") >= 2, "duplicate")
        .when(F.col("_version").isNull(), "missing")
        .when(~version_ok, "bad_version")
    )
    if check_children:
        parents = tree.select(parent_path("path").alias("path")).distinct().withColumn("_has_child", F.lit(True))
        judged = judged.join(parents, "path", "left")
        reason = reason.when(F.col("_has_child").isNotNull(), "not_empty")
    return judged.select("req_id", "path", "data", reason.alias("reason"))


def update_if_version(tree: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite where ``expected_version`` is -1 or equals the version; one request per path."""
    judged = _judge_versioned(tree, requests.select("req_id", "path", "data", "expected_version"), False)
    ok = judged.filter(F.col("reason").isNull()).select("path", F.col("data").alias("_data"), F.lit(True).alias("_hit"))
    joined = tree.select(*TREE_COLUMNS).join(ok, "path", "left")
    hit = F.col("_hit").isNotNull()
    new_tree = joined.select(
        "path",
        F.when(hit, F.col("_data")).otherwise(F.col("data")).alias("data"),
        (F.col("version") + F.when(hit, 1).otherwise(0)).alias("version"),
    )
    rejected = judged.filter(F.col("reason").isNotNull()).select("req_id", "path", "reason")
    return new_tree, rejected


def delete_paths(tree: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete childless paths whose expected version matches; one request per path."""
    reqs = requests.select("req_id", "path", F.lit(None).cast("binary").alias("data"), "expected_version")
    judged = _judge_versioned(tree, reqs, True)
    gone = judged.filter(F.col("reason").isNull()).select("path")
    new_tree = tree.select(*TREE_COLUMNS).join(gone, "path", "left_anti")
    rejected = judged.filter(F.col("reason").isNotNull()).select("req_id", "path", "reason")
    return new_tree, rejected


def delete_subtrees(tree: DataFrame, roots: DataFrame) -> DataFrame:
    """Remove every path equal to a root or below it by whole segments."""
    r = roots.select(F.col("path").alias("anc")).filter(is_valid_path("anc")).distinct()
    covered = tree.select("path", F.explode(self_and_ancestors("path")).alias("anc"))
    doomed = covered.join(r, "anc", "left_semi").select("path").distinct()
    return tree.select(*TREE_COLUMNS).join(doomed, "path", "left_anti")


def diff_data(before: DataFrame, after: DataFrame) -> DataFrame:
    """``path, kind, data``: ``changed`` for new or altered paths (data, then
    version, compared NULL-safely), ``deleted`` for vanished ones."""
    b = before.select("path", F.col("data").alias("b_data"), F.col("version").alias("b_version"), F.lit(True).alias("_b"))
    a = after.select("path", F.col("data").alias("a_data"), F.col("version").alias("a_version"), F.lit(True).alias("_a"))
    j = b.join(a, "path", "full")
    changed = F.col("_a").isNotNull() & (
        F.col("_b").isNull()
        | ~F.col("a_data").eqNullSafe(F.col("b_data"))
        | ~F.col("a_version").eqNullSafe(F.col("b_version"))
    )
    deleted = F.col("_a").isNull()
    return j.filter(changed | deleted).select(
        "path",
        F.when(deleted, "deleted").otherwise("changed").alias("kind"),
        F.when(deleted, F.lit(None).cast("binary")).otherwise(F.col("a_data")).alias("data"),
    )


def differing_subtrees(before: DataFrame, after: DataFrame) -> DataFrame:
    """``path, differing``: the smallest subtrees that hold all differences between two trees.

    A subtree stands alone if no sibling subtree differs; the whole tree (``/``) always does.
    Each differing path counts in the smallest subtree around it that stands alone. Payloads
    are compared by digest, so that they are not shuffled. Paths are counted below all
    their ancestors at once, and only the few subtrees that stand alone are then nested.
    """
    node = F.struct("version", F.sha2("data", 256).alias("digest")).alias("node")
    met = before.select("path", node).unionByName(after.select("path", node)).groupBy("path")
    met = met.agg(F.count(F.lit(1)).alias("sides"), F.min("node").alias("low"), F.max("node").alias("high"))
    changed = met.where((F.col("sides") != 2) | ~F.col("low").eqNullSafe(F.col("high"))).select("path")

    tops = changed.select(F.explode(F.concat(F.array(F.lit(ROOT)), self_and_ancestors("path"))).alias("path"))
    totals = tops.groupBy("path").agg(F.count(F.lit(1)).alias("total")).checkpoint()
    below = totals.where(F.col("path") != ROOT).groupBy(parent_path("path").alias("parent"))
    single = below.agg(F.count(F.lit(1)).alias("subtrees"), F.min("path").alias("path")).where("subtrees = 1").select("path")
    alone = totals.join(single, "path", "left_semi").unionByName(totals.where(F.col("path") == ROOT))

    around = alone.where(F.col("path") != ROOT).select("path", "total", F.explode(proper_ancestors("path", include_root=True)).alias("outer"))
    around = around.join(alone.select(F.col("path").alias("outer")), "outer", "left_semi")
    nearest = around.groupBy("path", "total").agg(F.max_by("outer", F.when(F.col("outer") == ROOT, 0).otherwise(F.length("outer"))).alias("outer"))
    inner = nearest.groupBy(F.col("outer").alias("path")).agg(F.sum("total").alias("inner"))
    own = (F.col("total") - F.coalesce("inner", F.lit(0))).alias("differing")
    return alone.join(inner, "path", "left").select("path", own).where("differing > 0")


def child_names(tree: DataFrame) -> DataFrame:
    """``parent, name``: one row per node, keyed by its parent."""
    return tree.select(parent_path("path").alias("parent"), last_segment("path").alias("name"))


def diff_children(before: DataFrame, after: DataFrame) -> DataFrame:
    """``parent, children``: parents whose set of child names changed, with the
    sorted after-set. Only changed parents gather their children."""
    b = child_names(before).distinct().withColumn("_b", F.lit(True))
    a = child_names(after).distinct().withColumn("_a", F.lit(True))
    changed = (
        b.join(a, ["parent", "name"], "full")
        .filter(F.col("_a").isNull() | F.col("_b").isNull())
        .select("parent")
        .distinct()
    )
    kids = a.join(changed, "parent", "left_semi").groupBy("parent").agg(
        F.sort_array(F.collect_list("name")).alias("children")
    )
    return changed.join(kids, "parent", "left").select(
        "parent", F.coalesce("children", F.array().cast("array<string>")).alias("children")
    )


def subtree_sizes(tree: DataFrame) -> DataFrame:
    """``path, depth, children, descendants`` for every node and the root."""
    paths = tree.select("path").unionByName(tree.sparkSession.range(1).select(F.lit(ROOT).alias("path")))
    kids = tree.groupBy(parent_path("path").alias("path")).agg(F.count(F.lit(1)).alias("children"))
    desc = (
        tree.select(F.explode(proper_ancestors("path", include_root=True)).alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("descendants"))
    )
    return paths.join(kids, "path", "left").join(desc, "path", "left").select(
        "path",
        depth("path").alias("depth"),
        F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
        F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
    )


def replay_changes(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log (``seq, path, op, data, version``) to a tree: per path the
    change with the highest ``seq`` decides; ``delete`` removes the path, any
    other op upserts data and version."""
    last = changes.groupBy("path").agg(
        F.max_by(F.struct("op", "data", "version"), "seq").alias("_c")
    )
    j = start.select(*TREE_COLUMNS).join(last, "path", "full")
    has_change = F.col("_c").isNotNull()
    kept = j.filter(~has_change | (F.col("_c.op") != "delete"))
    return kept.select(
        "path",
        F.when(has_change, F.col("_c.data")).otherwise(F.col("data")).alias("data"),
        F.when(has_change, F.col("_c.version")).otherwise(F.col("version")).alias("version"),
    )
