"""Batch tree operations on a small hand-built tree, step by step."""

from __future__ import annotations

from tallyring.functions.paths import parent_path, path_problem, proper_ancestors
from tallyring.operators import tree as T

TREE = "path string, data binary, version long"
REQ = "req_id long, path string, data binary, expected_version long"


def tree_of(spark, rows):
    return spark.createDataFrame([(p, d.encode() if d is not None else None, v) for p, d, v in rows], TREE)


def reqs(spark, rows):
    return spark.createDataFrame(
        [(i, p, d.encode() if d is not None else None, e) for i, p, d, e in rows], REQ
    )


def as_dict(df):
    return {r.path: (bytes(r.data).decode() if r.data is not None else None, r.version) for r in df.collect()}


def rejected(df):
    return {(r.req_id, r.reason) for r in df.collect()}


def test_session_of_batches(spark):
    # Paths and payloads are made up for the test.
    empty = tree_of(spark, [])
    t, rej = T.insert_paths(empty, reqs(spark, [
        (1, "/fleet", "depot A", None),
        (2, "/fleet/boats", "afloat", None),
        (3, "/fleet/trucks", "six wheels", None),
    ]))
    assert rej.count() == 0 and as_dict(t) == {
        "/fleet": ("depot A", 0), "/fleet/boats": ("afloat", 0), "/fleet/trucks": ("six wheels", 0)}

    t2, rej = T.insert_paths(t, reqs(spark, [(4, "/fleet", "x", None), (5, "/x/y", "y", None)]))
    assert rejected(rej) == {(4, "exists"), (5, "no_parent")}

    t3, rej = T.update_paths(t, reqs(spark, [(6, "/fleet", "depot B", None)]))
    assert as_dict(t3)["/fleet"] == ("depot B", 1) and rej.count() == 0

    t4, rej = T.update_if_version(t3, reqs(spark, [(7, "/fleet", "z", 0)]))
    assert rejected(rej) == {(7, "bad_version")}

    t5, rej = T.update_if_version(t3, reqs(spark, [(8, "/fleet/boats", "in dock", 0)]))
    assert as_dict(t5)["/fleet/boats"] == ("in dock", 1)
    changed = {r.path: r.kind for r in T.diff_data(t3, t5).collect()}
    assert changed == {"/fleet/boats": "changed"}
    assert T.diff_children(t3, t5).count() == 0

    t6, rej = T.delete_paths(t5, reqs(spark, [(9, "/fleet", None, -1)]))
    assert rejected(rej) == {(9, "not_empty")}

    t7 = T.delete_subtrees(t5, reqs(spark, [(10, "/fleet/boats", None, None)]))
    assert set(as_dict(t7)) == {"/fleet", "/fleet/trucks"}
    kids = {r.parent: list(r.children) for r in T.diff_children(t5, t7).collect()}
    assert kids == {"/fleet": ["trucks"]}

    t8 = T.delete_subtrees(t7, reqs(spark, [(11, "/fleet", None, None)]))
    assert t8.count() == 0
    assert {r.kind for r in T.diff_data(t7, t8).collect()} == {"deleted"}


def test_insert_accepts_chains_within_a_batch(spark):
    t = tree_of(spark, [("/a", "", 0)])
    new, rej = T.insert_paths(t, reqs(spark, [
        (1, "/a/b/c", "c", None), (2, "/a/b", "b", None), (3, "/a/b", "dup", None),
        (4, "/z/q", "q", None), (5, "/a/", "", None), (6, None, "", None), (7, "a", "", None),
    ]))
    assert as_dict(new) == {"/a": ("", 0), "/a/b": ("b", 0), "/a/b/c": ("c", 0)}
    assert rejected(rej) == {(3, "duplicate"), (4, "no_parent"), (5, "bad_path"), (6, "bad_path"), (7, "bad_path")}


def test_update_last_write_wins_and_counts_versions(spark):
    t = tree_of(spark, [("/a", "x", 3)])
    new, rej = T.update_paths(t, reqs(spark, [(5, "/a", None, None), (2, "/a", "y", None), (9, "/nope", "n", None)]))
    assert as_dict(new) == {"/a": (None, 5)}
    assert rejected(rej) == {(9, "missing")}


def test_versioned_rules(spark):
    t = tree_of(spark, [("/a", "x", 3), ("/b", "y", 1), ("/b/c", "z", 0)])
    new, rej = T.update_if_version(t, reqs(spark, [
        (1, "/a", "n", -1), (2, "/b", "n", 1), (3, "/b", "m", 1), (4, "/q", "n", -1), (5, "/b/c", "n", None)]))
    assert as_dict(new)["/a"] == ("n", 4) and as_dict(new)["/b"] == ("y", 1)
    assert rejected(rej) == {(2, "duplicate"), (3, "duplicate"), (4, "missing"), (5, "bad_version")}
    gone, rej = T.delete_paths(t, reqs(spark, [(6, "/b", None, -1), (7, "/b/c", None, 0), (8, "/a", None, 2)]))
    assert set(as_dict(gone)) == {"/a", "/b"}
    assert rejected(rej) == {(6, "not_empty"), (8, "bad_version")}


def test_subtree_delete_matches_whole_segments(spark):
    t = tree_of(spark, [("/r1", "", 0), ("/r1/n1", "", 0), ("/r1/n1/c", "", 0), ("/r1/n11", "", 0)])
    left = T.delete_subtrees(t, reqs(spark, [(1, "/r1/n1", None, None), (2, "/missing", None, None)]))
    assert set(as_dict(left)) == {"/r1", "/r1/n11"}


def test_lookups_and_children(spark):
    t = tree_of(spark, [("/a", "x", 1), ("/a/b", None, 2), ("/a/b/c", "deep", 0)])
    r = reqs(spark, [(1, "/a", None, None), (2, "/a/b", None, None), (3, "/q", None, None), (4, None, None, None), (5, "/", None, None)])
    looked = {x.req_id: (x.data, x.version) for x in T.lookup_paths(t, r).collect()}
    assert looked[1] == (b"x", 1) and looked[2] == (None, 2) and looked[3] == (None, None) and looked[4] == (None, None)
    found = {x.req_id: x.found for x in T.paths_exist(t, r).collect()}
    assert found == {1: True, 2: True, 3: False, 4: False, 5: True}
    kids = {(x.req_id, x.path) for x in T.list_children(t, r).collect()}
    assert kids == {(1, "/a/b"), (2, "/a/b/c"), (5, "/a")}


def test_subtree_sizes(spark):
    t = tree_of(spark, [("/a", "", 0), ("/a/b", "", 0), ("/a/b/c", "", 0), ("/d", "", 0)])
    got = {r.path: (r.depth, r.children, r.descendants) for r in T.subtree_sizes(t).collect()}
    assert got == {"/": (0, 2, 4), "/a": (1, 1, 2), "/a/b": (2, 1, 1), "/a/b/c": (3, 0, 0), "/d": (1, 0, 0)}


def test_replay_highest_seq_wins(spark):
    start = tree_of(spark, [("/a", "x", 1), ("/b", "y", 1)])
    changes = spark.createDataFrame([
        (3, "/a", "update", b"new", 2), (2, "/a", "delete", None, 0), (5, "/b", "delete", None, 0),
        (4, "/c", "create", b"c", 0)], "seq long, path string, op string, data binary, version long")
    assert as_dict(T.replay_changes(start, changes)) == {"/a": ("new", 2), "/c": ("c", 0)}


def test_path_helpers(spark):
    df = spark.createDataFrame([(p,) for p in ["/a", "/a/b/c", "/", "", "a/b", "/a/", "//a", "/a//b", None]], "p string")
    rows = df.select("p", parent_path("p").alias("parent"), path_problem("p").alias("problem"), proper_ancestors("p").alias("anc")).collect()
    got = {r.p: (r.parent, r.problem, r.anc) for r in rows}
    assert got["/a"] == ("/", None, [])
    assert got["/a/b/c"] == ("/a/b", None, ["/a", "/a/b"])
    assert got["/"][1] == "root" and got[""][1] == "empty" and got["a/b"][1] == "relative"
    assert got["/a/"][1] == "trailing_slash" and got["//a"][1] == "empty_segment" and got["/a//b"][1] == "empty_segment"
    assert got[None][1] == "null"
