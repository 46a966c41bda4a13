"""Jobs that store results: landed files, JSON records, quarantines and new tables."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyring.operators.stored_tree import StoredTree
from tallyring.plans import files, tallies, tree, words
from tallyring.sources.stored import latest_rows, newest_version, write_version


def test_landed_files_are_byte_identical(spark, sf0001, scratch_dir):
    dest = os.path.join(scratch_dir, "landed")
    text = files.run_land_and_read_files(spark, sf0001, dest)
    source = {
        r["path"]: r["content"]
        for r in pq.read_table(os.path.join(sf0001, "file_blobs.parquet")).to_pylist()
        if not re.search(r"(^|/)[_.]", r["path"]) and r["length"] > 0
    }
    landed = {r.path: bytes(r.content) for r in spark.read.parquet(dest).collect()}
    assert landed == source
    assert {r.path: r.text for r in text.collect()} == {p: b.decode("utf-8", errors="replace") for p, b in source.items()}
    cols = spark.read.parquet(dest).columns
    assert cols == ["path", "modification_time", "length", "content"]


def test_malformed_tally_lines_are_set_aside(spark, sf0001, scratch_dir):
    totals, rejected = tallies.merge_counts_with_rejects(spark, sf0001)
    rows = pq.read_table(os.path.join(sf0001, "tally_lines.parquet")).to_pylist()
    bad = {r["line_id"] for r in rows if not re.fullmatch(r"(?s)(.*)\t([0-9]+)", r["value"])}
    assert {r.line_id for r in rejected.collect()} == bad
    stored = tallies.run_merge_counts(spark, sf0001, scratch_dir)
    assert stored.exceptAll(totals).isEmpty() and stored.count() == totals.count()
    assert {r.line_id for r in tallies.set_aside(spark, scratch_dir).collect()} == bad


def test_totals_are_replaced_by_each_run(spark, sf0001, scratch_dir):
    first = tallies.run_word_count_upsert(spark, sf0001, scratch_dir)
    expected = tallies.word_count_upsert(spark, sf0001)
    assert first.exceptAll(expected).isEmpty() and first.count() == expected.count()
    again = {r.word: r.cnt for r in tallies.run_word_count_upsert(spark, sf0001, scratch_dir).collect()}
    new = {r.word: r.cnt for r in words.word_count(spark, sf0001).collect()}
    # A reader that started before the second run still sees the first totals.
    assert again == {r.word: r.cnt + new.get(r.word, 0) for r in first.collect()}


@pytest.mark.parametrize("name", ["insert_paths", "update_paths", "update_if_version", "delete_paths"])
def test_tree_results_are_stored_with_rejects(spark, sf0001, scratch_dir, name):
    new_tree, rejected = getattr(tree, f"{name}_with_rejects")(spark, sf0001)
    tree.write_tree_result(new_tree, rejected, scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/tree").count() == new_tree.count()
    stored = spark.read.parquet(f"{scratch_dir}/rejected")
    assert set(stored.columns) == {"req_id", "path", "reason"} and stored.where("reason is null").isEmpty()
    assert stored.count() == rejected.count() > 0


def test_change_logs_are_upserted_into_the_stored_tree(spark, sf0001, scratch_dir):
    log = spark.read.parquet(f"{sf0001}/znode_changes.parquet")
    for name, part in (("newer", "seq % 3 > 0"), ("late", "seq % 3 = 0")):
        spark.read.parquet(f"{sf0001}/znodes.parquet").write.parquet(f"{scratch_dir}/{name}/znodes.parquet")
        log.where(part).write.parquet(f"{scratch_dir}/{name}/znode_changes.parquet")
        stored = tree.run_replay_change_log(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/tree")
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, tree.replay_change_log(spark, sf0001).collect()))


def test_versions_and_latest_rows(spark, scratch_dir):
    assert newest_version(spark, f"{scratch_dir}/totals") is None
    for at in range(3):
        write_version(spark.range(at), f"{scratch_dir}/totals")
        spark.range(9).write.parquet(f"{scratch_dir}/totals/version=1/_temporary/{at}")  # a write that did not finish
    assert newest_version(spark, f"{scratch_dir}/totals").count() == 2
    rows = spark.createDataFrame([(0, 1, "a"), (0, 3, "b"), (1, 2, None), (0, 3, "b")], "k int, at int, v string")
    assert sorted(map(tuple, latest_rows(rows, ["k"], "at").collect())) == [(0, 3, "b"), (1, 2, None)]


def test_a_batch_after_an_update_by_hand_is_not_skipped(spark, scratch_dir):
    nodes = spark.createDataFrame([("/a", b"x", 0)], "path string, data binary, version long")
    tree = StoredTree(spark, f"{scratch_dir}/tree")
    tree.initialize(nodes)
    for seq, path in enumerate(["/b", "/c", "/c"]):
        tree.apply(nodes.select(F.lit(seq).cast("long").alias("seq"), F.lit(path).alias("path"), F.lit("create").alias("op"), "data", "version"))
    assert sorted(row["path"] for row in tree.current().collect()) == ["/a", "/b", "/c"]
