"""Streams: micro-batches, redelivered rows and restarts give the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyring.operators.stored_tree import StoredTree
from tallyring.operators.tree import replay_changes
from tallyring.operators.words import count_words
from tallyring.streaming.changes import changes_per_path_hourly, data_notifications, maintain_tree, watch_children
from tallyring.streaming.requests import client_activity_periods
from tallyring.streaming.runner import run_append, run_updates, table_stream
from tallyring.streaming.shards import shard_load_stream
from tallyring.streaming.watches import watch_firings
from tallyring.streaming.words import running_word_counts, windowed_word_counts


def _write_parts(table, folder, name, cuts):
    """Write row slices of a pyarrow table as separate Parquet files (one per micro-batch)."""
    os.makedirs(folder, exist_ok=True)
    for i, (a, b) in enumerate(cuts):
        pq.write_table(table.slice(a, b - a), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_word_count_stream_survives_restart(spark, sf0001, scratch_dir):
    table = pq.read_table(os.path.join(sf0001, "text_lines.parquet"))
    n = table.num_rows
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    schema = spark.read.parquet(os.path.join(sf0001, "text_lines.parquet")).schema
    _write_parts(table, src, "lines", [(0, n // 3), (n // 3, n // 2)])
    stream = table_stream(spark, src, "lines-*.parquet", schema=schema, max_files_per_trigger=1)
    run_updates(running_word_counts(stream), ["word"], f"{out}/counts", f"{out}/ckpt")
    # Restart with more files, including a redelivery of rows already counted.
    _write_parts(table, src, "lines-late", [(n // 2, n), (0, n // 4)])
    stream = table_stream(spark, src, "lines-*.parquet", schema=schema, max_files_per_trigger=1)
    counts = run_updates(running_word_counts(stream), ["word"], f"{out}/counts", f"{out}/ckpt")
    got = {tuple(r) for r in counts.collect()}
    lines = spark.read.parquet(os.path.join(sf0001, "text_lines.parquet")).dropDuplicates(["line_id"])
    assert got == {tuple(r) for r in count_words(lines).collect()}


def test_notifications_exactly_once_after_restart(spark, sf0001, scratch_dir):
    table = pq.read_table(os.path.join(sf0001, "znode_changes.parquet"))
    n = table.num_rows
    schema = spark.read.parquet(os.path.join(sf0001, "znode_changes.parquet")).schema
    watches = spark.read.parquet(os.path.join(sf0001, "watches.parquet"))
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    _write_parts(table, src, "log", [(0, n // 2)])
    run_append(data_notifications(table_stream(spark, src, "log*.parquet", schema=schema), watches), f"{out}/events", f"{out}/ckpt")
    _write_parts(table, src, "log-more", [(n // 2, n), (0, n // 2)])
    run_append(data_notifications(table_stream(spark, src, "log*.parquet", schema=schema), watches), f"{out}/events", f"{out}/ckpt")
    events = spark.read.parquet(f"{out}/events")
    batch = data_notifications(spark.read.parquet(os.path.join(sf0001, "znode_changes.parquet")), watches)
    assert sorted(map(repr, events.collect())) == sorted(map(repr, batch.collect()))


def test_stored_tree_ignores_late_lower_seq(spark, sf0001, scratch_dir):
    table = pq.read_table(os.path.join(sf0001, "znode_changes.parquet"))
    n = table.num_rows
    schema = spark.read.parquet(os.path.join(sf0001, "znode_changes.parquet")).schema
    start = spark.read.parquet(os.path.join(sf0001, "znodes.parquet")).filter("snapshot_id = 1").select("path", "data", "version")
    src = os.path.join(scratch_dir, "src")
    tree = StoredTree(spark, os.path.join(scratch_dir, "tree"))
    tree.initialize(start)
    # Later half first, then the earlier half arrives late, then a redelivery.
    _write_parts(table, src, "log", [(n // 2, n), (0, n // 2), (0, n // 3)])
    maintain_tree(table_stream(spark, src, "log*.parquet", schema=schema, max_files_per_trigger=1), tree, os.path.join(scratch_dir, "ckpt"))
    log = spark.read.parquet(os.path.join(sf0001, "znode_changes.parquet")).dropDuplicates(["seq"])
    expected = replay_changes(start, log)
    assert sorted(map(repr, tree.current().collect())) == sorted(map(repr, expected.collect()))


def test_streams_over_empty_sources(spark, sf0001, scratch_dir):
    from tallyring.streaming import changes as change_streams
    from tallyring.streaming import words as word_streams

    folder = os.path.join(scratch_dir, "tables")
    os.makedirs(folder)
    for name in ("text_lines", "znode_changes", "watches", "znodes"):
        t = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        pq.write_table(t.slice(0, 0) if name in ("text_lines", "znode_changes") else t, os.path.join(folder, f"{name}.parquet"))
    assert word_streams.word_count_stream(spark, folder).count() == 0
    assert change_streams.watch_paths(spark, folder).count() == 0
    start = spark.read.parquet(os.path.join(sf0001, "znodes.parquet")).filter("snapshot_id = 1").select("path").distinct()
    assert change_streams.maintain_tree_stream(spark, folder).count() == start.count()


def _arriving(sf, names, folder, steps):
    """Let the last rows of some tables arrive first, then the others with copies; call a step after each."""
    tables = {name: pq.read_table(os.path.join(sf, f"{name}.parquet")) for name in names}
    results = []
    for at, step in enumerate(steps):
        for name, table in tables.items():
            half = table.num_rows // 2
            _write_parts(table, os.path.join(folder, f"{name}.parquet"), f"part-{at}", [(half, table.num_rows)] if at == 0 else [(0, half), (half // 2, half)])
        results.append({tuple(row) for row in step().collect()})
    return results


def test_late_requests_join_periods_after_restart(spark, sf0001, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    run = lambda: client_activity_periods(spark, src, out)
    first, last = _arriving(sf0001, ["znode_requests"], src, [run, run])
    assert first != last == {tuple(row) for row in client_activity_periods(spark, sf0001).collect()}


def test_watches_fire_at_late_changes_after_restart(spark, sf0001, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    run = lambda: watch_firings(spark, src, out)
    first, last = _arriving(sf0001, ["watches", "znode_changes"], src, [run, run])
    assert first != last == {tuple(row) for row in watch_firings(spark, sf0001).collect()}


@pytest.mark.parametrize("job,streamed,fixed,size", [
    (windowed_word_counts, "text_lines", None, "sf0.001"),
    (shard_load_stream, "routing_keys", "ring_nodes", "sf0.001"),
    (watch_children, "znode_changes", "watches", "sf0.1"),
    (changes_per_path_hourly, "znode_changes", None, "sf0.001"),
])
def test_late_and_repeated_rows_after_restart(spark, data_dir, scratch_dir, job, streamed, fixed, size):
    tables = os.path.join(data_dir, size)  # watch_children finds nothing in the smaller ones
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    if fixed:
        pq.write_table(pq.read_table(os.path.join(tables, f"{fixed}.parquet")), os.path.join(src, f"{fixed}.parquet"))
    run = lambda: job(spark, src, out)
    first, last = _arriving(tables, [streamed], src, [run, run])
    assert first != last == {tuple(row) for row in job(spark, tables).collect()}
