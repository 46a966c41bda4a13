"""Streaming jobs over the tree's change log (``seq, path, op, data, version, logged_at``).

Redelivered changes (same ``seq``) are dropped by streaming de-duplication whose
state lives in the checkpoint; late changes are never dropped, so that state
has no watermark and grows with the number of distinct changes (use the RocksDB
state store provider at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.functions.paths import last_segment, parent_path
from tallyring.operators.stored_tree import StoredTree
from tallyring.plans.tree import EARLIER, REPLAY_CHANGE_LOG_SQL, snapshot
from tallyring.session import new_run_dir, table
from tallyring.streaming.runner import named_table_stream, read_output, run_append, run_updates


def distinct_changes(log: DataFrame) -> DataFrame:
    """The change stream with redelivered changes (same ``seq``) dropped."""
    return log.dropDuplicates(["seq"])


def watchers_by_path(watches: DataFrame, kind: str) -> DataFrame:
    """``path, watchers``: distinct sessions holding a ``kind`` watch on each path."""
    return (
        watches.filter(F.col("kind") == kind)
        .groupBy("path")
        .agg(F.count_distinct("session_id").alias("watchers"))
    )


def data_notifications(log: DataFrame, watches: DataFrame) -> DataFrame:
    """Streaming ``seq, path, kind, data, watchers`` for changes on data-watched paths."""
    changes = distinct_changes(log.select("seq", "path", "op", "data"))
    hits = changes.join(watchers_by_path(watches, "data"), "path")
    deleted = F.col("op") == "delete"
    return hits.select(
        "seq",
        "path",
        F.when(deleted, "deleted").otherwise("changed").alias("kind"),
        F.when(deleted, F.lit(None).cast("binary")).otherwise(F.col("data")).alias("data"),
        "watchers",
    )


def child_notifications(log: DataFrame, watches: DataFrame) -> DataFrame:
    """Streaming ``seq, parent, child, kind, watchers`` for creates and deletes under
    paths with a children watch."""
    changes = distinct_changes(log.select("seq", "path", "op")).filter(F.col("op").isin("create", "delete"))
    keyed = changes.select(
        "seq", parent_path("path").alias("parent"), last_segment("path").alias("child"), "op"
    )
    watched = watchers_by_path(watches, "children").withColumnRenamed("path", "parent")
    hits = keyed.join(watched, "parent")
    return hits.select(
        "seq",
        "parent",
        "child",
        F.when(F.col("op") == "create", "added").otherwise("removed").alias("kind"),
        "watchers",
    )


def hourly_path_changes(log: DataFrame) -> DataFrame:
    """Streaming ``window_start, path, creates, updates, deletes`` per UTC hour of ``logged_at``."""
    changes = distinct_changes(log.select("seq", "path", "op", "logged_at"))
    counts = changes.groupBy(F.window("logged_at", "1 hour"), "path").agg(
        F.count_if(F.col("op") == "create").alias("creates"),
        F.count_if(F.col("op") == "update").alias("updates"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
    )
    return counts.select(F.col("window.start").alias("window_start"), "path", "creates", "updates", "deletes")


def _notification_run(spark, tables, out_dir, job, build):
    out_dir = out_dir or new_run_dir(spark, job)
    log = named_table_stream(spark, tables, "znode_changes")
    watches = table(spark, tables, "watches").select("session_id", "path", "kind")
    events = build(log, watches)
    run_append(events, f"{out_dir}/events", f"{out_dir}/checkpoint")
    return read_output(spark, f"{out_dir}/events", events.schema)


def watch_paths(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change log to completion; return the data-watch notifications."""
    return _notification_run(spark, tables, out_dir, "watch_paths", data_notifications)


def watch_children(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change log to completion; return the children-watch notifications."""
    return _notification_run(spark, tables, out_dir, "watch_children", child_notifications)


def changes_per_path_hourly(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change log to completion; return hourly per-path change counts."""
    out_dir = out_dir or new_run_dir(spark, "changes_per_path_hourly")
    log = named_table_stream(spark, tables, "znode_changes")
    counts = hourly_path_changes(log)
    return run_updates(counts, ["window_start", "path"], f"{out_dir}/counts", f"{out_dir}/checkpoint")


def maintain_tree(changes: DataFrame, tree: StoredTree, checkpoint: str, available_now: bool = True):
    """Merge a change stream into ``tree`` one micro-batch at a time."""
    log = changes.select("seq", "path", "op", "data", "version")
    writer = (
        log.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: tree.apply(batch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def maintain_tree_stream(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Keep a stored tree (starting as snapshot 1) current from the change stream;
    return the final tree. Run again on the same ``out_dir``, it applies what is new."""
    out_dir = out_dir or new_run_dir(spark, "maintain_tree_stream")
    stored = StoredTree(spark, f"{out_dir}/tree")
    if not stored.started():
        stored.initialize(snapshot(spark, tables, EARLIER))
    maintain_tree(named_table_stream(spark, tables, "znode_changes"), stored, f"{out_dir}/checkpoint")
    return stored.current()


# DuckDB test SQL: the final result of each stream over the whole change log.
_LOG = "(SELECT DISTINCT ON (seq) * FROM znode_changes)"
_PARENT = "(CASE WHEN regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) END)"

WATCH_PATHS_SQL = f"""
SELECT c.seq, c.path, CASE WHEN c.op = 'delete' THEN 'deleted' ELSE 'changed' END AS kind,
       CASE WHEN c.op = 'delete' THEN NULL ELSE c.data END AS data, w.watchers
FROM {_LOG} c
JOIN (SELECT path, count(DISTINCT session_id) AS watchers FROM watches WHERE kind = 'data' GROUP BY 1) w
  ON c.path = w.path
"""

WATCH_CHILDREN_SQL = f"""
SELECT c.seq, c.parent, c.child, CASE WHEN c.op = 'create' THEN 'added' ELSE 'removed' END AS kind, w.watchers
FROM (SELECT seq, op, {_PARENT} AS parent, string_split(path, '/')[-1] AS child FROM {_LOG}
      WHERE op IN ('create', 'delete')) c
JOIN (SELECT path, count(DISTINCT session_id) AS watchers FROM watches WHERE kind = 'children' GROUP BY 1) w
  ON c.parent = w.path
"""

CHANGES_PER_PATH_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS window_start, path,
       count(*) FILTER (WHERE op = 'create') AS creates,
       count(*) FILTER (WHERE op = 'update') AS updates,
       count(*) FILTER (WHERE op = 'delete') AS deletes
FROM {_LOG} GROUP BY 1, 2
"""


MAINTAIN_TREE_STREAM_SQL = REPLAY_CHANGE_LOG_SQL
