"""Watches matched to the change that fires them, while both stream in.

A watch fires once: at the change with the lowest ``seq`` among those it waits for. Watches
and changes may arrive in any order, so every micro-batch looks up its watches among all
changes and its changes among all watches, and the lowest match of a watch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyring.functions.paths import parent_path
from tallyring.session import new_run_dir
from tallyring.sources.stored import read_if_stored
from tallyring.streaming.changes import _LOG, _PARENT
from tallyring.streaming.runner import named_table_stream, run_batches

BLOCK_SECONDS = 3_600
KEY = ["kind", "path"]
WATCH = ["watch_id", "session_id", "path", "kind"]


def watch_events(watches: DataFrame, changes: DataFrame) -> DataFrame:
    """Watches and what they wait for in one table: ``watch_id, session_id, path, kind, at, change``.

    A change concerns the data of its path, and the children of the parent if it creates or deletes.
    """
    change = F.struct("seq", "op", "logged_at")
    concerned = F.array(
        F.struct(F.lit("data").alias("kind"), F.col("path")),
        F.when(F.col("op").isin("create", "delete"), F.struct(F.lit("children").alias("kind"), parent_path("path").alias("path"))),
    )
    nobody = F.lit(None).cast("bigint")
    signals = changes.select(F.explode(F.array_compact(concerned)).alias("on"), F.col("logged_at").alias("at"), change.alias("change"))
    signals = signals.select(nobody.alias("watch_id"), nobody.alias("session_id"), "on.path", "on.kind", "at", "change")
    nothing = F.lit(None).cast("struct<seq:bigint,op:string,logged_at:timestamp>").alias("change")
    return watches.select(*WATCH, F.col("created_at").alias("at"), nothing).union(signals)


def first_changes(watches: DataFrame, signals: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``watch_id, change``: for each watch that fires, the lowest of ``signals`` at or after its moment.

    The watches and changes of a path are cut into blocks of time, each ordered by itself,
    so that a path with many of either spreads over many tasks. What later blocks hold is
    found from one row per path and block.
    """
    watches = watches.join(signals.select(KEY).distinct(), KEY, "left_semi")
    signals = signals.join(watches.select(KEY).distinct(), KEY, "left_semi")
    block = F.floor(F.unix_micros("at") / F.lit(block_seconds * 1_000_000)).alias("block")
    events = watches.select(*KEY, "at", "watch_id", "change").union(signals.select(*KEY, "at", "watch_id", "change")).select("*", block)

    heads = events.groupBy(*KEY, "block").agg(F.min("change").alias("change"))
    afterwards = Window.partitionBy(KEY).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.select(*KEY, "block", F.min("change").over(afterwards).alias("later"))

    onwards = Window.partitionBy(*KEY, "block").orderBy(F.desc("at"), F.col("watch_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("change", F.min("change").over(onwards)).where("watch_id is not null").join(heads, [*KEY, "block"])
    return found.select("watch_id", F.least("change", "later").alias("change")).where("change is not null")


def fire_watches(events: DataFrame, out_dir: str) -> DataFrame:
    """Match a stream of :func:`watch_events` to completion; return every watch with its change, if any.

    Events and matches are appended below ``out_dir``. A micro-batch that comes again after
    a stop adds copies, which alter nothing.
    """
    spark = events.sparkSession

    def match(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out_dir}/events")
        known = spark.read.schema(events.schema).parquet(f"{out_dir}/events")
        is_watch = F.col("watch_id").isNotNull()
        for watches, signals in ((batch, known), (known, batch)):
            fired = first_changes(watches.where(is_watch), signals.where(~is_watch))
            fired.write.mode("append").parquet(f"{out_dir}/fired")

    run_batches(events, match, f"{out_dir}/checkpoint")
    known = read_if_stored(spark, f"{out_dir}/events", events.schema)
    fired = read_if_stored(spark, f"{out_dir}/fired", events.select("watch_id", "change").schema)
    lowest = fired.groupBy("watch_id").agg(F.min("change").alias("change"))
    watches = known.where("watch_id is not null").select(WATCH).distinct()
    return watches.join(lowest, "watch_id", "left").select(*WATCH, "change.seq", "change.op", "change.logged_at")


def watch_firings(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Stream watches and changes to completion; return each watch with the change that fired it.

    Watches that never fired have NULL there. Run again on the same ``out_dir``, it adds what is new.
    """
    watches, changes = (named_table_stream(spark, tables, name) for name in ("watches", "znode_changes"))
    return fire_watches(watch_events(watches, changes), out_dir or new_run_dir(spark, "watch_firings"))


# DuckDB test SQL: every watch joined to all the changes it waits for.
WATCH_FIRINGS_SQL = f"""
WITH changes AS (SELECT *, {_PARENT} AS parent FROM {_LOG}), fired AS (
  SELECT w.watch_id, min(c.seq) AS seq FROM watches w JOIN changes c
  ON c.logged_at >= w.created_at AND CASE w.kind WHEN 'data' THEN c.path = w.path
     WHEN 'children' THEN c.parent = w.path AND c.op IN ('create', 'delete') ELSE false END
  GROUP BY 1
)
SELECT w.watch_id, w.session_id, w.path, w.kind, c.seq, c.op, c.logged_at
FROM watches w LEFT JOIN fired f ON f.watch_id = w.watch_id LEFT JOIN changes c ON c.seq = f.seq
"""
