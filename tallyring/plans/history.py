"""Jobs that read the tree's past from a snapshot and the change log: every state that a
path has had, and an audit of the log against the later snapshot.

Rows of the log that share ``seq`` are copies of one change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyring.operators import tree as T
from tallyring.operators.stored_tree import BEFORE_LOG
from tallyring.plans.tree import CURRENT, EARLIER, snapshot, tree_requests
from tallyring.session import table

SEQ_BLOCK = 1_000_000
BLOCK_SECONDS = 3_600


def states(start: DataFrame, log: DataFrame, block_size: int = SEQ_BLOCK) -> DataFrame:
    """``path, data, version, from_seq, from_at, to_seq, to_at``: each state that a path has had.

    A path's changes are cut into blocks of ``block_size`` sequence numbers, each ordered by
    itself, so that a path with much of the log spreads over many tasks. The last change of a
    block is ended by the first one of the path's next block, found from one row per block.
    """
    block = F.expr(f"seq div {block_size}").alias("block")
    opened = start.select("path", F.lit(BEFORE_LOG).alias("seq"), F.lit(None).cast("timestamp").alias("logged_at"))
    times = opened.unionByName(log.select("path", "seq", "logged_at"))
    event = F.struct("seq", "logged_at")
    heads = times.groupBy("path", block).agg(F.min(event).alias("head"))
    following = F.lead("head").over(Window.partitionBy("path").orderBy("block")).alias("following")
    heads = heads.select("path", "block", following)

    first = start.select("path", "data", "version", F.lit(BEFORE_LOG).alias("seq"), F.lit(None).cast("timestamp").alias("logged_at"), F.lit("start").alias("op"))
    rows = first.unionByName(log.select("path", "data", "version", "seq", "logged_at", "op")).select("*", block)
    order = Window.partitionBy("path", "block").orderBy("seq")
    rows = rows.withColumn("copy", F.lag("seq").over(order).eqNullSafe(F.col("seq"))).where("not copy")
    ended = rows.withColumn("ended", F.lead(event).over(order)).join(heads, ["path", "block"])
    end, logged = F.coalesce("ended", "following"), F.col("op") != "start"
    return ended.where("op != 'delete'").select(
        "path", "data", "version", F.when(logged, F.col("seq")).alias("from_seq"), F.col("logged_at").alias("from_at"),
        end["seq"].alias("to_seq"), end["logged_at"].alias("to_at"),
    )


def path_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every state of every path since snapshot 1, with the changes that opened and ended it.

    The tree as of a moment is the rows with ``from_at`` at or before it (or NULL) and
    ``to_at`` after it (or NULL).
    """
    return states(snapshot(spark, tables, EARLIER), table(spark, tables, "znode_changes"))


def read_as_of(start: DataFrame, log: DataFrame, reads: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``req_id, path, issued_at, data, version, seq``: what each read found at its moment.

    Of a path's changes logged by then, the one with the highest ``seq`` decides; without
    one, ``start`` does. Changes and reads of a path are cut into blocks of time, each
    ordered by itself, so that a path with many of either spreads over many tasks. What
    earlier blocks lead to is found from one row per path and block.
    """
    def event(time: str, state: Column, **kept: str) -> list[Column]:
        block = F.expr(f"unix_seconds({time}) div {block_seconds}").alias("block")
        return [F.col("path"), block, F.col(time).alias("at"), state.alias("state"), *(F.expr(f"{value} AS {name}") for name, value in kept.items())]

    present = F.col("op") != "delete"
    change = F.struct("seq", F.when(present, F.col("version")).alias("version"), F.when(present, F.col("data")).alias("data"))
    opened = F.struct(F.lit(BEFORE_LOG).alias("seq"), "version", "data")
    nothing = F.lit(None).cast("struct<seq:bigint,version:bigint,data:binary>")
    asked = reads.select(*event("issued_at", nothing, req_id="req_id", is_read="true"))
    events = log.select(*event("logged_at", change, req_id="cast(null AS bigint)", is_read="false")).unionByName(asked)

    first = start.select("path", F.lit(-(2**62)).alias("block"), opened.alias("state"))
    ends = events.select("path", "block", "state").unionByName(first).groupBy("path", "block").agg(F.max("state").alias("state"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("path", "block", F.max("state").over(earlier).alias("before"))

    so_far = Window.partitionBy("path", "block").orderBy("at", "is_read").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("state", F.max("state").over(so_far)).where("is_read").join(ends, ["path", "block"], "left")
    state = F.greatest("state", "before")
    return found.withColumn("state", state).select(
        "req_id", "path", F.col("at").alias("issued_at"), "state.data", "state.version",
        F.nullif("state.seq", F.lit(BEFORE_LOG)).alias("seq"),
    )


def read_tree_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """What each ``get`` request found in the tree when it was issued, from snapshot 1 and the log."""
    reads = tree_requests(spark, tables, "get", ["req_id", "path", "issued_at"])
    return read_as_of(snapshot(spark, tables, EARLIER), table(spark, tables, "znode_changes"), reads)


def differing_subtrees(spark: SparkSession, tables: str) -> DataFrame:
    """The smallest subtrees in which the two snapshots differ, with the number of differing paths."""
    return T.differing_subtrees(snapshot(spark, tables, EARLIER), snapshot(spark, tables, CURRENT))


def differences(start: DataFrame, log: DataFrame, actual: DataFrame) -> DataFrame:
    """``path, problem, expected_version, actual_version, last_seq`` for each path where
    ``start`` and the change log do not lead to ``actual``.

    Payloads are compared by their SHA-256, so that they are not shuffled. All three tables
    meet in one aggregation by path.
    """
    node = F.struct(F.col("version"), F.sha2("data", 256).alias("digest"))
    gone = F.when(F.col("op") != "delete", node)
    sides = (
        start.select("path", F.lit(BEFORE_LOG).alias("seq"), F.struct(node.alias("node")).alias("expected"), F.lit(None).cast("struct<version:bigint,digest:string>").alias("actual"))
        .union(log.select("path", "seq", F.struct(gone.alias("node")), F.lit(None)))
        .union(actual.select("path", F.lit(None), F.lit(None), node))
    )
    met = sides.groupBy("path").agg(
        F.max_by("expected", "seq")["node"].alias("expected"), F.max("actual").alias("actual"),
        F.nullif(F.max("seq"), F.lit(BEFORE_LOG)).alias("last_seq"),
    )
    problem = (
        F.when(F.col("actual").isNull() & F.col("expected").isNotNull(), "missing")
        .when(F.col("expected").isNull() & F.col("actual").isNotNull(), "unexpected")
        .when(F.col("expected.version") != F.col("actual.version"), "version")
        .when(~F.col("expected.digest").eqNullSafe(F.col("actual.digest")), "data")
    )
    return met.select(
        "path", problem.alias("problem"), F.col("expected.version").alias("expected_version"),
        F.col("actual.version").alias("actual_version"), "last_seq",
    ).where("problem is not null")


def reconcile_tree(spark: SparkSession, tables: str) -> DataFrame:
    """The paths where snapshot 1 and the change log do not lead to snapshot 2, and how they differ."""
    log = table(spark, tables, "znode_changes")
    return differences(snapshot(spark, tables, EARLIER), log, snapshot(spark, tables, CURRENT))


# DuckDB test SQL, stated over the raw tables.
PATH_HISTORY_SQL = """
WITH events AS (
  SELECT path, data, version, NULL AS seq, NULL AS logged_at, 'start' AS op FROM znodes WHERE snapshot_id = 1
  UNION ALL
  SELECT path, data, version, seq, logged_at, op FROM (SELECT DISTINCT ON (seq) * FROM znode_changes)
), ended AS (
  SELECT *, lead(seq) OVER w AS to_seq, lead(logged_at) OVER w AS to_at
  FROM events WINDOW w AS (PARTITION BY path ORDER BY seq NULLS FIRST)
)
SELECT path, data, version, seq AS from_seq, logged_at AS from_at, to_seq, to_at FROM ended WHERE op <> 'delete'
"""

RECONCILE_TREE_SQL = """
WITH last AS (
  SELECT DISTINCT ON (path) * FROM znode_changes ORDER BY path, seq DESC
), expected AS (
  SELECT path, data, version FROM znodes WHERE snapshot_id = 1 AND path NOT IN (SELECT path FROM last)
  UNION ALL SELECT path, data, version FROM last WHERE op <> 'delete'
), actual AS (SELECT path, data, version FROM znodes WHERE snapshot_id = 2)
SELECT coalesce(e.path, a.path) AS path,
       CASE WHEN a.path IS NULL THEN 'missing' WHEN e.path IS NULL THEN 'unexpected'
            WHEN e.version <> a.version THEN 'version' ELSE 'data' END AS problem,
       e.version AS expected_version, a.version AS actual_version, l.seq AS last_seq
FROM expected e FULL JOIN actual a ON e.path = a.path LEFT JOIN last l ON l.path = coalesce(e.path, a.path)
WHERE a.path IS NULL OR e.path IS NULL OR e.version <> a.version OR e.data IS DISTINCT FROM a.data
"""

READ_TREE_AS_OF_SQL = """
WITH reads AS (SELECT DISTINCT req_id, path, issued_at FROM znode_requests WHERE op = 'get'),
log AS (SELECT DISTINCT ON (seq) * FROM znode_changes),
deciding AS (
  SELECT r.req_id, max(c.seq) AS seq
  FROM reads r JOIN log c ON c.path = r.path AND c.logged_at <= r.issued_at GROUP BY r.req_id
)
SELECT r.req_id, r.path, r.issued_at,
       CASE WHEN d.seq IS NULL THEN z.data WHEN c.op <> 'delete' THEN c.data END AS data,
       CASE WHEN d.seq IS NULL THEN z.version WHEN c.op <> 'delete' THEN c.version END AS version, d.seq
FROM reads r LEFT JOIN deciding d ON d.req_id = r.req_id LEFT JOIN log c ON c.seq = d.seq
LEFT JOIN znodes z ON z.snapshot_id = 1 AND z.path = r.path
"""

DIFFERING_SUBTREES_SQL = """
WITH a AS (SELECT path, data, version FROM znodes WHERE snapshot_id = 1),
b AS (SELECT path, data, version FROM znodes WHERE snapshot_id = 2),
changed AS (
  SELECT coalesce(a.path, b.path) AS path, string_split(coalesce(a.path, b.path), '/') AS parts
  FROM a FULL JOIN b ON a.path = b.path
  WHERE a.path IS NULL OR b.path IS NULL OR a.version <> b.version OR a.data IS DISTINCT FROM b.data
), around AS (
  SELECT path, i AS depth, array_to_string(parts[1:i], '/') AS top, array_to_string(parts[1:i - 1], '/') AS parent
  FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM changed)
), alone AS (
  SELECT min(top) AS top FROM (SELECT DISTINCT depth, top, parent FROM around WHERE depth > 1) GROUP BY parent HAVING count(*) = 1
  UNION ALL SELECT ''
), owned AS (SELECT path, arg_max(top, depth) AS top FROM around JOIN alone USING (top) GROUP BY path)
SELECT CASE WHEN top = '' THEN '/' ELSE top END AS path, count(*) AS differing FROM owned GROUP BY top
"""
