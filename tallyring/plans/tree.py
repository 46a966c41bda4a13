"""Path-tree jobs over ``znodes`` (two snapshots), ``znode_requests``, ``znode_changes``
and ``watches``.

The current tree is snapshot 2 of ``znodes``. Request and change rows that share
``req_id`` or ``seq`` are redelivered copies and count once. Jobs that mutate the
tree return the new tree; their ``*_with_rejects`` forms also return the rejected
requests, and :func:`write_tree_result` stores both (the rejected rows as a
quarantine table next to the tree).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.functions.codecs import decode_utf8, is_valid_utf8
from tallyring.functions.paths import ROOT, depth, parent_path, path_problem
from tallyring.functions.timefn import utc_date
from tallyring.operators import tree as T
from tallyring.operators.counts import top_k
from tallyring.operators.stored_tree import StoredTree
from tallyring.session import table

CURRENT = 2
EARLIER = 1


def snapshot(spark: SparkSession, tables: str, snapshot_id: int = CURRENT, columns: list[str] | None = None) -> DataFrame:
    """One snapshot of the tree with ``columns`` (default ``path, data, version``).

    A snapshot holds each path once, so no copies need to be dropped.
    """
    nodes = table(spark, tables, "znodes").filter(F.col("snapshot_id") == snapshot_id)
    return nodes.select(*(columns or T.TREE_COLUMNS))


def tree_requests(spark: SparkSession, tables: str, op: str, columns: list[str] | None = None) -> DataFrame:
    """The distinct requests of one operation, with ``columns`` (default: all but the op and time)."""
    reqs = table(spark, tables, "znode_requests").filter(F.col("op") == op)
    return reqs.select(*(columns or ["req_id", "session_id", "path", "data", "expected_version"])).distinct()


def tree_requests_of_all_kinds(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct requests, with their operation and time."""
    reqs = table(spark, tables, "znode_requests")
    return reqs.select("req_id", "path", "op", "data", "expected_version", "issued_at").distinct()


CHANGE_COLUMNS = ["seq", "path", "op", "data", "version", "logged_at"]


def changes(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    """The change log, one row per ``seq`` (redelivered copies dropped)."""
    log = table(spark, tables, "znode_changes")
    return log.select(*(columns or CHANGE_COLUMNS)).distinct()


def write_tree_result(tree: DataFrame, rejected: DataFrame | None, out_dir: str) -> None:
    """Store a new tree at ``out_dir/tree`` and its rejected requests at ``out_dir/rejected``."""
    tree.write.mode("errorifexists").parquet(f"{out_dir}/tree")
    if rejected is not None:
        rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")


def lookup_paths(spark: SparkSession, tables: str) -> DataFrame:
    """``req_id, path, data, version`` for every ``get`` request."""
    return T.lookup_paths(snapshot(spark, tables), tree_requests(spark, tables, "get", ["req_id", "path"]))


def paths_exist(spark: SparkSession, tables: str) -> DataFrame:
    """``req_id, path, found`` for every ``exists`` request."""
    return T.paths_exist(snapshot(spark, tables, columns=["path"]), tree_requests(spark, tables, "exists", ["req_id", "path"]))


def list_children(spark: SparkSession, tables: str) -> DataFrame:
    """``req_id, parent, path, data`` for every ``children`` request."""
    return T.list_children(snapshot(spark, tables), tree_requests(spark, tables, "children", ["req_id", "path"]))


def insert_paths_with_rejects(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(tree, rejected)`` after the batch of ``create`` requests."""
    return T.insert_paths(snapshot(spark, tables), tree_requests(spark, tables, "create"))


def insert_paths(spark: SparkSession, tables: str) -> DataFrame:
    """The tree after the batch of ``create`` requests."""
    return insert_paths_with_rejects(spark, tables)[0]


def update_paths_with_rejects(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(tree, rejected)`` after the batch of ``set`` requests."""
    return T.update_paths(snapshot(spark, tables), tree_requests(spark, tables, "set"))


def update_paths(spark: SparkSession, tables: str) -> DataFrame:
    """The tree after the batch of ``set`` requests."""
    return update_paths_with_rejects(spark, tables)[0]


def update_if_version_with_rejects(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(tree, rejected)`` after the batch of ``set_versioned`` requests."""
    return T.update_if_version(snapshot(spark, tables), tree_requests(spark, tables, "set_versioned"))


def update_if_version(spark: SparkSession, tables: str) -> DataFrame:
    """The tree after the batch of ``set_versioned`` requests."""
    return update_if_version_with_rejects(spark, tables)[0]


def delete_paths_with_rejects(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(tree, rejected)`` after the batch of ``delete`` requests."""
    return T.delete_paths(snapshot(spark, tables), tree_requests(spark, tables, "delete"))


def delete_paths(spark: SparkSession, tables: str) -> DataFrame:
    """The tree after the batch of ``delete`` requests."""
    return delete_paths_with_rejects(spark, tables)[0]


def delete_subtrees(spark: SparkSession, tables: str) -> DataFrame:
    """The tree after removing the subtrees named by ``delete_all`` requests."""
    return T.delete_subtrees(snapshot(spark, tables), tree_requests(spark, tables, "delete_all"))


def diff_data(spark: SparkSession, tables: str) -> DataFrame:
    """``path, kind, data`` between snapshot 1 and snapshot 2."""
    return T.diff_data(snapshot(spark, tables, EARLIER), snapshot(spark, tables, CURRENT))


def diff_children(spark: SparkSession, tables: str) -> DataFrame:
    """``parent, children`` for parents whose child set changed between the snapshots."""
    return T.diff_children(snapshot(spark, tables, EARLIER, ["path"]), snapshot(spark, tables, CURRENT, ["path"]))


def subtree_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """``path, depth, children, descendants`` for every current node and the root."""
    return T.subtree_sizes(snapshot(spark, tables, CURRENT, ["path"]))


def tree_depth_profile(spark: SparkSession, tables: str) -> DataFrame:
    """``snapshot_id, depth, nodes, leaves`` for both snapshots."""
    nodes = table(spark, tables, "znodes").select("snapshot_id", "path")
    parents = nodes.select("snapshot_id", parent_path("path").alias("path")).distinct().withColumn(
        "_parent", F.lit(True)
    )
    marked = nodes.join(parents, ["snapshot_id", "path"], "left")
    return marked.groupBy("snapshot_id", depth("path").alias("depth")).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("_parent").isNull()).alias("leaves"),
    )


def decode_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """``path, text, valid``: each current payload as UTF-8 text, with a validity flag."""
    tree = snapshot(spark, tables)
    return tree.select("path", decode_utf8("data").alias("text"), is_valid_utf8("data").alias("valid"))


def stale_watches(spark: SparkSession, tables: str) -> DataFrame:
    """``watch_id, session_id, path, kind`` for watches on paths missing from the current tree."""
    watches = table(spark, tables, "watches").select("watch_id", "session_id", "path", "kind")
    live = snapshot(spark, tables, CURRENT, ["path"])
    stale = watches.join(live, "path", "left_anti")
    return stale.filter(F.col("path") != ROOT).select("watch_id", "session_id", "path", "kind")


def ephemeral_by_session(spark: SparkSession, tables: str) -> DataFrame:
    """``session_id, nodes, watches`` for every session owning an ephemeral node."""
    owned = (
        snapshot(spark, tables, CURRENT, ["path", "ephemeral_owner"])
        .filter(F.col("ephemeral_owner") != 0)
        .groupBy(F.col("ephemeral_owner").alias("session_id"))
        .agg(F.count(F.lit(1)).alias("nodes"))
    )
    watches = table(spark, tables, "watches").groupBy("session_id").agg(F.count(F.lit(1)).alias("watches"))
    return owned.join(watches, "session_id", "left").select(
        "session_id", "nodes", F.coalesce("watches", F.lit(0)).cast("bigint").alias("watches")
    )


def request_summary(spark: SparkSession, tables: str) -> DataFrame:
    """``session_id, op, requests, first_at, last_at`` per session and operation."""
    reqs = table(spark, tables, "znode_requests").select("req_id", "session_id", "op", "issued_at")
    return reqs.distinct().groupBy("session_id", "op").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("issued_at").alias("first_at"),
        F.max("issued_at").alias("last_at"),
    )


def request_path_check(spark: SparkSession, tables: str) -> DataFrame:
    """``req_id, path, problem`` for every request whose path is invalid."""
    reqs = table(spark, tables, "znode_requests").select("req_id", "path").distinct()
    return reqs.select("req_id", "path", path_problem("path").alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def replay_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """The tree after merging the change log into snapshot 1 (highest ``seq`` wins,
    so that copies of a change need not be dropped)."""
    return T.replay_changes(snapshot(spark, tables, EARLIER), table(spark, tables, "znode_changes"))


def run_replay_change_log(spark: SparkSession, tables: str, out_dir: str) -> DataFrame:
    """Upsert the change log into the tree stored at ``out_dir`` and return
    the tree. The first run stores snapshot 1 before; later runs may bring newer logs."""
    stored = StoredTree(spark, out_dir)
    if not stored.started():
        stored.initialize(snapshot(spark, tables, EARLIER))
    stored.apply(table(spark, tables, "znode_changes"))
    return stored.current()


def hot_paths(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """``rank, path, changes, last_at``: the ``k`` most often changed paths."""
    per_path = changes(spark, tables, ["seq", "path", "logged_at"]).groupBy("path").agg(
        F.count(F.lit(1)).alias("changes"), F.max("logged_at").alias("last_at")
    )
    ranked = top_k(per_path, [F.col("changes").desc(), F.col("path").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "path", "changes", "last_at")


def approx_changed_paths_daily(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """``day, paths``: HyperLogLog++ estimate of distinct changed paths per UTC day."""
    log = table(spark, tables, "znode_changes").select("path", "logged_at")
    return log.groupBy(utc_date("logged_at").alias("day")).agg(
        F.approx_count_distinct("path", rsd).cast("double").alias("paths")
    )


def session_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """``session_id, notifications``: distinct changes on paths each session watches for data.

    Changes are counted per path first and then joined to the distinct
    (session, path) data watches, so a hot path watched by many sessions costs
    one row per watcher rather than one per (change, watcher) pair.
    """
    per_path = changes(spark, tables, ["seq", "path"]).groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    watches = (
        table(spark, tables, "watches")
        .filter(F.col("kind") == "data")
        .select("session_id", "path")
        .distinct()
    )
    return (
        watches.join(per_path, "path", "left")
        .groupBy("session_id")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("notifications"))
    )



def changes_per_session(spark: SparkSession, tables: str) -> DataFrame:
    """``session_id, changes, creates, updates, deletes, paths, first_at, last_at``:
    which sessions write to the tree, how, over how many distinct paths and when."""
    log = changes(spark, tables, ["seq", "session_id", "path", "op", "logged_at"])
    per_path = log.groupBy("session_id", "path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("op") == "create").alias("c"),
        F.count_if(F.col("op") == "update").alias("u"),
        F.count_if(F.col("op") == "delete").alias("d"),
        F.min("logged_at").alias("lo"),
        F.max("logged_at").alias("hi"),
    )
    return per_path.groupBy("session_id").agg(
        F.sum("n").cast("bigint").alias("changes"),
        F.sum("c").cast("bigint").alias("creates"),
        F.sum("u").cast("bigint").alias("updates"),
        F.sum("d").cast("bigint").alias("deletes"),
        F.count(F.lit(1)).alias("paths"),
        F.min("lo").alias("first_at"),
        F.max("hi").alias("last_at"),
    )

# DuckDB test SQL for the tree jobs, stated over the raw tables.

_TREE = "(SELECT DISTINCT ON (path) path, data, version FROM znodes WHERE snapshot_id = {s})"
_CUR = _TREE.format(s=CURRENT)
_OLD = _TREE.format(s=EARLIER)
_REQS = "(SELECT DISTINCT ON (req_id) * FROM znode_requests WHERE op = '{op}')"
_CHANGES = "(SELECT DISTINCT ON (seq) * FROM znode_changes)"


def _duck_parent(p: str) -> str:
    head = f"regexp_extract({p}, '(?s)^(.*)/[^/]*$', 1)"
    return f"(CASE WHEN {head} = '' THEN '/' ELSE {head} END)"


def _duck_valid(p: str) -> str:
    return f"coalesce(regexp_full_match({p}, '(/[^/]+)+'), false)"


def _duck_ancestors(p: str) -> str:
    return f"[array_to_string(string_split({p}, '/')[1:i], '/') FOR i IN range(2, len(string_split({p}, '/')))]"


LOOKUP_PATHS_SQL = f"""
SELECT r.req_id, r.path, t.data, t.version FROM {_REQS.format(op='get')} r LEFT JOIN {_CUR} t ON r.path = t.path
"""

PATHS_EXIST_SQL = f"""
SELECT r.req_id, r.path, (t.path IS NOT NULL OR coalesce(r.path = '/', false)) AS found
FROM {_REQS.format(op='exists')} r LEFT JOIN {_CUR} t ON r.path = t.path
"""

LIST_CHILDREN_SQL = f"""
SELECT r.req_id, r.path AS parent, t.path, t.data
FROM {_REQS.format(op='children')} r JOIN {_CUR} t ON {_duck_parent('t.path')} = r.path
"""

INSERT_PATHS_SQL = f"""
WITH t AS {_CUR},
     used AS (SELECT DISTINCT ON (path) * FROM {_REQS.format(op='create')}
              WHERE {_duck_valid('path')} AND path NOT IN (SELECT path FROM t) ORDER BY path, req_id),
     known AS (SELECT path FROM t UNION SELECT path FROM used),
     anc AS (SELECT req_id, unnest({_duck_ancestors('path')}) AS a FROM used),
     orphans AS (SELECT DISTINCT req_id FROM anc WHERE a NOT IN (SELECT path FROM known))
SELECT path, data, version FROM t
UNION ALL
SELECT path, data, CAST(0 AS BIGINT) FROM used WHERE req_id NOT IN (SELECT req_id FROM orphans)
"""

UPDATE_PATHS_SQL = f"""
WITH t AS {_CUR},
     w AS (SELECT path, arg_max_null(data, req_id) AS d, count(*) AS n FROM {_REQS.format(op='set')} GROUP BY 1)
SELECT t.path, CASE WHEN w.n IS NULL THEN t.data ELSE w.d END AS data, t.version + coalesce(w.n, 0) AS version
FROM t LEFT JOIN w ON t.path = w.path
"""

_VERSIONED_OK = """
  SELECT r.path, r.data FROM {reqs} r JOIN t ON r.path = t.path
  WHERE (SELECT count(*) FROM {reqs} x WHERE x.path = r.path) = 1
    AND r.expected_version IS NOT NULL AND (r.expected_version = -1 OR r.expected_version = t.version)
"""

UPDATE_IF_VERSION_SQL = f"""
WITH t AS {_CUR}, ok AS ({_VERSIONED_OK.format(reqs=_REQS.format(op='set_versioned'))})
SELECT t.path, CASE WHEN ok.path IS NULL THEN t.data ELSE ok.data END AS data,
       t.version + CASE WHEN ok.path IS NULL THEN 0 ELSE 1 END AS version
FROM t LEFT JOIN ok ON t.path = ok.path
"""

DELETE_PATHS_SQL = f"""
WITH t AS {_CUR},
     ok AS ({_VERSIONED_OK.format(reqs=_REQS.format(op='delete'))}
            AND r.path NOT IN (SELECT {_duck_parent('path')} FROM t))
SELECT path, data, version FROM t WHERE path NOT IN (SELECT path FROM ok)
"""

DELETE_SUBTREES_SQL = f"""
WITH t AS {_CUR},
     roots AS (SELECT DISTINCT path AS root FROM {_REQS.format(op='delete_all')} WHERE {_duck_valid('path')})
SELECT path, data, version FROM t
WHERE NOT EXISTS (SELECT 1 FROM roots WHERE t.path = root OR starts_with(t.path, root || '/'))
"""

DIFF_DATA_SQL = f"""
SELECT coalesce(a.path, b.path) AS path,
       CASE WHEN a.path IS NULL THEN 'deleted' ELSE 'changed' END AS kind,
       a.data
FROM {_OLD} b FULL JOIN {_CUR} a ON a.path = b.path
WHERE a.path IS NULL OR b.path IS NULL
   OR a.data IS DISTINCT FROM b.data OR a.version IS DISTINCT FROM b.version
"""

_KIDS = "(SELECT {parent} AS parent, list_sort(list(DISTINCT string_split(path, '/')[-1])) AS kids FROM {tree} GROUP BY 1)"

DIFF_CHILDREN_SQL = f"""
WITH b AS {_KIDS.format(parent=_duck_parent('path'), tree=_OLD)},
     a AS {_KIDS.format(parent=_duck_parent('path'), tree=_CUR)}
SELECT coalesce(a.parent, b.parent) AS parent, coalesce(a.kids, []) AS children
FROM b FULL JOIN a ON a.parent = b.parent
WHERE coalesce(a.kids, []) <> coalesce(b.kids, [])
"""

SUBTREE_SIZES_SQL = f"""
WITH t AS {_CUR}, n AS (SELECT path FROM t UNION ALL SELECT '/')
SELECT n.path,
       CAST(CASE WHEN n.path = '/' THEN 0 ELSE len(string_split(n.path, '/')) - 1 END AS INTEGER) AS depth,
       (SELECT count(*) FROM t WHERE {_duck_parent('t.path')} = n.path) AS children,
       (SELECT count(*) FROM t WHERE n.path = '/' OR starts_with(t.path, n.path || '/')) AS descendants
FROM n
"""

TREE_DEPTH_PROFILE_SQL = f"""
WITH z AS (SELECT DISTINCT snapshot_id, path FROM znodes),
     p AS (SELECT DISTINCT snapshot_id, {_duck_parent('path')} AS path FROM z)
SELECT z.snapshot_id, CAST(len(string_split(z.path, '/')) - 1 AS INTEGER) AS depth, count(*) AS nodes,
       count(*) FILTER (WHERE p.path IS NULL) AS leaves
FROM z LEFT JOIN p ON z.snapshot_id = p.snapshot_id AND z.path = p.path
GROUP BY 1, 2
"""

STALE_WATCHES_SQL = f"""
SELECT watch_id, session_id, path, kind FROM watches
WHERE path <> '/' AND path NOT IN (SELECT path FROM {_CUR})
"""

EPHEMERAL_BY_SESSION_SQL = f"""
SELECT ephemeral_owner AS session_id, count(*) AS nodes,
       (SELECT count(*) FROM watches w WHERE w.session_id = ephemeral_owner) AS watches
FROM (SELECT DISTINCT ON (path) * FROM znodes WHERE snapshot_id = {CURRENT})
WHERE ephemeral_owner <> 0 GROUP BY 1
"""

REQUEST_SUMMARY_SQL = """
SELECT session_id, op, count(*) AS requests, min(issued_at) AS first_at, max(issued_at) AS last_at
FROM (SELECT DISTINCT ON (req_id) * FROM znode_requests) GROUP BY 1, 2
"""

REQUEST_PATH_CHECK_SQL = """
SELECT * FROM (
  SELECT req_id, path,
         CASE WHEN path IS NULL THEN 'null' WHEN path = '' THEN 'empty'
              WHEN NOT starts_with(path, '/') THEN 'relative' WHEN path = '/' THEN 'root'
              WHEN ends_with(path, '/') THEN 'trailing_slash' WHEN contains(path, '//') THEN 'empty_segment'
         END AS problem
  FROM (SELECT DISTINCT ON (req_id) * FROM znode_requests))
WHERE problem IS NOT NULL
"""

REPLAY_CHANGE_LOG_SQL = f"""
WITH last AS (SELECT path, arg_max_null(op, seq) AS op, arg_max_null(data, seq) AS data,
                     arg_max_null(version, seq) AS version
              FROM {_CHANGES} GROUP BY 1)
SELECT path, data, version FROM {_OLD} WHERE path NOT IN (SELECT path FROM last)
UNION ALL
SELECT path, data, version FROM last WHERE op <> 'delete'
"""

HOT_PATHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY changes DESC, path) AS INTEGER) AS rank, path, changes, last_at
FROM (SELECT path, count(*) AS changes, max(logged_at) AS last_at FROM {_CHANGES} GROUP BY 1)
QUALIFY rank <= 20
"""

SESSION_NOTIFICATIONS_SQL = f"""
SELECT w.session_id, count(DISTINCT c.seq) AS notifications
FROM (SELECT DISTINCT session_id, path FROM watches WHERE kind = 'data') w
LEFT JOIN {_CHANGES} c ON c.path = w.path
GROUP BY 1
"""

CHANGES_PER_SESSION_SQL = f"""
SELECT session_id, count(*) AS changes,
       count(*) FILTER (WHERE op = 'create') AS creates,
       count(*) FILTER (WHERE op = 'update') AS updates,
       count(*) FILTER (WHERE op = 'delete') AS deletes,
       count(DISTINCT path) AS paths, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM {_CHANGES} GROUP BY 1
"""
