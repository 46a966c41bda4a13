"""Periods of activity of the tree's clients, kept up to date while requests stream in.

Two requests of a client less than the longest gap apart always share a period. The stream
therefore keeps one row per client, path and cell of time as long as that gap, whatever the
number of requests. Periods are put together from the cells, so a late request that
closes a gap joins the periods on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyring.session import new_run_dir
from tallyring.streaming.runner import named_table_stream, run_updates

LONGEST_GAP_HOURS = 24
CELL = ["session_id", "cell", "path"]


def activity_cells(requests: DataFrame, gap_hours: int = LONGEST_GAP_HOURS) -> DataFrame:
    """Streaming ``session_id, cell, path, started_at, ended_at, requests``; copies of a ``req_id`` count once."""
    distinct = requests.select("req_id", "session_id", "path", "issued_at").dropDuplicates(["req_id"])
    cell = F.floor(F.unix_micros("issued_at") / F.lit(gap_hours * 3_600_000_000)).alias("cell")
    return distinct.groupBy("session_id", cell, "path").agg(
        F.min("issued_at").alias("started_at"), F.max("issued_at").alias("ended_at"), F.count(F.lit(1)).alias("requests")
    )


def activity_periods(cells: DataFrame, gap_hours: int = LONGEST_GAP_HOURS) -> DataFrame:
    """``session_id, started_at, ended_at, requests, paths``: the periods that the cells make up.

    A period goes on as long as each request comes at most ``gap_hours`` after the one before.
    """
    by_time = Window.partitionBy("session_id").orderBy("cell")
    spans = cells.groupBy("session_id", "cell").agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    opens = F.coalesce(waited > gap_hours * 3_600_000_000, F.lit(True)).cast("int")
    periods = spans.withColumn("opens", opens).select("session_id", "cell", F.sum("opens").over(by_time).alias("period"))
    return cells.join(periods, ["session_id", "cell"]).groupBy("session_id", "period").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("requests").alias("requests"), F.count_distinct("path").alias("paths"),
    ).drop("period")


def client_activity_periods(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Stream the tree requests to completion; return each client's periods of activity.

    Run again on the same ``out_dir``, it adds what is new.
    """
    out_dir = out_dir or new_run_dir(spark, "client_activity_periods")
    cells = activity_cells(named_table_stream(spark, tables, "znode_requests"))
    return activity_periods(run_updates(cells, CELL, f"{out_dir}/cells", f"{out_dir}/checkpoint"))


# DuckDB test SQL: the periods of the whole request table.
CLIENT_ACTIVITY_PERIODS_SQL = """
WITH requests AS (SELECT DISTINCT ON (req_id) session_id, path, issued_at FROM znode_requests),
gaps AS (
  SELECT *, issued_at > lag(issued_at, 1, TIMESTAMP '1900-01-01') OVER (PARTITION BY session_id ORDER BY issued_at) + INTERVAL 24 HOUR AS opens
  FROM requests
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY session_id ORDER BY issued_at) AS period FROM gaps
)
SELECT session_id, min(issued_at) AS started_at, max(issued_at) AS ended_at, count(*) AS requests, count(DISTINCT path) AS paths
FROM numbered GROUP BY session_id, period
"""
