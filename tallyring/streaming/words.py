"""Streaming word counts over arriving text lines.

Redelivered lines (same ``line_id``) are dropped by a streaming de-duplication
whose state lives in the checkpoint, so a restart neither recounts nor misses a
line. At scale, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so that state is kept on disk rather than on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.operators.words import word_rows
from tallyring.plans.words import DUCKDB_WORD_ROWS
from tallyring.session import new_run_dir
from tallyring.streaming.runner import named_table_stream, run_updates


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``word, cnt`` totals over a stream of lines (``line_id, line_no, value``)."""
    distinct = lines.select("line_id", "line_no", "value").dropDuplicates(["line_id"])
    return word_rows(distinct).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def hourly_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``window_start, word, cnt`` per UTC hour of ``landed_at``.

    A line counts in its own hour however late it arrives, and so every line id and
    every window stays in the stream's state.
    """
    distinct = lines.select("line_id", "line_no", "value", "landed_at").dropDuplicates(["line_id"])
    words = word_rows(distinct, keep=["landed_at"])
    counts = words.groupBy(F.window("landed_at", "1 hour"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.col("window.start").alias("window_start"), "word", "cnt")


def word_count_stream(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Run the running word count over ``text_lines`` to completion; return ``word, cnt``."""
    out_dir = out_dir or new_run_dir(spark, "word_count_stream")
    lines = named_table_stream(spark, tables, "text_lines")
    counts = running_word_counts(lines)
    return run_updates(counts, ["word"], f"{out_dir}/counts", f"{out_dir}/checkpoint")


def windowed_word_counts(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Run the hourly word count over ``text_lines``; return ``window_start, word, cnt``."""
    out_dir = out_dir or new_run_dir(spark, "windowed_word_counts")
    lines = named_table_stream(spark, tables, "text_lines")
    counts = hourly_word_counts(lines)
    return run_updates(counts, ["window_start", "word"], f"{out_dir}/counts", f"{out_dir}/checkpoint")


# DuckDB test SQL: the final result of each stream over the whole table.
WORD_COUNT_STREAM_SQL = f"SELECT word, count(*) AS cnt FROM ({DUCKDB_WORD_ROWS}) GROUP BY 1"

WINDOWED_WORD_COUNTS_SQL = (
    "SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS window_start, word, count(*) AS cnt "
    f"FROM ({DUCKDB_WORD_ROWS}) GROUP BY 1, 2"
)
