"""Jobs on phrases of the text lines: words that follow one another directly in a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.operators import repeated_phrases as repeats
from tallyring.operators.counts import tasks_for
from tallyring.operators.phrase_index import find_phrases, word_positions
from tallyring.operators.words import TASK_LINES, word_arrays
from tallyring.plans.words import DUCKDB_LINE_WORDS, text_lines
from tallyring.session import new_run_dir, table
from tallyring.sources.stored import write_version


def opening_phrases(lines: DataFrame) -> DataFrame:
    """``phrase``: the first two and the first three words of the lines, each phrase once."""
    openings = [F.when(F.size("words") >= n, F.array_join(F.slice("words", 1, n), " ")) for n in (2, 3)]
    return word_arrays(lines).select(F.explode(F.array_compact(F.array(*openings))).alias("phrase")).distinct()


def phrase_search(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Store an index of all word positions as the newest version at ``out_dir``; find a batch of phrases in it.

    The openings of every tenth line of each file stand in for users' searches.
    """
    lines = text_lines(spark, tables, ["path", "line_no", "value"])
    # A line's words take far more memory than its text, by whose size Spark merges small tasks. So
    # lines are dealt out by their number, and no task has to put more words in order when the text grows.
    dealt = lines.repartition(tasks_for(table(spark, tables, "text_lines"), TASK_LINES), "line_id")
    index = write_version(word_positions(dealt), out_dir or new_run_dir(spark, "word-positions"))
    return find_phrases(index, opening_phrases(lines.where("line_no % 10 = 0")))


def repeated_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """``phrase, words, lines``: the longest phrases, of any length, that at least five lines contain."""
    return repeats.repeated_phrases(table(spark, tables, "text_lines"))


# DuckDB test SQL: every run of two or three words of every line, compared with the phrases.
PHRASE_SEARCH_SQL = f"""
WITH lines AS (
  SELECT w.*, l.path, l.line_no FROM ({DUCKDB_LINE_WORDS}) w JOIN (SELECT DISTINCT line_id, path, line_no FROM text_lines) l USING (line_id)
), runs AS (
  SELECT line_id, path, line_no, i, array_to_string(ws[i:i + n - 1], ' ') AS phrase
  FROM lines, range(1, len(ws)) r(i), (VALUES (2), (3)) s(n) WHERE i + n - 1 <= len(ws)
)
SELECT phrase, line_id, path, line_no, min(i) AS first_at, count(*) AS hits
FROM runs WHERE phrase IN (SELECT phrase FROM runs WHERE i = 1 AND line_no % 10 = 0)
GROUP BY ALL
"""
