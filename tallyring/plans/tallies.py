"""Merging earlier count outputs (``tally_lines``) and folding new counts into them.

A tally line is ``word<TAB>count``, split at its last tab. It is well formed when
a tab exists and the count is one or more ASCII digits; the word may be empty and
may hold spaces or tabs. Malformed lines are set aside with ``line_id, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.operators.counts import count_by_key
from tallyring.operators.counts import merge_counts as sum_counts
from tallyring.operators.words import word_rows
from tallyring.plans.words import DUCKDB_WORD_ROWS, text_lines
from tallyring.session import table
from tallyring.sources.stored import newest_version, write_version

# word, then a tab, then only ASCII digits up to the end of the value.
TALLY_LINE = "(?s)\\A(.*)\\t([0-9]+)\\z"


def parse_tallies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tally lines into ``(word, cnt)`` rows and malformed ``(line_id, value)`` rows."""
    ok = F.coalesce(F.col("value").rlike(TALLY_LINE), F.lit(False))
    good = lines.filter(ok).select(
        F.regexp_extract("value", TALLY_LINE, 1).alias("word"),
        F.regexp_extract("value", TALLY_LINE, 2).cast("decimal(38,0)").alias("cnt"),
    )
    bad = lines.filter(~ok).select("line_id", "value")
    return good, bad


def merge_counts_with_rejects(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(totals, malformed)``: merged tally totals and the malformed lines set aside."""
    good, bad = parse_tallies(table(spark, tables, "tally_lines").select("line_id", "value"))
    return sum_counts([good], "word", "cnt"), bad


def merge_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``word, cnt``: total count per exact word over every well-formed tally line."""
    return merge_counts_with_rejects(spark, tables)[0]


def _new_counts(spark: SparkSession, tables: str) -> DataFrame:
    return count_by_key(word_rows(text_lines(spark, tables, ["line_no", "value"])), "word")


def word_count_upsert_with_rejects(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(totals, malformed)``: stored totals plus new word counts, and the malformed tally lines."""
    stored, bad = merge_counts_with_rejects(spark, tables)
    return sum_counts([stored, _new_counts(spark, tables)], "word", "cnt"), bad


def word_count_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """``word, cnt``: stored totals plus the word counts of the text lines."""
    return word_count_upsert_with_rejects(spark, tables)[0]


def run_merge_counts(spark: SparkSession, tables: str, out_dir: str) -> DataFrame:
    """Store the merged tallies as the running totals below ``out_dir`` and return them.
    Malformed lines are stored beside them, for :func:`set_aside`."""
    totals, rejected = merge_counts_with_rejects(spark, tables)
    write_version(rejected, f"{out_dir}/rejected")
    return write_version(totals, f"{out_dir}/totals")


def run_word_count_upsert(spark: SparkSession, tables: str, out_dir: str) -> DataFrame:
    """Add the word counts of the text lines to the running totals below ``out_dir`` and
    store the result as their newest version. The first run stores the merged tallies before."""
    totals = newest_version(spark, f"{out_dir}/totals")
    if totals is None:
        totals = run_merge_counts(spark, tables, out_dir)
    return write_version(sum_counts([totals, _new_counts(spark, tables)], "word", "cnt"), f"{out_dir}/totals")


def set_aside(spark: SparkSession, out_dir: str) -> DataFrame:
    """``line_id, value`` of the malformed tally lines stored below ``out_dir``."""
    return newest_version(spark, f"{out_dir}/rejected")


# DuckDB test SQL.
_DUCK_TALLIES = """
SELECT regexp_extract(value, '(?s)^(.*)\\t([0-9]+)$', 1) AS word,
       CAST(regexp_extract(value, '(?s)^(.*)\\t([0-9]+)$', 2) AS HUGEINT) AS cnt
FROM tally_lines WHERE regexp_full_match(value, '(?s)(.*)\\t([0-9]+)')
"""

MERGE_COUNTS_SQL = f"SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({_DUCK_TALLIES}) GROUP BY 1"


WORD_COUNT_UPSERT_SQL = f"""
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM (
  SELECT word, cnt FROM ({_DUCK_TALLIES})
  UNION ALL SELECT word, 1 FROM ({DUCKDB_WORD_ROWS}))
GROUP BY 1
"""
