"""Words over time: those that rise from one week to the next, and the most frequent of recent days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.functions.timefn import utc_date
from tallyring.operators.counts import count_by_key, top_k_per_group
from tallyring.operators.words import word_rows
from tallyring.plans.words import DUCKDB_WORD_ROWS, TRACKED_WORDS, text_lines
from tallyring.session import new_run_dir
from tallyring.sources.stored import write_version


def weekly_word_counts(lines: DataFrame) -> DataFrame:
    """``week, word, cnt``: occurrences of each word per week, which starts on Monday 00:00 UTC."""
    week = F.trunc(utc_date("landed_at"), "week")
    return count_by_key(word_rows(lines.withColumn("week", week), keep=["week"]), ["week", "word"])


def rising_words(weekly: DataFrame, k: int = 20) -> DataFrame:
    """``week, rank, word, cnt, prev, surge``: the ``k`` words of each week that rise most over the week before.

    ``surge`` is (cnt - prev)^2 / (cnt + prev). Weeks that follow one without words are left out.
    """
    before = weekly.select(F.date_add("week", 7).alias("week"), "word", F.col("cnt").alias("prev"))
    weeks = before.select("week").distinct()
    grown = weekly.join(weeks, "week", "left_semi").join(before, ["week", "word"], "left").fillna(0, ["prev"]).where("cnt > prev")
    rise, total = (F.col("cnt") - F.col("prev")).cast("double"), F.col("cnt") + F.col("prev")
    ranked = top_k_per_group(grown.withColumn("surge", rise * rise / total), ["week"], [F.desc("surge"), F.asc("word")], k)
    return ranked.select("week", F.col("rank").cast("int"), "word", "cnt", "prev", "surge")


def trending_words(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Store the weekly word counts as the newest version at ``out_dir``; return the rising words."""
    weekly = weekly_word_counts(text_lines(spark, tables, ["line_no", "value", "landed_at"]))
    return rising_words(write_version(weekly, out_dir or new_run_dir(spark, "weekly-word-counts")))


def daily_word_summaries(lines: DataFrame) -> DataFrame:
    """``day, summary``: a sketch of each UTC day's most frequent words.

    A summary tracks at most TRACKED_WORDS words, however much text the day has.
    """
    rows = word_rows(lines.withColumn("day", utc_date("landed_at")), keep=["day"])
    return rows.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("summary"))


def top_words_of_ranges(summaries: DataFrame, days: int = 7, k: int = 20) -> DataFrame:
    """``day, word, est``: the ``k`` most frequent words of the ``days`` days that end with each day, from their summaries.

    Estimates err by less than 0.0002 of the range's words. Words rarer than that may be missing.
    """
    closing = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("closing")
    ranges = summaries.select(closing, "summary").join(summaries.select(F.col("day").alias("closing")), "closing", "left_semi")
    merged = ranges.groupBy("closing").agg(F.expr(f"approx_top_k_combine(summary, {TRACKED_WORDS})").alias("summary"))
    best = merged.select("closing", F.explode(F.expr(f"approx_top_k_estimate(summary, {k})")).alias("best"))
    return best.select(F.col("closing").alias("day"), F.col("best.item").alias("word"), F.col("best.count").alias("est"))


def recent_top_words(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Store the daily summaries as the newest version at ``out_dir``; return the top words of every seven days."""
    summaries = daily_word_summaries(text_lines(spark, tables, ["line_no", "value", "landed_at"]))
    return top_words_of_ranges(write_version(summaries, out_dir or new_run_dir(spark, "daily-word-summaries")))


# DuckDB test SQL.
TRENDING_WORDS_SQL = f"""
WITH weekly AS (
  SELECT CAST(date_trunc('week', landed_at) AS DATE) AS week, word, count(*) AS cnt FROM ({DUCKDB_WORD_ROWS}) GROUP BY 1, 2
), grown AS (
  SELECT w.week, w.word, w.cnt, coalesce(p.cnt, 0) AS prev
  FROM weekly w LEFT JOIN weekly p ON p.word = w.word AND p.week + 7 = w.week
  WHERE w.week IN (SELECT week + 7 FROM weekly) AND w.cnt > coalesce(p.cnt, 0)
), scored AS (SELECT *, CAST((cnt - prev) * (cnt - prev) AS DOUBLE) / (cnt + prev) AS surge FROM grown)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY surge DESC, word) AS INTEGER) AS rank, word, cnt, prev, surge
FROM scored QUALIFY rank <= 20
"""
