"""Estimating jobs stay within their error bounds; command-line jobs write what they promise."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from tallyring.jobs import token_frequency as token_frequency_job
from tallyring.jobs import word_count as word_count_job
from tallyring.plans import shards, tree, trends, words
from tallyring.plans.fields import token_frequency


def test_approx_distinct_words(spark, sf001):
    est = words.approx_distinct_words(spark, sf001).first()[0]
    exact = words.word_count(spark, sf001).count()
    assert abs(est - exact) <= 0.03 * exact


def test_approx_top_words(spark, sf001):
    exact = words.word_count(spark, sf001).collect()
    n = sum(r.cnt for r in exact)
    by_count = sorted(exact, key=lambda r: (-r.cnt, r.word.encode()))
    c100 = by_count[99].cnt
    est = {r.word: r.est for r in words.approx_top_words(spark, sf001).collect()}
    counts = {r.word: r.cnt for r in exact}
    assert len(est) <= 100
    assert all(abs(e - counts[w]) <= 0.001 * n for w, e in est.items())
    assert all(r.word in est for r in exact if r.cnt > c100 + 0.002 * n)


def test_recent_top_words(spark, sf0001):
    from tallyring.functions.timefn import utc_date
    from tallyring.operators.words import word_rows

    lines = words.text_lines(spark, sf0001, ["line_no", "value", "landed_at"]).withColumn("day", utc_date("landed_at"))
    daily = defaultdict(Counter)
    for row in word_rows(lines, keep=["day"]).groupBy("day", "word").count().collect():
        daily[row["day"]][row["word"]] = row["count"]
    found = defaultdict(dict)
    for row in trends.recent_top_words(spark, sf0001).collect():
        found[row.day][row.word] = row.est
    assert set(found) == set(daily)
    for day, est in found.items():
        exact = sum((daily[day - timedelta(back)] for back in range(7) if day - timedelta(back) in daily), Counter())
        n, ranked = sum(exact.values()), sorted(exact.values(), reverse=True)
        assert len(est) == min(20, len(exact))
        assert all(abs(count - exact[word]) <= 0.001 * n for word, count in est.items())
        least = (ranked[19] if len(ranked) > 19 else 0) + 0.002 * n
        assert all(word in est for word, count in exact.items() if count > least)


def test_approx_line_length_quantiles(spark, sf001):
    lines = words.text_lines(spark, sf001, ["value"]).filter(F.col("value").isNotNull())
    lengths = sorted(r[0] for r in lines.select(F.char_length("value")).collect())
    n = len(lengths)
    for r in words.approx_line_length_quantiles(spark, sf001).collect():
        lo = sum(1 for x in lengths if x < r.chars)
        hi = sum(1 for x in lengths if x <= r.chars)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_approx_distinct_keys_per_node(spark, sf001):
    exact = {r.node: r.keys for r in shards.distinct_keys_per_node(spark, sf001).collect()}
    est = {r.node: r.distinct_keys for r in shards.approx_distinct_keys_per_node(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_changed_paths_daily(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "znode_changes.parquet"))
    from tallyring.functions.timefn import utc_date

    exact = {r.day: r.n for r in log.groupBy(utc_date("logged_at").alias("day")).agg(F.countDistinct("path").alias("n")).collect()}
    est = {r.day: r.paths for r in tree.approx_changed_paths_daily(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_word_count_job(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "wc")
    word_count_job.run(spark, os.path.join(sf0001, "text_lines.parquet"), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    expected = [f"{r.word}\t{r.cnt}" for r in words.word_count(spark, sf0001).collect()]
    assert lines == expected
    with pytest.raises(Exception):
        word_count_job.run(spark, os.path.join(sf0001, "text_lines.parquet"), out)


def test_token_frequency_job(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "tf")
    token_frequency_job.run(spark, os.path.join(sf0001, "field_lines.parquet"), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == [f"({r.token},{r.cnt})" for r in token_frequency(spark, sf0001).collect()]
