"""Physical plans keep the shapes the jobs are designed around."""

from __future__ import annotations

from tallyring.operators import words as word_operators
from tallyring.plans import shards, tree, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan(spark, sf0001):
    p = plan(words.word_count(spark, sf0001))
    assert "HashAggregate" in p and "SortAggregate" not in p
    assert "Python" not in p and "NestedLoop" not in p


def test_word_count_reads_only_needed_columns(spark, sf0001):
    scan = words.word_count(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line]
    assert read_schema
    assert all("landed_at" not in line and "path:" not in line for line in read_schema)


def test_top_k_per_file_limits_before_shuffle(spark, sf0001):
    p = plan(words.top_words_per_file(spark, sf0001))
    assert "WindowGroupLimit" in p


def test_more_text_means_more_tasks_not_larger_ones(spark, sf0001, monkeypatch):
    monkeypatch.setattr(word_operators, "TASK_LINES", 50)
    monkeypatch.setattr(words, "TASK_COUNTS", 500)
    lines = words.table(spark, sf0001, "text_lines").count()
    counts = words.word_count_by_file(spark, sf0001)
    assert counts.rdd.getNumPartitions() == lines // 50 + 1 > 8
    assert words.tfidf_top_terms(spark, sf0001).rdd.getNumPartitions() == counts.count() // 500 + 1 > 8


def test_tfidf_counts_are_dealt_by_word_once(spark, sf0001):
    assert "hashpartitioning(word" not in plan(words.tfidf_top_terms(spark, sf0001))
    counted = word_operators.with_document_frequency(words.word_count_by_file(spark, sf0001, by_word=True))
    counted.collect()
    final = plan(counted).split("Initial Plan")[0]
    assert "ReusedExchange [path" in final


def test_ring_lookup_is_broadcast(spark, sf0001):
    p = plan(shards.shard_balance(spark, sf0001))
    assert "BroadcastHashJoin" in p and "NestedLoop" not in p and "Python" not in p


def test_tree_jobs_have_no_python_or_nested_loops(spark, sf0001):
    for job in (tree.insert_paths, tree.update_if_version, tree.delete_subtrees, tree.diff_children):
        p = plan(job(spark, sf0001))
        assert "Python" not in p and "NestedLoop" not in p and "CartesianProduct" not in p


def test_bucketed_line_table_needs_no_dedup_shuffle(spark, sf0001):
    import os

    lines = spark.read.parquet(os.path.join(sf0001, "text_lines.parquet"))
    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed_lines")
    lines.write.mode("overwrite").bucketBy(8, "line_id").saveAsTable("bucketed_lines.text_lines")
    df = words.text_lines(spark, "catalog:bucketed_lines", ["line_no", "value"])
    p = plan(df)
    assert "Exchange" not in p and "HashAggregate" in p
    assert sorted(map(repr, df.collect())) == sorted(map(repr, words.text_lines(spark, sf0001, ["line_no", "value"]).collect()))
    # The whole job runs on the catalog table and gives the same counts.
    got = {tuple(r) for r in words.word_count(spark, "catalog:bucketed_lines").collect()}
    assert got == {tuple(r) for r in words.word_count(spark, sf0001).collect()}
