"""No row, file or column is lost at the edges: late lines, damaged files, long chains."""

from __future__ import annotations

import gzip
import math
import os

import pytest
from pyspark.sql import functions as F

from tallyring.functions.codecs import gunzip_lenient
from tallyring.operators.ring import build_ring
from tallyring.plans import words
from tallyring.sources.files import ingest_files, read_files
from tallyring.streaming.changes import maintain_tree_stream
from tallyring.streaming.words import hourly_word_counts, windowed_word_counts
from tallyring.streaming.runner import run_updates, table_stream


def test_late_lines_count_in_their_hour(spark, scratch_dir):
    schema = "line_id long, line_no long, value string, landed_at timestamp"
    for at, day in enumerate(("2026-12-20", "2026-10-01", "2026-12-30", "2026-10-02")):
        row = spark.sql(f"select {at}L line_id, 2L line_no, 'word' value, timestamp'{day} 10:00:00' landed_at")
        row.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/lines")
    stream = table_stream(spark, f"{scratch_dir}/lines", "*.parquet", schema=schema, max_files_per_trigger=1)
    counts = hourly_word_counts(stream)
    assert run_updates(counts, ["window_start", "word"], f"{scratch_dir}/counts", f"{scratch_dir}/checkpoint").count() == 4


def test_streams_read_a_folder_of_part_files(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch_dir}/text_lines.parquet")
    assert windowed_word_counts(spark, scratch_dir).exceptAll(windowed_word_counts(spark, sf0001)).isEmpty()


def test_tree_stream_goes_on_after_a_restart(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/znodes.parquet").write.parquet(f"{scratch_dir}/znodes.parquet")
    log = spark.read.parquet(f"{sf0001}/znode_changes.parquet")
    middle = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    log.where(F.col("seq") <= middle).write.parquet(f"{scratch_dir}/znode_changes.parquet")
    maintain_tree_stream(spark, scratch_dir, f"{scratch_dir}/out")
    log.where(F.col("seq") > middle).write.mode("append").parquet(f"{scratch_dir}/znode_changes.parquet")
    again = maintain_tree_stream(spark, scratch_dir, f"{scratch_dir}/out")
    whole = maintain_tree_stream(spark, sf0001)
    assert again.exceptAll(whole).isEmpty() and whole.exceptAll(again).isEmpty()


def test_damaged_gzip_keeps_what_decodes(spark):
    # Deliberately corrupted files made up for the test.
    text = "".join(f"line {at} {at * 7919 % 1000}\n" for at in range(5_000)).encode()
    whole = gzip.compress(text)
    damaged = whole[: len(whole) // 2] + b"\xff" * 40 + whole[len(whole) // 2 + 40 :]
    blobs = [damaged, b"not gzip\n", gzip.compress(b"one\n") + whole[: len(whole) // 2]]
    rows = spark.createDataFrame([(at, bytearray(blob)) for at, blob in enumerate(blobs)], "at int, b binary")
    found = {row["at"]: bytes(row["text"]) for row in rows.select("at", gunzip_lenient("b").alias("text")).collect()}
    assert len(found[0]) > 5_000 and text.startswith(found[0][:5_000])
    assert found[1] == b"not gzip\n"
    assert found[2].startswith(b"one\nline 0") and len(found[2]) > 5_000


def test_files_below_a_hidden_folder_are_landed(spark, scratch_dir):
    source = os.path.join(scratch_dir, "_stage", "in")
    os.makedirs(source)
    for name in ("a.txt", "_b.txt"):
        with open(os.path.join(source, name), "w") as file:
            file.write("x")
    landed = ingest_files(spark, source, f"{scratch_dir}/landed").collect()
    assert [row["path"].rsplit("/", 1)[1] for row in landed] == ["a.txt"]


@pytest.mark.parametrize("named", ["_stage/a.txt", "_stage/*.txt", "_stage", "_st*/a.txt", "*/a.txt"])
def test_single_files_and_globs_below_a_hidden_folder_are_landed(spark, scratch_dir, named):
    os.makedirs(os.path.join(scratch_dir, "_stage", ".git"))
    for name in ("a.txt", "_b.txt", ".git/a.txt"):
        with open(os.path.join(scratch_dir, "_stage", name), "w") as file:
            file.write("x")
    for source in (f"{scratch_dir}/{named}", f"file:{scratch_dir}/{named}"):
        found = [row["path"].rsplit("/", 2)[1:] for row in read_files(spark, source).collect()]
        # A wildcard for a folder doesn't name the hidden ones.
        assert found == ([] if named.split("/")[0].endswith("*") else [["_stage", "a.txt"]])


def test_a_label_listed_seventy_times_still_gets_positions(spark):
    nodes = [(1, at, "same", 1) for at in range(70)]
    ring = build_ring(spark.createDataFrame(nodes, "ring_id int, node_ord int, node string, replicas int"))
    assert ring.select("pos").distinct().count() == 70


def test_tfidf_of_odd_lines(spark, scratch_dir):
    # Made up for the test: a copied line, lines without text, words or path.
    rows = [(1, "a", 2, "x X y"), (1, "a", 2, "x X y"), (2, "b", 2, "x z"), (3, None, 2, "z w"), (4, "a", 3, None), (5, "c", 2, " ")]
    lines = spark.createDataFrame(rows, "line_id long, path string, line_no long, value string")
    lines.write.parquet(f"{scratch_dir}/text_lines.parquet")
    found = {(row.path, row.rank, row.word): row.tfidf for row in words.tfidf_top_terms(spark, scratch_dir).collect()}
    rare, common = math.log(3 / 1), math.log(3 / 2)  # the words without a path count as a file of their own
    assert found == pytest.approx({("a", 1, "y"): rare / 3, ("a", 2, "x"): common * 2 / 3, ("b", 1, "x"): common / 2, ("b", 2, "z"): common / 2})
