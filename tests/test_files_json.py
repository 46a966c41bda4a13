"""Landed files, JSON Lines and text sinks."""

from __future__ import annotations

import gzip
import os
import re

import pytest

from tallyring.sources import files as fs
from tallyring.sources.lines import read_lines
from tallyring.sources.sinks import append_lines, write_kv_text, write_tuple_text


@pytest.fixture()
def landing(scratch_dir):
    # Made-up files for the test, including deliberately malformed UTF-8 and GBK bytes.
    root = os.path.join(scratch_dir, "landing")
    os.makedirs(os.path.join(root, "sub"))
    files = {
        "a.txt": b"\xef\xbb\xbfx\r\ny\rz\n\nlast",
        "bad": b"a\xffb",
        "g.gz": gzip.compress(b"gz\n"),
        "empty": b"",
        "_h": b"hidden",
        ".d": b"hidden",
        "sub/n.txt": b"nested\n",
        "cn.gbk.txt": "你好\r\n世界".encode("gbk") + b"\xff",
    }
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    return root, files


def test_binary_files_round_trip(spark, landing, scratch_dir):
    root, files = landing
    df = fs.read_binary_files(spark, root)
    got = {os.path.relpath(r.path.replace("file:", ""), root): bytes(r.content) for r in df.collect()}
    visible = {k: v for k, v in files.items() if not re.search(r"(^|/)[_.]", k) and v}
    assert {k: got[k] for k in visible} == visible
    dest = os.path.join(scratch_dir, "landed")
    fs.land_files(df, dest)
    back = {r.path: bytes(r.content) for r in spark.read.parquet(dest).collect()}
    assert back == {r.path: bytes(r.content) for r in df.collect()}


def test_split_lines_like_a_line_reader(spark, landing):
    root, files = landing
    df = fs.visible_files(fs.read_binary_files(spark, root))
    lines = fs.split_file_lines(df)
    got = {}
    for r in lines.orderBy("path", "line_no").collect():
        got.setdefault(os.path.relpath(r.path.replace("file:", ""), root), []).append(r.value)
    assert got["a.txt"] == ["x", "y", "z", "", "last"]
    assert got["bad"] == ["a�b"]
    assert got["g.gz"] == ["gz"]
    assert got["sub/n.txt"] == ["nested"]
    assert "empty" not in got


def test_line_source_agrees_with_split_lines(spark, landing):
    root, _ = landing
    text = {r.value for r in read_lines(spark, os.path.join(root, "a.txt")).collect()}
    assert text == {"x", "y", "z", "", "last"}


def test_file_traits(spark, landing):
    root, files = landing
    rows = {os.path.relpath(r.path.replace("file:", ""), root): r for r in fs.file_traits(fs.read_binary_files(spark, root)).collect()}
    assert rows["a.txt"].bom and rows["a.txt"].line_breaks == 4 and rows["a.txt"].valid_utf8
    assert rows["g.gz"].gzip and not rows["bad"].valid_utf8
    assert rows["cn.gbk.txt"].line_breaks == 1


def test_gbk(spark, landing):
    root, _ = landing
    got = fs.decode_gbk_files(fs.read_binary_files(spark, root)).first()
    assert got.text == "你好\r\n世界�"


def test_kv_sink_round_trip_and_no_overwrite(spark, scratch_dir):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("a b", 3)], "word string, cnt long")
    out = os.path.join(scratch_dir, "kv")
    write_kv_text(df, "word", "cnt", out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["a\t1", "a b\t3", "b\t2"]
    with pytest.raises(Exception):
        write_kv_text(df, "word", "cnt", out)


def test_tuple_sink_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("x,(1)", 5), ("", 3)], "token string, cnt long")
    out = os.path.join(scratch_dir, "tuples")
    write_tuple_text(df, "token", "cnt", out)
    back = [re.match(r"(?s)^\((.*),(\d+)\)$", r.value).groups() for r in spark.read.text(out).collect()]
    assert sorted(back) == [("", "3"), ("x,(1)", "5")]


def test_append_keeps_existing_files(spark, scratch_dir):
    out = os.path.join(scratch_dir, "lines")
    spark.createDataFrame([("one",), ("two\rthree",)], "value string").write.text(out)
    before = {n: open(os.path.join(out, n), "rb").read() for n in os.listdir(out)}
    append_lines(spark.createDataFrame([("four",), (None,)], "value string"), "value", out)
    after = {n: open(os.path.join(out, n), "rb").read() for n in os.listdir(out)}
    assert all(after[n] == b for n, b in before.items())
    assert sorted(r.value for r in read_lines(spark, out).collect()) == ["four", "one", "three", "two"]


def test_ingest_and_read_files(spark, landing, scratch_dir):
    root, files = landing
    landed = fs.ingest_files(spark, root, os.path.join(scratch_dir, "ingested"))
    assert landed.count() == sum(1 for k, v in files.items() if not re.search(r"(^|/)[_.]", k) and v)
    texts = {os.path.relpath(r.path.replace("file:", ""), root): r.text for r in fs.read_files(spark, root).collect()}
    assert texts["bad"] == "a�b"
    gbk = {os.path.relpath(r.path.replace("file:", ""), root): r.text for r in fs.read_files(spark, root, "GBK").collect()}
    assert gbk["cn.gbk.txt"].startswith("你好")
    latin = {os.path.relpath(r.path.replace("file:", ""), root): r.text for r in fs.read_files(spark, root, "ISO-8859-1").collect()}
    assert latin["bad"] == "aÿb"
