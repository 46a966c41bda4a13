"""Archives written, normalised and read back."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tallyring.llm import warc

PAGES = [
    (1, "http://a.example/1", "<p>same</p>", "x"),
    (7, "http://a.example/7\r\nWARC-Type: metadata", "<p>same</p>", "x"),
    (7, "http://a.example/7", "<p>same</p>", "x"),
    (5, None, "<p>same</p>", None),
    (2, "http://b.example/é", "WARC/1.1\r\n\r\n日本 \r\n\r\n", "x"),
    (3, "", None, "x"),
    (4, " padded ", "", "x"),
    (None, "http://c.example", "alone", "x"),
    (9, "http://d.example", "long " * 500_000, "x"),
]


def _stored(spark, rows, folder, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(pages.repartition(3), f"{folder}/streams", **options)
    return warc.normalise(spark, f"{folder}/streams", f"{folder}/normalised")


def test_pages_come_back(spark, scratch_dir):
    index = _stored(spark, PAGES, scratch_dir)
    found = sorted((tuple(row) for row in warc.read_records(index).collect()), key=str)
    newest = {}
    for page_id, _, html, _ in PAGES:
        newest[html or ""] = max(newest.get(html or "", -1), page_id if page_id is not None else -1)
    expected = []
    for page_id, url, html, _ in PAGES:
        payload = (html or "").encode()
        revisit = newest[html or ""] not in (page_id, -1)
        url = url and url.replace("\r", "%0D").replace("\n", "%0A")
        name = None if page_id is None else str(page_id)
        expected.append((
            name, "revisit" if revisit else "response", str(newest[html or ""]) if revisit else None, url, len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(), None if revisit else payload,
        ))
    assert [row[:-1] for row in found] == [row[:-1] for row in sorted(expected, key=str)]
    assert sorted(bytes(row[-1]) for row in found if row[-1] is not None) == sorted(row[-1] for row in expected if row[-1] is not None)


def test_every_record_is_a_member(spark, scratch_dir):
    index = _stored(spark, PAGES, scratch_dir, least_bytes=12)
    rows = index.collect()
    assert {row["record_type"] for row in rows} == {"response"}
    for archive in {row["archive"] for row in rows}:
        data = open("/" + archive.split(":", 1)[1].lstrip("/"), "rb").read()
        own = sorted((row["offset"], row["length"]) for row in rows if row["archive"] == archive)
        assert [at for at, _ in own] + [len(data)] == [0] + [at + size for at, size in own]
        members = [gzip.decompress(data[at : at + size]) for at, size in own]
        assert all(part.startswith(b"WARC/1.1\r\n") and part.endswith(b"\r\n\r\n") for part in members)
        assert gzip.decompress(data) == b"".join(members)


def test_empty_table_and_damaged_archive(spark, scratch_dir):
    assert warc.read_records(_stored(spark, [], f"{scratch_dir}/empty")).count() == 0
    _stored(spark, PAGES, f"{scratch_dir}/whole")
    damaged = gzip.decompress(open(max(glob.glob(f"{scratch_dir}/whole/streams/*.gz")), "rb").read())[:-20]
    with gzip.open(f"{scratch_dir}/damaged.warc.gz", "wb") as target:
        target.write(damaged)
    with pytest.raises(Exception, match="ends within a record"):
        warc.normalise(spark, f"{scratch_dir}/damaged.warc.gz", f"{scratch_dir}/normalised")


def test_digest_expression(spark):
    rows = spark.range(200).select(F.col("id").cast("string").alias("text"), warc.base32_sha1(F.col("id").cast("string").cast("binary")).alias("digest"))
    assert all(base64.b32encode(hashlib.sha1(row["text"].encode()).digest()).decode() == row["digest"] for row in rows.collect())
