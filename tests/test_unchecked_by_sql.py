"""Jobs without test SQL, checked against Python or against planted structure."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json as jsonlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
from tallyring.plans import tree
from tallyring.plans.bundles import write_bundles


def test_decode_payloads_matches_python(spark, sf0001):
    rows = pq.read_table(os.path.join(sf0001, "znodes.parquet")).to_pylist()
    expected = {}
    for r in rows:
        if r["snapshot_id"] != 2:
            continue
        d = r["data"]
        if d is None:
            expected[r["path"]] = (None, None)
            continue
        try:
            d.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        expected[r["path"]] = (d.decode("utf-8", errors="replace"), valid)
    got = {r.path: (r.text, r.valid) for r in tree.decode_payloads(spark, sf0001).collect()}
    assert got == expected


def _json_records(tables):
    """(order, record) of every JSON record, parsed by Python."""
    lines = {r["line_id"]: r for r in pq.read_table(os.path.join(tables, "json_lines.parquet")).to_pylist()}
    for line in lines.values():
        try:
            parsed = jsonlib.loads(line["value"], parse_float=decimal.Decimal)
        except ValueError:
            continue
        for at, record in enumerate(parsed if isinstance(parsed, list) else [parsed]):
            if isinstance(record, dict):
                yield (line["path"].encode(), line["line_no"], line["line_id"], at), record


def test_bundles_hold_the_files_bytes(spark, scratch_dir):
    # Made-up files: two folders, of which one needs several bundles.
    contents = {f"/in/a/{at:02}": bytes([at, 0, 255]) * (at + 1) for at in range(30)} | {"/in/b/é": b"\xff", "/top": b"x"}
    rows = [(path, len(data), bytearray(data)) for path, data in contents.items()]
    index = write_bundles(spark.createDataFrame(rows, "path string, length long, content binary"), scratch_dir, bundle_bytes=100).collect()
    bundles = {(r["folder"], r["bundle"]): bytes(r["content"]) for r in spark.read.parquet(f"{scratch_dir}/bundles").collect()}
    assert {r["path"]: bundles[r["folder"], r["bundle"]][r["offset"] : r["offset"] + r["length"]] for r in index} == contents
    assert all(hashlib.sha256(contents[r["path"]]).hexdigest() == r["sha256"] for r in index)
    assert sum(map(len, bundles.values())) == sum(map(len, contents.values())) and len(bundles) > 8
