"""Every job that has DuckDB test SQL returns exactly the rows that SQL states,
on the small scale tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from oracle import assert_same
from tallyring.plans import bundles, fields, files, history, phrases, shards, tallies, tree, trends, words
from tallyring.streaming import changes as change_streams
from tallyring.streaming import requests as request_streams
from tallyring.streaming import shards as shard_streams
from tallyring.streaming import watches as watch_streams
from tallyring.streaming import words as word_streams

MODULES = [
    words, phrases, fields, tallies, shards, tree, history, trends, files, bundles,
    word_streams, shard_streams, change_streams, request_streams, watch_streams,
]
# Jobs whose full result is large; they are checked on the smallest tables only.
HEAVY = {"word_cooccurrence"}
# Results whose row order is part of what the job returns.
ORDERED = {"word_count", "token_frequency"}


def _pairs():
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                job = getattr(mod, name, None)
                if job is not None and list(inspect.signature(job).parameters)[:2] == ["spark", "tables"]:
                    yield pytest.param(getattr(mod, name), getattr(mod, attr), name, id=f"{mod.__name__.split('.')[-1]}.{name}")


PAIRS = list(_pairs())


@pytest.mark.parametrize("job,sql,name", PAIRS)
def test_matches_sql_small(spark, sf0001, job, sql, name):
    assert_same(job(spark, sf0001), sf0001, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("job,sql,name", [p for p in PAIRS if p.values[2] not in HEAVY])
def test_matches_sql_odd(spark, odd, job, sql, name):
    assert_same(job(spark, odd), odd, sql, ordered=name in ORDERED)


def test_every_pair_found():
    assert len(PAIRS) >= 50
