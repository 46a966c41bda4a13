"""Joins that stay even when some keys hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1_000  # a key is hot if it holds more than one row in so many


def lookup(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``found`` (at most one row per key) to ``rows``, or nulls. Keys are never null.

    There are fewer than HOT_SHARE hot keys, so their rows of ``found`` are broadcast,
    whatever the size of the tables, and the many rows that look them up stay where they
    are. The other rows are joined by key. ``rows`` is read three times and should be
    stored or cheap to compute.
    """
    total = rows.count()
    hot = rows.groupBy(*keys).count().where(F.col("count") * HOT_SHARE > total).select(*keys).checkpoint()
    even = rows.join(F.broadcast(hot), keys, "left_anti").join(found, keys, "left")
    return even.unionByName(rows.join(F.broadcast(hot.join(found, keys, "left")), keys))
