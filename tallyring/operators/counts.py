"""Counting, merging, ordering and top-k building blocks.

All aggregations go through ``groupBy().agg()``, so Spark combines partial counts
on the map side before the shuffle; a key that holds a third of all rows costs
one partial row per task, not a third of the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "cnt") -> DataFrame:
    """Occurrences per key (NULL is a key of its own)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def tasks_for(df: DataFrame, task_rows: int) -> int:
    """How many partitions ``df`` needs for about ``task_rows`` rows in each; at least as many as the session sets for shuffles."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, df.count() // task_rows + 1)


def merge_counts(parts: Iterable[DataFrame], key: str, value: str = "cnt") -> DataFrame:
    """Sum partial counts of the same key across several count tables."""
    parts = list(parts)
    if not parts:
        raise ValueError("merge_counts needs at least one count table")
    union = parts[0].select(key, value)
    for p in parts[1:]:
        union = union.unionByName(p.select(key, value))
    return union.groupBy(key).agg(F.sum(value).cast("bigint").alias(value))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Global ascending sort by a string key (UTF-8 byte order), range-partitioned."""
    return df.orderBy(F.col(key).asc())


def sort_by_count(df: DataFrame, key: str, count: str = "cnt") -> DataFrame:
    """Global sort, highest count first, ties by key ascending."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc())


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column.

    ``orderBy().limit()`` plans as a take-ordered: every task keeps its own best
    ``k`` rows and only those meet in the final merge, so the sort never sees the
    whole table.
    """
    best = df.orderBy(*order).limit(k)
    # The ranking window sees only the k rows kept above, never the table.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group, by ``order`` (ties must be broken by it).

    A ``row_number() <= k`` filter plans as a window group limit: each task cuts
    every group to ``k`` rows before the shuffle, so a huge group sends at most
    ``k`` rows per task to the final ranking.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def preview(df: DataFrame, n: int = 20, truncate: int = 20) -> DataFrame:
    """First ``n`` rows with every column as display text, long cells shortened
    to their first ``truncate - 3`` characters plus ``...``."""
    cols = []
    for name in df.columns:
        text = F.col(name).cast("string")
        short = F.when(
            F.char_length(text) > truncate,
            F.concat(F.substring(text, 1, truncate - 3), F.lit("...")),
        ).otherwise(text)
        cols.append(short.alias(name))
    return df.limit(n).select(*cols)


def to_pairs(df: DataFrame, key: str, value: str | None = None, swap: bool = False) -> DataFrame:
    """A ``key, value`` pair projection: a weight of 1 when ``value`` is None, or the
    two columns swapped (``value, key``) when ``swap`` is set."""
    if value is None:
        return df.select(F.col(key), F.lit(1).cast("bigint").alias("value"))
    return df.select(value, key) if swap else df.select(key, value)
