"""Line tables: text read one row per line, and de-duplication of redelivered lines.

A line table has ``line_id, path, line_no, value`` (plus optional columns such
as ``landed_at``). Rows that share ``line_id`` are redelivered copies of one
line; every job counts such a line once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """One row per line of a text file, directory or glob (LF, CR and CRLF end a line).

    Files whose names start with ``_`` or ``.`` are skipped and gzip input is
    decompressed, as Spark's text source does. ``recursive`` also reads nested
    folders, which are otherwise skipped.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    paths = [path] if isinstance(path, str) else list(path)
    return reader.text(paths)


def distinct_lines(lines: DataFrame, columns: Sequence[str] | None = None, key: str = "line_id") -> DataFrame:
    """One row per ``key``, keeping only ``key`` and ``columns`` (all when None).

    Rows sharing ``key`` are redelivered copies, so a ``distinct`` over the
    projected columns keeps exactly one of them. It plans as a hash aggregate
    (partial de-duplication before the shuffle, no sort), where a keyed
    ``dropDuplicates`` would sort every row because its string columns cannot
    live in a hash-aggregation buffer. Projecting first keeps the shuffle narrow.
    """
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        lines = lines.select(*keep)
    return lines.distinct()
