"""Text sinks: counts as ``key<TAB>value`` or ``(key,value)`` lines, and appending lines.

All sinks use Spark's text writer (never CSV, which would quote and escape keys)
and fail when the output location already exists, except :func:`append_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_kv_text(df: DataFrame, key: str, value: str, path: str, single_file: bool = False) -> None:
    """Write unquoted ``key<TAB>value`` lines in ascending key order.

    The global sort range-partitions the rows, so part files are in key order;
    ``single_file`` puts everything in one file (one task writes it).
    """
    lines = df.select(key, F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
    if single_file:
        lines = lines.repartition(1).sortWithinPartitions(key)
    else:
        lines = lines.orderBy(key)
    lines.select("value").write.mode("errorifexists").text(path)


def write_tuple_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key,value)`` lines in the DataFrame's own (sorted) order."""
    lines = df.select(F.format_string("(%s,%s)", F.col(key), F.col(value).cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(path)


def append_lines(df: DataFrame, col: str, path: str) -> None:
    """Add the non-NULL values of ``col`` as new part files of the text dataset at
    ``path``; existing files are left byte-identical."""
    df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).write.mode("append").text(path)
