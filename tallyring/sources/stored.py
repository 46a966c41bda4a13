"""Stored results that jobs replace or add to, as plain Parquet folders.

* A result that is written whole gets a new ``version=<time>`` folder each time. A failed or
  running write is not read, and versions that nobody reads any more can be dropped.
* A result that grows by changed rows is appended to; of the rows of a key, the one with
  the highest order counts. A batch that is written twice therefore changes nothing.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NO_FILES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_stored(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame | None:
    """The rows stored at ``folder``. Before the first write: an empty table of ``schema``, or None without one."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in NO_FILES:
            raise
        return None if schema is None else spark.createDataFrame([], schema)


def write_version(rows: DataFrame, root: str) -> DataFrame:
    """Store ``rows`` as the newest version below ``root`` and return them as stored."""
    folder = f"{root}/version={time.time_ns()}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def newest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version stored below ``root``, or None before the first."""
    stored = read_if_stored(spark, root)
    if stored is None:
        return None
    newest = max(int(re.search(r"/version=(\d+)/", path)[1]) for path in stored.inputFiles())
    return spark.read.parquet(f"{root}/version={newest}")


def latest_rows(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Of the rows with equal ``keys``, the one with the highest ``order`` (never NULL)."""
    values = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("latest"))
    return latest.select(*keys, "latest.*").select(rows.columns)
