"""A stored tree table that takes changes (``seq, path, op, data, version``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.operators.tree import TREE_COLUMNS
from tallyring.sources.stored import latest_rows, read_if_stored

BEFORE_LOG = -(2**63)  # seq of the rows that the tree starts with


class StoredTree:
    """A tree stored at ``folder``, to which each batch of changes appends the paths it changes.

    Per path the change with the highest ``seq`` wins, so a late lower one never
    overwrites a newer one, and a redelivered change or a repeated batch alters nothing. A
    deleted path stays stored, marked ``deleted``. Once reading slows down, start a new
    folder from ``current()``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def started(self) -> bool:
        """Whether the tree has been stored."""
        return read_if_stored(self.spark, self.folder) is not None

    def initialize(self, start: DataFrame) -> None:
        """Store ``start`` as the tree before any change."""
        start.select(*TREE_COLUMNS, F.lit(BEFORE_LOG).alias("seq"), F.lit(False).alias("deleted")).write.parquet(self.folder)

    def apply(self, changes: DataFrame) -> None:
        """Upsert a batch of changes."""
        rows = latest_rows(changes.select("path", "data", "version", "seq", "op"), ["path"], "seq")
        rows = rows.withColumn("deleted", F.col("op") == "delete").drop("op")
        rows.write.mode("append").parquet(self.folder)

    def current(self) -> DataFrame:
        """``path, data, version`` of the paths that exist."""
        return latest_rows(self.spark.read.parquet(self.folder), ["path"], "seq").where("not deleted").select(*TREE_COLUMNS)
