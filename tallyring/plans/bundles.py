"""Packing many small landed files into few large bundles, with an index of their bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyring.plans.files import blobs
from tallyring.session import new_run_dir
from tallyring.sources.files import visible_files

BUNDLE_BYTES = 134_217_728  # 128 MiB


def place_files(files: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """``path, folder, bundle, offset, length``: each file's place, in path order within its folder.

    A file belongs to the bundle in which its first byte falls, so that none is split. The
    running byte count is taken within the slices of a global sort and then moved on by the
    folder's earlier slices: no task sees a whole folder. The sorted slices are a checkpoint,
    because a lost one must come back the same.
    """
    folder = F.regexp_extract("path", "(?s)\\A(.*)/[^/]*\\z", 1).alias("folder")
    slices = files.select(folder, "path", "length").repartitionByRange("folder", "path")
    slices = slices.withColumn("slice", F.spark_partition_id()).checkpoint()
    sizes = slices.groupBy("folder", "slice").agg(F.sum("length").alias("bytes"))
    earlier = Window.partitionBy("folder").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("folder", "slice", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("folder", "slice").orderBy("path").rowsBetween(Window.unboundedPreceding, 0)
    placed = slices.withColumn("end", F.sum("length").over(own)).join(sizes, ["folder", "slice"])
    placed = placed.withColumn("start", F.col("before") + F.col("end") - F.col("length"))
    placed = placed.withColumn("bundle", F.expr(f"start div {bundle_bytes}"))
    first = placed.groupBy("folder", "bundle").agg(F.min("start").alias("first"))
    return placed.join(first, ["folder", "bundle"]).select(
        "path", "folder", "bundle", (F.col("start") - F.col("first")).alias("offset"), "length"
    )


def write_bundles(files: DataFrame, out_dir: str, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write ``files`` as bundles (``folder, bundle, files, content``) and their index below ``out_dir``.

    Returns the index: ``path, folder, bundle, offset, length, sha256``, the last being the
    digest of the file's bytes as found in the written bundle. A bundle holds at most
    ``bundle_bytes`` and one file, which must fit into a task's memory.
    """
    placed = place_files(files, bundle_bytes)
    entries = F.sort_array(F.collect_list(F.struct("offset", "path", "length"))).alias("files")
    content = F.expr("listagg(content) within group (order by offset)").alias("content")
    bundles = placed.join(files.select("path", "content"), "path").groupBy("folder", "bundle").agg(entries, content)
    bundles.write.parquet(f"{out_dir}/bundles")

    def described(file: Column) -> Column:
        part = F.substring("content", (file["offset"] + 1).cast("int"), file["length"].cast("int"))
        return F.struct(file["path"].alias("path"), file["offset"].alias("offset"), file["length"].alias("length"), F.sha2(part, 256).alias("sha256"))

    written = files.sparkSession.read.parquet(f"{out_dir}/bundles")
    index = written.select("folder", "bundle", F.explode(F.transform("files", described)).alias("file"))
    index.select("file.path", "folder", "bundle", "file.offset", "file.length", "file.sha256").write.parquet(f"{out_dir}/index")
    return files.sparkSession.read.parquet(f"{out_dir}/index")


def compact_landed_files(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Pack the visible, non-empty landed files of each folder into bundles; return their index."""
    files = visible_files(blobs(spark, tables), non_empty=True)
    return write_bundles(files, out_dir or new_run_dir(spark, "bundles"))


# DuckDB test SQL.
COMPACT_LANDED_FILES_SQL = """
WITH placed AS (
  SELECT path, regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) AS folder, length, content,
         CAST(sum(length) OVER (PARTITION BY regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) ORDER BY path) AS BIGINT) - length AS start
  FROM file_blobs WHERE length > 0 AND NOT regexp_matches(path, '(^|/)[_.]')
)
SELECT path, folder, start // 134217728 AS bundle,
       start - min(start) OVER (PARTITION BY folder, start // 134217728) AS "offset", length, sha256(content) AS sha256
FROM placed
"""
