"""Jobs over landed files (the ``file_blobs`` table: one row per file, hidden and
empty files included). A file is visible unless a path segment starts with
``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyring.session import table
from tallyring.sources import files as fs


def blobs(spark: SparkSession, tables: str) -> DataFrame:
    """The landed files table with its four columns."""
    return table(spark, tables, "file_blobs").select(*fs.FILE_COLUMNS)


def file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """``path, length, hidden, gzip, bom, valid_utf8, line_breaks`` for every file."""
    return fs.file_traits(blobs(spark, tables))


def land_and_read_files(spark: SparkSession, tables: str) -> DataFrame:
    """``path, length, text`` for every visible non-empty file, decoded as UTF-8."""
    return fs.files_as_text(fs.visible_files(blobs(spark, tables), non_empty=True))


def run_land_and_read_files(spark: SparkSession, tables: str, dest: str) -> DataFrame:
    """Land the visible non-empty files byte for byte at ``dest``, then read them back as text."""
    fs.land_files(fs.visible_files(blobs(spark, tables), non_empty=True), dest)
    return fs.files_as_text(spark.read.parquet(dest))


def split_file_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``path, line_no, value`` for the lines of every visible file."""
    return fs.split_file_lines(fs.visible_files(blobs(spark, tables)))


def decode_gbk_files(spark: SparkSession, tables: str) -> DataFrame:
    """``path, text`` of the visible ``.gbk.txt`` files decoded as GBK."""
    return fs.decode_gbk_files(fs.visible_files(blobs(spark, tables)))
