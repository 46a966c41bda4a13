"""Landed files: whole files as rows (``path, modification_time, length, content``).

Files are read with Spark's ``binaryFile`` source (which cannot split a file and
stops at 2 GB per file, so very large text belongs in :func:`read_lines`).
Everything after the read is built-in expressions, except gzip inflation and
GBK decoding, which are vectorized pandas UDFs applied only to the rows that
need them.
"""

from __future__ import annotations

import re


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.functions.codecs import decode_gbk, decode_utf8, gunzip_lenient, is_valid_utf8
from tallyring.functions.text import physical_lines, strip_leading_bom

FILE_COLUMNS = ["path", "modification_time", "length", "content"]
# A path segment that starts with '_' or '.' marks a hidden or marker file.
HIDDEN_SEGMENT = "(^|/)[_.]"


def read_binary_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Whole files under ``path`` as ``path, modification_time, length, content``."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(path)
    return df.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def ingest_files(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Land every visible file under ``src`` byte for byte as a table at ``dest``
    (fails if ``dest`` exists) and return the landed table."""
    land_files(visible_files(read_binary_files(spark, src), below=src), dest)
    return spark.read.parquet(dest)


def read_files(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """``path, length, text``: each visible file's whole contents as text.

    UTF-8 and GBK replace each malformed sequence with U+FFFD; other charsets
    Spark knows (ISO-8859-1, UTF-16 and so on) use Spark's ``decode``.
    """
    files = visible_files(read_binary_files(spark, path), below=path)
    name = charset.upper().replace("_", "-")
    if name in ("UTF-8", "UTF8"):
        text = decode_utf8("content")
    elif name == "GBK":
        text = decode_gbk("content")
    else:
        text = F.decode("content", charset)
    return files.select("path", "length", text.alias("text"))


def is_hidden(path: Column | str) -> Column:
    """True when a path segment starts with ``_`` or ``.``."""
    p = F.col(path) if isinstance(path, str) else path
    return p.rlike(HIDDEN_SEGMENT)


def visible_files(files: DataFrame, non_empty: bool = False, below: str | None = None) -> DataFrame:
    """Files that are not hidden, optionally only non-empty ones.

    With ``below``, the folder, file or glob that was read, only names under its fixed part
    can hide a file, or the file's own name if it was named in full.
    """
    path = F.col("path")
    if below:
        named = re.sub(r"\A[\w+.-]+:(//[^/]*)?", "", below).rstrip("/")
        fixed = re.match(r"(.*)/[^/]*[*?{\[]|(.*)", named)  # up to the segment with the first wildcard
        folder = F.lit(next(part for part in fixed.groups() if part is not None) + "/")
        at = F.instr(path, folder)
        within = F.substring(path, at + F.length(folder), F.length(path))
        own_name = F.when(path.endswith(named), F.substring_index(path, "/", -1))
        path = F.when(at > 0, within).otherwise(F.coalesce(own_name, path))
    out = files.filter(~is_hidden(path))
    return out.filter(F.col("length") > 0) if non_empty else out


def land_files(files: DataFrame, dest: str) -> None:
    """Store files byte for byte as a Parquet table (fails if ``dest`` exists)."""
    files.select(*FILE_COLUMNS).write.mode("errorifexists").parquet(dest)


def files_as_text(files: DataFrame) -> DataFrame:
    """``path, length, text``: whole contents decoded as UTF-8 (U+FFFD for malformed bytes)."""
    return files.select("path", "length", decode_utf8("content").alias("text"))


def inflate_gz(files: DataFrame) -> DataFrame:
    """Gunzip the content of files whose path ends in ``.gz``; others pass through.

    The UDF only sees ``.gz`` rows: the two halves are processed apart and unioned.
    """
    gz = F.col("path").endswith(".gz")
    inflated = files.filter(gz).withColumn("content", gunzip_lenient("content"))
    return inflated.unionByName(files.filter(~gz))


def split_file_lines(files: DataFrame) -> DataFrame:
    """``path, line_no, value``: lines as a line reader yields them.

    A leading BOM is dropped, bytes decode as UTF-8 with U+FFFD, lines end at
    LF, CR or CRLF, a terminator at the very end adds no line, and an empty
    file gives none.
    """
    text = inflate_gz(files).select("path", strip_leading_bom(decode_utf8("content")).alias("text"))
    lines = text.filter(F.col("text") != "").select(
        "path", F.posexplode(physical_lines("text")).alias("pos", "value")
    )
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def _hex_prefix(content: Column, n: int) -> Column:
    return F.hex(F.substring(content, 1, n))


def _count_bytes(s: Column, needle: str) -> Column:
    return F.octet_length(s) - F.octet_length(F.replace(s, F.lit(needle), F.lit("")))


def file_traits(files: DataFrame) -> DataFrame:
    """``path, length, hidden, gzip, bom, valid_utf8, line_breaks`` for every file.

    Line breaks count LF bytes plus CR bytes not followed by LF, on the raw
    bytes (CR and LF never occur inside a multi-byte UTF-8 sequence, so the
    byte-wise string functions count them exactly even in invalid text).
    """
    raw = F.col("content").cast("string")
    lf = _count_bytes(raw, "\n")
    cr = _count_bytes(raw, "\r")
    crlf = _count_bytes(raw, "\r\n") / 2
    return files.select(
        "path",
        "length",
        is_hidden("path").alias("hidden"),
        (_hex_prefix(F.col("content"), 2) == "1F8B").alias("gzip"),
        (_hex_prefix(F.col("content"), 3) == "EFBBBF").alias("bom"),
        is_valid_utf8("content").alias("valid_utf8"),
        (lf + cr - crlf).cast("bigint").alias("line_breaks"),
    )


def decode_gbk_files(files: DataFrame) -> DataFrame:
    """``path, text`` of ``.gbk.txt`` files decoded as GBK (U+FFFD for bad sequences)."""
    gbk = files.filter(F.col("path").endswith(".gbk.txt"))
    return gbk.select("path", decode_gbk("content").alias("text"))
