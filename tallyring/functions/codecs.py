"""Byte and text codecs as Column expressions.

UTF-8 work stays in Spark built-ins. Two codecs Spark SQL does not offer without
changing session settings, gzip inflation and GBK decoding, are vectorized
pandas UDFs that handle one whole file value per row.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(b: Column | str) -> Column:
    """Bytes to text as UTF-8, each malformed sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(b).cast("string"))


def is_valid_utf8(b: Column | str) -> Column:
    """Whether bytes are well-formed UTF-8 (empty is valid; NULL gives NULL)."""
    return F.is_valid_utf8(_col(b).cast("string"))


def encode_utf8(c: Column | str) -> Column:
    """A value's text form as UTF-8 bytes."""
    return F.encode(_col(c).cast("string"), "UTF-8")


@pandas_udf(BinaryType())
def gunzip(blobs: pd.Series) -> pd.Series:
    """Inflate gzip bytes (all members); NULL stays NULL. Corrupt input raises."""
    return blobs.map(lambda b: None if b is None else gzip.decompress(b))


def _inflate_members(blob: bytes) -> bytes:
    """Every byte that decodes before the damage, over all gzip members; bytes that are
    not gzip at all are returned as they are."""
    parts, rest = [], bytes(blob)
    while rest:
        member = zlib.decompressobj(wbits=31)
        try:
            for start in range(0, len(rest), 256):  # small steps keep what precedes an error
                parts.append(member.decompress(rest[start : start + 256]))
                if member.eof:
                    break
            parts.append(member.flush())
        except zlib.error:
            break
        rest = (member.unused_data + rest[start + 256 :]).lstrip(b"\0") if member.eof else b""
    return b"".join(parts) or (bytes(blob) if not bytes(blob).startswith(b"\x1f\x8b") else b"")


@pandas_udf(BinaryType())
def gunzip_lenient(blobs: pd.Series) -> pd.Series:
    """Inflate gzip bytes, keeping whatever decodes before any corruption."""

    def inflate(b):
        if b is None:
            return None
        try:
            return gzip.decompress(b)
        except (OSError, EOFError, zlib.error):
            return _inflate_members(b)

    return blobs.map(inflate)


@pandas_udf(StringType())
def decode_gbk(blobs: pd.Series) -> pd.Series:
    """Bytes to text as GBK, each undecodable sequence replaced by U+FFFD."""
    return blobs.map(lambda b: None if b is None else bytes(b).decode("gbk", errors="replace"))
