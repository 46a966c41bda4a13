"""WARC archives: written whole, normalised to one gzip member per record, read by offset.

``write_archives`` stores pages as Spark writes text: each file is one gzip stream, which
can only be read from its start. ``normalise`` inflates such a stream once and rewrites every
record as a gzip member of its own, with an index of offsets beside the archives, so that
``read_records`` can start anywhere.

Of records with equal payloads, the one with the greatest id is a ``response``; the others
are ``revisit`` records, which name it and store no payload. Null payloads are empty. Rows
that repeat the greatest id are responses too; a null id refers but is never referred to,
unless all are null: then all are responses. An empty table gives no records. Other columns
are ignored. Normalising holds a megabyte of a record at a time, reading one whole record.

Archives are read and written by tasks through ``pyarrow.fs``, which must know the file
system. A task that is repeated writes a file of another name, and the index names only the
files of tasks that finished.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import unquote_plus

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.llm.joins import lookup
from tallyring.session import new_run_dir, table

RECORDS_PER_ARCHIVE = 50_000
READ_BYTES = 64_000_000  # compressed bytes that a reading task gets
CHUNK = 1_000_000
END = "\r\n\r\n"  # closes the header block and the record
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "archive string, offset long, length long, record_id string, record_type string"
RECORDS = (
    "record_id string, record_type string, refers_to string, url string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each five hex digits are four base-32 digits."""
    digits = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``refers_to`` (null for responses) to ``id, url, payload`` rows."""
    pages = pages.withColumn("digest", base32_sha1(F.col("payload")))
    shared = pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
    shared = shared.agg(F.max("id").alias("newest"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    newest = F.when(~F.col("id").eqNullSafe(F.col("newest")), F.col("newest"))
    return lookup(pages, shared, ["digest"]).withColumn("refers_to", newest).drop("newest")


def _record_name(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.url_encode(record_id.cast("string")), F.lit(">"))


def _record(date: Column) -> Column:
    """The text of a record, up to the blank lines that close it."""
    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.coalesce(_record_name(F.col("id")), F.lit("<urn:unnamed>")),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": _record_name(F.col("refers_to")),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), block)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_bytes: int = 0, records: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write every page as a record of an archive in ``folder``, each archive being one gzip stream.

    Payloads of fewer than ``least_bytes`` bytes are always stored.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    now = pages.sparkSession.range(1).select(F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    texts = with_revisits(pages, least_bytes).select(_record(F.lit(now)).alias("value"))
    # The blank lines that close a record are the line ends of this text.
    texts.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records).text(folder)


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a file that Spark names."""
    scheme, _, rest = uri.partition(":")
    host, slash, path = rest[2:].partition("/") if rest.startswith("//") else ("", "/", rest.lstrip("/"))
    system, root = fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{host}/")
    return system, f"{root.rstrip('/')}{slash}{path}"


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[bytes, bytes]] | None:
    """The next record's header block and its fields, or None at the end."""
    lines = [stream.readline()]
    if not lines[0]:
        return None
    if not lines[0].startswith(b"WARC/"):
        raise ValueError(f"no record starts with {lines[0][:40]!r}")
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    fields = (line.rstrip(b"\r\n").partition(b":") for line in lines[1:-1])
    return b"".join(lines), {name.lower(): value[1:] if value[:1] == b" " else value for name, _, value in fields}


def _members(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int, str, str]]:
    """Copy each record of a gzip stream to a member of its own: offset, length, id and type."""
    offset = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while (header := _read_header(stream)) is not None:
            head, fields = header
            packer = zlib.compressobj(wbits=31)
            packed = target.write(packer.compress(head))
            left = int(fields[b"content-length"]) + len(END)
            while left:
                part = stream.read(min(left, CHUNK))
                if not part:
                    raise ValueError("the archive ends within a record")
                left -= len(part)
                packed += target.write(packer.compress(part))
            packed += target.write(packer.flush())
            yield offset, packed, fields[b"warc-record-id"].decode(), fields[b"warc-type"].decode()
            offset += packed


def normalise(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Rewrite all archives in ``source`` below ``dest``, with one gzip member per record.

    Returns the index that is stored beside them: ``archive, offset, length, record_id,
    record_type``. A ``dest`` without a scheme lies on the file system of ``source``. A
    damaged archive stops the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
            system, path = _located(uri)
            folder = dest if "://" in dest or dest.startswith("file:") else f"{uri[: uri.index(path)]}{dest}"
            archive = f"{folder}/archives/{path.rsplit('/', 1)[1].split('.')[0]}-{uuid.uuid4().hex}.warc.gz"
            into, name = _located(archive)
            into.create_dir(name.rsplit("/", 1)[0], recursive=True)
            rows: list[tuple] = []
            with system.open_input_file(path) as stream, into.open_output_stream(name, compression=None) as target:
                for member in _members(stream, target):
                    rows.append((archive, *member))
            columns = [pa.array(part) for part in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["archive", "offset", "length", "record_id", "record_type"])

    files = spark.read.format("binaryFile").load(source).select("path")
    files.repartition(max(files.count(), 1), "path").mapInArrow(run, INDEX).write.parquet(f"{dest}/index")
    return spark.read.parquet(f"{dest}/index")


def _record_id(name: bytes | None) -> str | None:
    prefix = b"<urn:record:"
    return unquote_plus(name[len(prefix) : -1].decode()) if name and name.startswith(prefix) else None


def _parse(member: bytes) -> tuple:
    """The columns of RECORDS from one gzip member."""
    head, _, block = gzip.decompress(member).partition(END.encode())
    lines = (line.partition(b": ") for line in head.split(b"\r\n")[1:])
    fields = {name.lower(): value for name, _, value in lines}
    http, _, payload = block[: int(fields[b"content-length"])].partition(END.encode())
    kind, digest = fields[b"warc-type"].decode(), fields[b"warc-payload-digest"].decode().removeprefix("sha1:")
    if kind == "revisit":
        payload, size = None, int(http.lower().split(b"content-length: ")[1].split(b"\r\n")[0])
    else:
        size = len(payload)
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {fields[b'warc-record-id']!r} differs from its digest")
    url = fields.get(b"warc-target-uri")
    names = _record_id(fields[b"warc-record-id"]), kind, _record_id(fields.get(b"warc-refers-to"))
    return *names, url.decode() if url is not None else None, size, digest, payload


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The response and revisit records that an index lists, with the columns of RECORDS.

    Payloads are checked against their digests; without ``payloads`` they are then left out.
    """
    schema = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    names = [part.split(" ")[0] for part in schema.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[part.split(" ")[1]] for part in schema.split(", ")]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(part, kind) for part, kind in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream, rows, held = None, None, [], 0
        for batch in batches:
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if archive != opened:
                    system, path = _located(archive)
                    opened, stream = archive, system.open_input_file(path)
                stream.seek(offset)
                rows.append(_parse(stream.read(length))[: len(names)])
                held += 200 + (len(rows[-1][-1] or b"") if payloads else 0)
                if held > 4 * CHUNK:
                    yield pack(rows)
                    rows, held = [], 0
        if rows:
            yield pack(rows)

    spark = index.sparkSession
    places = index.where(F.col("record_type").isin("response", "revisit")).select("archive", "offset", "length")
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(size // READ_BYTES + 1, spark.sparkContext.defaultParallelism)
    # Members can be read from any place on, and so a long archive spreads over many tasks.
    block = F.expr(f"offset div {max(size // tasks, 1)}")
    places = places.repartition(tasks, "archive", block).sortWithinPartitions("archive", "offset")
    return places.mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from normalised archives."""
    path = new_run_dir(spark, "crawl")
    write_archives(table(spark, tables_dir, "pages"), f"{path}/streams")
    records = read_records(normalise(spark, f"{path}/streams", f"{path}/normalised"), payloads=False)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
