"""Read and write WARC files (ISO 28500), streaming each file through a single task.

Tasks open the files through PyArrow, so folders may be local or on HDFS, S3, GCS or Azure.
"""

import gzip
import hashlib
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, substring_index, url_decode, zeroifnull

from dewline.llm.frames import map_partitions, sanitize_text

RECORD_SCHEMA = (
    "file STRING, offset BIGINT, length BIGINT, sha256 BINARY, readable BOOLEAN, "
    "record_type STRING, record_id STRING, target_uri STRING, block BINARY"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 16 * 1024
_BUFFER_BYTES = 4 * 1024 * 1024


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes


def write_warc(pages: DataFrame, folder: str, crawled_at: datetime) -> int:
    """Write each partition of ``url`` and ``html`` rows to a WARC file of resource records.

    Each row becomes a separately compressed record; a null URL or page is written as empty.
    Files are renamed into place only when complete, so task retries are safe. ``folder`` must be
    new or empty. Returns the number of records written.
    """
    file_system, path = resolve_file_system(folder)
    file_system.create_dir(path)
    if file_system.get_file_info(FileSelector(path)):
        raise FileExistsError(f"{folder} is not empty")
    sanitized = pages.select(
        sanitize_text("url").alias("url"), sanitize_text("html").alias("html")
    )
    date = crawled_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_counts = map_partitions(
        sanitized, partial(_write_file, folder, date), "records BIGINT"
    )
    return record_counts.agg(zeroifnull(F.sum("records"))).first()[0]


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file`` name and ``length`` of each ``.warc`` and ``.warc.gz`` file in a folder."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    name = replace(
        substring_index("_metadata.file_path", "/", -1), lit("+"), lit("%2B")
    )
    return files.select(url_decode(name).alias("file"), "length")


def read_warc(spark: SparkSession, folder: str, with_blocks: bool = True) -> DataFrame:
    """Read the WARC records in a folder, with their byte ranges and checksums of the stored bytes.

    Every byte of a file belongs to exactly one row. A corrupt range produces a row with
    ``readable`` set to false, and reading resumes at the next valid record. Missing header fields
    are null, and an empty file or folder produces no rows.
    """
    reader = partial(_read_files, folder, with_blocks)
    return map_partitions(
        list_warc_files(spark, folder).select("file"), reader, RECORD_SCHEMA
    )


def resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and path."""
    if folder.startswith("/"):
        return FileSystem.from_uri(folder)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@"))


def scan_records(
    stream: BinaryIO, compressed: bool
) -> Iterator[tuple[int, int, Record | None]]:
    """Yield ``(start, end, record)`` for each byte range; ``record`` is None for corrupt ranges."""
    read, marker = (
        (_read_gzip_member, _GZIP_MAGIC)
        if compressed
        else (_read_record, _RECORD_START)
    )
    size = stream.seek(0, io.SEEK_END)
    last_end = start = 0
    while start < size:
        stream.seek(start)
        record = read(stream, size)
        if record is None:
            start = _find_marker(stream, marker, start + 1, size)
            continue
        end = stream.tell()
        if last_end < start:
            yield last_end, start, None
        yield start, end, record
        last_end = start = end
    if last_end < size:
        yield last_end, size, None


def _read_record(stream: BinaryIO, size: int) -> Record | None:
    if not stream.readline(_CHUNK_BYTES).startswith(_RECORD_START):
        return None
    fields = {}
    while line := stream.readline(_BUFFER_BYTES).strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields.setdefault(name.lower(), value.strip())
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or int(length) > size - stream.tell():
        return None
    block = stream.read(int(length))
    return (
        Record(fields, block) if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None
    )


def _read_gzip_member(stream: BinaryIO, size: int) -> Record | None:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    buffer = io.BytesIO()
    try:
        while not decompressor.eof and stream.tell() < size:
            buffer.write(decompressor.decompress(stream.read(_CHUNK_BYTES)))
    except zlib.error:
        return None
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    decompressed_size = buffer.tell()
    buffer.seek(0)
    return _read_record(buffer, decompressed_size) if decompressor.eof else None


def _find_marker(stream: BinaryIO, marker: bytes, start: int, size: int) -> int:
    for offset in range(start, size, _CHUNK_BYTES):
        stream.seek(offset)
        if (index := stream.read(_CHUNK_BYTES + len(marker)).find(marker)) >= 0:
            return offset + index
    return size


def _hash_byte_range(stream: BinaryIO, start: int, end: int) -> bytes:
    digest = hashlib.sha256()
    stream.seek(start)
    for offset in range(start, end, _BUFFER_BYTES):
        digest.update(stream.read(min(_BUFFER_BYTES, end - offset)))
    return digest.digest()


def _read_files(
    folder: str, with_blocks: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    file_system, path = resolve_file_system(folder)
    rows, buffered_bytes = [], 0
    for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        file = file_system.open_input_file(posixpath.join(path, name))
        with io.BufferedReader(file, _BUFFER_BYTES) as stream:
            for start, end, record in scan_records(stream, name.endswith(".gz")):
                fields, block = record or ({}, None)
                metadata = (
                    name,
                    start,
                    end - start,
                    _hash_byte_range(stream, start, end),
                )
                header = [
                    fields.get(f"warc-{key}")
                    for key in ("type", "record-id", "target-uri")
                ]
                rows.append(
                    (
                        *metadata,
                        record is not None,
                        *header,
                        block if with_blocks else None,
                    )
                )
                if (buffered_bytes := buffered_bytes + end - start) >= _BUFFER_BYTES:
                    yield rows
                    rows, buffered_bytes = [], 0
    yield rows


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    file_system, path = resolve_file_system(folder)
    name = f"part-{task.partitionId():06}.warc.gz"
    temp_path = posixpath.join(path, f".{name}.{task.taskAttemptId()}.open")
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        for count, page in enumerate(chain([first_page], pages), 1):
            record = _build_resource_record(
                f"{date}/{name}/{count}", date, page["url"], page["html"]
            )
            stream.write(gzip.compress(record, compresslevel=1, mtime=0))
    file_system.move(temp_path, posixpath.join(path, name))
    yield [(count,)]


def _build_resource_record(record_key: str, date: str, url: str, html: str) -> bytes:
    block = html.encode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_key}/{url}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE
