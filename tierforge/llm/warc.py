"""Write and scan WARC files (ISO 28500).

Tasks stream files one record at a time, so file size is not limited by memory. Folder paths must resolve to
the same location in both Spark and PyArrow.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierforge.functions.names import column
from tierforge.llm.batches import iter_bytes
from tierforge.sources.files import Folder
from tierforge.sources.scratch import stage

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

READ_BYTES = 2**13
BUFFER_BYTES = 2**20
MAX_HEADER_BYTES = 2**16
ROWS_PER_BATCH = 4096

_LOCATION_FIELDS = {
    "file": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "uri": pa.string(),
}
_INDEX_SCHEMA = pa.schema(_LOCATION_FIELDS)
_SCAN_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, "intact": pa.bool_(), "digest": pa.binary()}
)


def write_warc(
    df: DataFrame,
    folder: str,
    uri: str = "url",
    payload: str = "text",
    content_type: str = "text/plain; charset=utf-8",
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    compression_level: int = 1,
) -> DataFrame:
    """Write each row as a gzipped resource record and return an index of ``file``, ``offset``, ``length``, ``uri``.

    The folder must be new or empty. Null payloads and URIs are written as empty values, and rows are not
    deduplicated. Each file is written atomically, and task retries produce the same file names and contents.
    """
    output_folder = Folder(df.sparkSession, folder)
    if output_folder.entries():
        raise FileExistsError(f"{folder} is not empty")
    output_folder.create()
    warc_date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    shared_headers = {
        "WARC-Type": "resource",
        "WARC-Date": warc_date,
        "Content-Type": content_type,
    }
    write_partition = partial(
        _write_files,
        folder=folder,
        shared_headers=shared_headers,
        file_bytes=file_bytes,
        level=compression_level,
    )
    records_df = df.select(column(uri).alias("uri"), column(payload).alias("payload"))
    records_df = records_df.sortWithinPartitions("uri", "payload")
    return stage(
        records_df.mapInArrow(
            lambda batches: _batched(write_partition(batches), _INDEX_SCHEMA),
            from_arrow_schema(_INDEX_SCHEMA),
        )
    )


def scan_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the ``.warc`` and ``.warc.gz`` files under a folder and return one row per record, covering every byte.

    ``digest`` is the SHA-256 of the raw bytes on disk. If a record is unreadable or fails its checksum or block
    digest, the bytes up to the next record are reported as a row with ``intact`` false and a null ``uri``.
    """
    files_df = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    file_names_df = files_df.select(
        F.substr("path", F.lit(len(Folder(spark, folder).qualified()) + 2)).alias(
            "file"
        )
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = (name for batch in batches for name in batch["file"].to_pylist())
        return _batched(
            (record for name in file_names for record in _scan_file(folder, name)),
            _SCAN_SCHEMA,
        )

    return file_names_df.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    shared_headers: dict[str, str],
    file_bytes: int,
    level: int,
) -> Iterator[tuple]:
    fs, root = FileSystem.from_uri(folder)
    rows = (
        row
        for batch in batches
        for row in zip(iter_bytes(batch["uri"]), iter_bytes(batch["payload"]))
    )
    for file_index, first_row in zip(count(), rows):
        file_name = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        offset = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            for raw_uri, payload in chain([first_row], rows):
                uri = quote(raw_uri, URI_PUNCTUATION)
                record_id = uuid.uuid5(
                    uuid.NAMESPACE_URL,
                    f"{uri} {shared_headers['WARC-Date']} {file_name} {offset}",
                )
                headers = {
                    **shared_headers,
                    "WARC-Record-ID": f"<{record_id.urn}>",
                    "WARC-Target-URI": uri,
                }
                length = stream.write(
                    zlib.compress(
                        _serialize_record(headers, payload), level, GZIP_FORMAT
                    )
                )
                yield file_name, offset, length, uri
                offset += length
                if offset >= file_bytes:
                    break
        fs.move(temp_path, f"{root}/{file_name}")


def _serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in all_headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def _scan_file(folder: str, file_name: str) -> Iterator[tuple]:
    fs, root = FileSystem.from_uri(folder)
    read_record, magic = (
        (_read_gzipped, GZIP_MAGIC)
        if file_name.endswith(".gz")
        else (_read_plain, WARC_MAGIC)
    )
    with fs.open_input_file(f"{root}/{file_name}") as source:
        stream, offset, file_size = (
            io.BufferedReader(source, BUFFER_BYTES),
            0,
            source.size(),
        )
        while offset < file_size:
            stream.seek(offset)
            try:
                raw, record = read_record(stream, file_size - offset)
                result = (
                    len(raw),
                    _parse_and_verify_headers(record).get("warc-target-uri"),
                    True,
                    hashlib.sha256(raw),
                )
            except (ValueError, zlib.error):
                length = (
                    _find_magic_offset(stream, magic, offset + 1, file_size) - offset
                )
                result = length, None, False, _hash_range(stream, offset, length)
            length, uri, is_intact, digest = result
            yield file_name, offset, length, uri, is_intact, digest.digest()
            offset += length


def _read_gzipped(stream: io.BufferedReader, available: int) -> tuple[bytes, bytes]:
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    compressed = bytearray()
    record = bytearray()
    while not decompressor.eof:
        chunk = stream.read(min(READ_BYTES, available - len(compressed)))
        if not chunk:
            raise ValueError("the file ends inside a record")
        compressed += chunk
        record += decompressor.decompress(chunk)
    return compressed[: len(compressed) - len(decompressor.unused_data)], record


def _read_plain(stream: io.BufferedReader, available: int) -> tuple[bytes, bytes]:
    header_bytes = b""
    while not header_bytes.endswith(BLANK_LINE) and (
        line := stream.readline(MAX_HEADER_BYTES - len(header_bytes))
    ):
        header_bytes += line
    remaining_length = int(
        _parse_headers(header_bytes).get("content-length", "")
    ) + len(BLANK_LINE)
    if not 0 < remaining_length <= available - len(header_bytes):
        raise ValueError("the file ends inside a record")
    record = header_bytes + stream.read(remaining_length)
    return record, record


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    if not header_bytes.startswith(WARC_MAGIC):
        raise ValueError("no record starts here")
    fields = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}


def _parse_and_verify_headers(record: bytes) -> dict[str, str]:
    header_bytes, _, body = record.partition(BLANK_LINE)
    headers = _parse_headers(header_bytes)
    block = body[: -len(BLANK_LINE)]
    if len(block) != int(headers.get("content-length", "")) or not body.endswith(
        BLANK_LINE
    ):
        raise ValueError("the block has the wrong length")
    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().rstrip("=").partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest != digest.hex() and expected_digest != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ValueError("the block has the wrong digest")
    return headers


def _find_magic_offset(
    stream: io.BufferedReader, magic: bytes, start: int, file_size: int
) -> int:
    """Return the offset of the next occurrence of ``magic``, or the file size if there is none."""
    for offset in range(start, file_size, READ_BYTES):
        stream.seek(offset)
        if (position := stream.read(READ_BYTES + len(magic)).find(magic)) >= 0:
            return offset + position
    return file_size


def _hash_range(stream: io.BufferedReader, offset: int, length: int):
    digest = hashlib.sha256()
    stream.seek(offset)
    for bytes_read in range(0, length, BUFFER_BYTES):
        digest.update(stream.read(min(BUFFER_BYTES, length - bytes_read)))
    return digest


def _batched(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
