"""Write and read WARC 1.1 archives using a DataFrame of record chunks.

Payloads are streamed between Spark and the archive as size-limited rows, numbered within each
record. Digests are updated incrementally, so neither side buffers a whole record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breedlens.functions.numbers import ceil_div
from breedlens.llm.batches import map_records, iter_records
from breedlens.llm.columns import document_key, fingerprint
from breedlens.llm.files import CorruptFileError, create_folder, open_file, publishing
from breedlens.operators.joins import lookup_join
from breedlens.runtime import materialize

CHUNK_BYTES = 2**20
ARCHIVE_BYTES = 2**30
CHUNK_SCHEMA = (
    "archive string, record_id string, chunk_no bigint, is_last boolean, data binary, "
    "bytes_so_far bigint, digest_so_far string, record_type string, url string, page_id bigint, "
    "refers_to bigint, declared_bytes bigint, declared_digest string"
)

# Extension fields, which the format allows and other readers ignore.
_PAGE_ID = "Page-ID"
_REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
_PAYLOAD_LENGTH = "Payload-Length"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NO_URL = "about:invalid"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_GZIP_LEVEL, _GZIP_FRAMING = 3, 31
_MAX_LINE_BYTES = 2**24


def _base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _build_record_header(fields: Mapping[str, object]) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode()


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url or _NO_URL)


def _build_capture_header(
    row: Mapping, folder: str, position: tuple, date: str
) -> bytes:
    """Build the WARC and HTTP headers of a response or revisit record."""
    http_header = _HTTP_HEADER % row["payload_bytes"]
    # Other tasks can derive the response's record ID only if its row has no duplicates.
    response_id = (
        _record_id(folder, date, row["content"]) if row["n_originals"] == 1 else None
    )
    record_id = None if row["revisit"] else response_id
    fields = {
        "WARC-Type": "revisit" if row["revisit"] else "response",
        "WARC-Record-ID": record_id or _record_id(date, position),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(row['sha1']))}",
        _PAGE_ID: row["page_id"],
        _PAYLOAD_LENGTH: row["payload_bytes"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if row["revisit"] else row["payload_bytes"]),
    }
    if row["revisit"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": response_id,
            "WARC-Refers-To-Target-URI": _target_uri(row["original_url"]),
            "WARC-Refers-To-Date": date,
            _REFERS_TO_PAGE_ID: row["original_id"],
        }
    return _build_record_header(fields) + http_header


def _write_gzip_member(archive: pa.NativeFile, parts: Iterable[bytes]) -> None:
    """Write one record as a separate gzip member, as archive indexers expect."""
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAMING)
    for part in chain(parts, [b"\r\n\r\n"]):
        archive.write(compressor.compress(part))
    archive.write(compressor.flush())


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches
) -> Iterator[dict]:
    chunks = iter_records(batches)
    partition_id = TaskContext.get().partitionId()
    for archive_no, initial_chunk in enumerate(chunks):
        path = f"{folder}/pages-{partition_id:06d}-{archive_no:04d}.warc.gz"
        with publishing(path) as archive:
            for n_records, first_chunk in enumerate(chain([initial_chunk], chunks), 1):
                header = _build_capture_header(
                    first_chunk, folder, (path, n_records), date
                )
                remaining = (
                    chunk["data"]
                    for chunk in islice(chunks, first_chunk["n_chunks"] - 1)
                )
                _write_gzip_member(
                    archive, chain([header, first_chunk["data"]], remaining)
                )
                if (n_bytes := archive.tell()) >= archive_bytes:
                    break
        yield {"archive": path, "n_records": n_records, "n_bytes": n_bytes}


def _mark_duplicate_payloads(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Flag captures that duplicate an earlier payload and attach the original's ID and URL."""
    capture_key = document_key(F.col("page_id"), F.col("url"))
    originals = (
        captures.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content", capture_key.alias("original"))
        .agg(F.count("*").alias("n_originals"))
        .groupBy("content")
        .agg(
            F.min(F.struct("original", "n_originals")).alias("first"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .select(
            "content",
            "first.n_originals",
            F.col("first.original.id").alias("original_id"),
            F.col("first.original.content").alias("original_url"),
        )
    )
    is_duplicate = capture_key != document_key(
        F.col("original_id"), F.col("original_url")
    )
    joined = lookup_join(captures, materialize(originals), "content", "left")
    return joined.withColumn("revisit", F.col("n_originals").isNotNull() & is_duplicate)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to a new ``folder`` and return one manifest row per archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The page with the smallest integer
    ``key`` becomes a response record; the others become revisits that reference it and store no
    payload. Null keys sort last, ties are broken by the smaller URL, and exact duplicates of a
    response's row are also written as responses.

    Null payloads are treated as empty, and large ones are written in chunks of ``chunk_bytes``. A
    null or empty URL is read back as null; spaces and control characters in URLs are
    percent-encoded. Other columns are ignored, and an empty DataFrame produces no archives.
    """
    folder = create_folder(pages.sparkSession, folder)
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col(key).cast("bigint").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        body.alias("data"),
        F.octet_length(body).alias("payload_bytes"),
        fingerprint(body).alias("content"),
    )
    n_bytes = F.when(F.col("revisit"), 0).otherwise(F.col("payload_bytes"))
    offset = F.col("chunk_no") * chunk_bytes
    chunks = (
        _mark_duplicate_payloads(captures, min_revisit_bytes)
        # Sort deterministically so a retried task writes the same records to the same archives.
        .sortWithinPartitions("page_id", "url", "content")
        .withColumn("sha1", F.sha1("data"))
        .withColumn(
            "n_chunks", F.greatest(ceil_div(n_bytes, chunk_bytes), F.lit(1)).cast("int")
        )
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
        .withColumn(
            "data",
            F.substring("data", offset + 1, F.least(n_bytes, F.lit(chunk_bytes))),
        )
    )
    write = partial(
        _write_archives, folder, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", archive_bytes
    )
    archives = map_records(
        chunks, write, "archive string, n_records bigint, n_bytes bigint"
    )
    return materialize(archives, f"{folder}/manifest")


def _read_fields(
    stream: BinaryIO, limit: float = float("inf")
) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or ``limit`` bytes and return ``(fields, bytes_read)``."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(min(limit - bytes_read, _MAX_LINE_BYTES)):
        bytes_read += len(line)
        if not (content := line.strip().decode(errors="replace")):
            break
        if line[0] in b" \t" and name:
            fields[name] += f" {content}"
        else:
            name, _, value = content.partition(":")
            fields[name := name.lower()] = value.lstrip(" \t")
    return fields, bytes_read


def _describe(fields: Mapping[str, str]) -> dict:
    def get_int_field(name: str) -> int | None:
        return int(fields[name.lower()]) if name.lower() in fields else None

    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    if len(digest) == 40:
        digest = _base32(bytes.fromhex(digest))
    url = fields.get("warc-target-uri", _NO_URL)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": None if url == _NO_URL else url,
        "page_id": get_int_field(_PAGE_ID),
        "refers_to": get_int_field(_REFERS_TO_PAGE_ID),
        "declared_bytes": get_int_field(_PAYLOAD_LENGTH),
        "declared_digest": digest if algorithm == "SHA1" else None,
    }


def _read_record(
    stream: BinaryIO, archive: str, chunk_bytes: int, verify: bool
) -> Iterator[dict]:
    fields, _ = _read_fields(stream)
    record = _describe(fields) | {"archive": archive}
    if not fields.get("content-length", "").isdigit():
        raise CorruptFileError(
            f"{archive}: record {record['record_id']} states no length"
        )
    size = int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        size -= _read_fields(stream, size)[1]
    digest, offset = hashlib.sha1(), 0
    for chunk_no in count():
        data = stream.read(read_size := min(chunk_bytes, size - offset))
        if len(data) < read_size:
            raise CorruptFileError(
                f"{archive}: record {record['record_id']} is cut off"
            )
        digest.update(data)
        offset += read_size
        progress = {"bytes_so_far": offset, "digest_so_far": _base32(digest.digest())}
        yield record | progress | {
            "chunk_no": chunk_no,
            "is_last": offset == size,
            "data": data,
        }
        if offset == size:
            break
    digest_ok = record["declared_digest"] in (None, progress["digest_so_far"])
    if verify and not digest_ok and record["record_type"] != "revisit":
        raise CorruptFileError(
            f"{archive}: record {record['record_id']} fails its digest"
        )


def _read_archives(chunk_bytes: int, verify: bool, batches) -> Iterator[dict]:
    for row in iter_records(batches):
        archive = row["path"]
        with open_file(archive) as file:
            stream = io.BufferedReader(
                gzip.open(file) if archive.endswith(".gz") else file
            )
            while line := stream.readline(_MAX_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, archive, chunk_bytes, verify)
                elif line.strip():
                    raise CorruptFileError(f"{archive}: {line[:40]!r} starts no record")


def read_warc(
    spark: SparkSession,
    folder: str,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    verify: bool = True,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder`` as ``CHUNK_SCHEMA`` rows.

    Every record has at least one row. ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) cover
    the stored payload up to the end of the chunk, excluding HTTP headers. The ``declared_*``
    columns hold the header values for the full payload. A truncated archive always fails the job;
    a digest mismatch fails it only when ``verify`` is enabled.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return map_records(
        files.select("path"), partial(_read_archives, chunk_bytes, verify), CHUNK_SCHEMA
    )
