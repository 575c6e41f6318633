"""Store token sequences as length-delimited binary records, with an index for random access.

Records use TFRecord framing, and all numbers are little-endian::

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload

A payload contains the token id width (one byte), a has-key flag (one byte), the document key
(int64) and the token ids. Two Parquet tables are stored alongside the shards: ``offsets`` has one
row per record, and ``shards``, written last, has one row per file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breedlens.llm.batches import SLICE_BYTES, map_records, iter_records, iter_slices
from breedlens.llm.checksums import masked_crc32c
from breedlens.llm.columns import null_to_empty
from breedlens.llm.files import CorruptFileError, create_folder, open_file, publishing
from breedlens.llm.tokenizing import encoder_for
from breedlens.operators.joins import lookup_join
from breedlens.runtime import materialize
from breedlens.sources import storage

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<B?q")
_PAYLOAD_SLICE = slice(_LENGTH.size + _CHECKSUM.size, -_CHECKSUM.size)
_INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, n_bytes bigint, start bigint, n_tokens bigint"


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/tokens-{shard:07d}.tfrecord"


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Frame each payload as a TFRecord, adding its length prefix and checksums."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    checksums = (
        map(_CHECKSUM.pack, masked_crc32c(parts)) for parts in (lengths, payloads)
    )
    return [
        length + length_crc + payload + payload_crc
        for length, payload, length_crc, payload_crc in zip(
            lengths, payloads, *checksums
        )
    ]


def _encode(
    definition: str, end_id: int | None, by_word: bool, batches
) -> Iterator[tuple]:
    """Yield (key, token count, framed record) for each document."""
    encoder = encoder_for(definition)
    encode = encoder.word_by_word if by_word else encoder.whole_texts
    width = encoder.id_type.itemsize
    end_token = b"" if end_id is None else end_id.to_bytes(width, "little")
    for batch in batches:
        for part in iter_slices(batch["text"]):
            keys = batch["doc_id"][part].tolist()
            sequences = [ids + end_token for ids in encode(batch["text"][part])]
            headers = (
                _PAYLOAD_HEAD.pack(width, key is not None, key or 0) for key in keys
            )
            records = frame_records(
                [header + ids for header, ids in zip(headers, sequences)]
            )
            yield from zip(keys, (len(ids) // width for ids in sequences), records)


def _write_shard(folder: str, documents: Iterator[tuple]) -> Iterator[dict]:
    if (first := next(documents, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    offset = 0
    start = 0
    with publishing(_shard_path(folder, shard)) as file:
        for key, n_tokens, record in chain([first], documents):
            file.write(record)
            sizes = {"n_bytes": len(record), "n_tokens": n_tokens}
            yield {
                "doc_id": key,
                "shard": shard,
                "offset": offset,
                "start": start,
            } | sizes
            offset, start = offset + len(record), start + n_tokens


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int | None = None,
    drops_white_space: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text, append ``end_id`` and write records in ascending integer ``key`` order.

    ``folder`` must be new. Set ``drops_white_space`` if no token in the vocabulary contains or
    spans whitespace: each distinct word is then encoded once, which is several times faster.
    Task retries are idempotent, writing the same bytes to the same path.

    Null texts are treated as empty, and long texts are never truncated. Null keys sort last, a hash
    of the text breaks ties, and duplicate rows each get a record. Other columns are ignored, and
    empty input produces an empty index.
    """
    folder = create_folder(docs.sparkSession, folder)
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("tie")]
    texts = docs.select(
        F.col(key).cast("bigint").alias("doc_id"),
        F.make_valid_utf8(null_to_empty(text)).alias("text"),
        F.xxhash64(text).alias("tie"),
    )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = partial(_encode, definition, end_id, drops_white_space)
    offsets = map_records(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        lambda batches: _write_shard(folder, encode(batches)),
        _INDEX_SCHEMA,
    )
    shard_sizes = (
        materialize(offsets, f"{folder}/offsets")
        .groupBy("shard")
        .agg(F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens"))
    )
    tokens_before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.withColumn("tokens_before", tokens_before).write.parquet(
        f"{folder}/shards"
    )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's location, with ``start`` as its token offset across all shards."""
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "tokens_before")
    offsets = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/offsets")
    index = lookup_join(offsets, shards, "shard", "inner")
    return index.withColumn("start", F.col("start") + F.col("tokens_before")).drop(
        "tokens_before"
    )


def _batch_index_entries(entries: Iterator[dict]) -> Iterator[list[dict]]:
    """Group consecutive index entries into batches of about ``SLICE_BYTES`` of record data."""
    batch, size = [], 0
    for entry in entries:
        batch.append(entry)
        if (size := size + entry["n_bytes"]) >= SLICE_BYTES:
            yield batch
            batch, size = [], 0
    yield batch


def _read_records(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    location = itemgetter("shard", "offset")
    for entries in _batch_index_entries(iter_records(batches)):
        records = {}
        for shard, group in groupby(sorted(entries, key=location), itemgetter("shard")):
            with open_file(_shard_path(folder, shard)) as file:
                records |= {
                    location(e): file.read_at(e["n_bytes"], e["offset"]) for e in group
                }
        payloads = [records[location(entry)][_PAYLOAD_SLICE] for entry in entries]
        for entry, payload, expected in zip(entries, payloads, frame_records(payloads)):
            if records[location(entry)] != expected:
                path = _shard_path(folder, entry["shard"])
                raise CorruptFileError(
                    f"{path}: wrong checksum at offset {entry['offset']}"
                )
            width, has_key, key = _PAYLOAD_HEAD.unpack_from(payload)
            ids = np.frombuffer(
                payload, f"<u{width}", offset=_PAYLOAD_HEAD.size
            ).astype("<i4")
            ids = ids.tobytes() if packed else ids
            yield {
                "doc_id": key if has_key else None,
                "start": entry["start"],
                "token_ids": ids,
            }


def read_token_records(
    spark: SparkSession,
    folder: str,
    *,
    index: DataFrame | None = None,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``token_ids`` for the records in ``index`` (default: all).

    Set ``shuffle_seed`` to read in a reproducible random order; only the index is shuffled.
    ``packed`` returns the ids as little-endian int32 bytes instead of an array. A length or
    checksum mismatch in any record fails the job.
    """
    index = read_token_index(spark, folder) if index is None else index
    sort_keys = [F.col("shard"), F.col("offset")]
    if shuffle_seed is not None:
        sort_keys.insert(0, F.xxhash64(F.lit(shuffle_seed), "doc_id", "start"))
    # Index rows are much smaller than their records, so base the task count on the shard count.
    n_tasks = max(spark.read.parquet(f"{folder}/shards").count(), 1)
    entries = index.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    read = partial(_read_records, storage.qualify_path(spark, folder), packed)
    schema = (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )
    return map_records(
        entries.select("shard", "offset", "n_bytes", "start"), read, schema
    )
