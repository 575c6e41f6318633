import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from breedlens.llm import queries, tokenizing
from breedlens.llm.checksums import crc32c
from breedlens.llm.token_records import (
    read_token_index,
    read_token_records,
    write_token_records,
)
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    create_df,
    generate_text,
    read_stored_rows,
    add_conflicting_columns,
)


def bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (crc & 1) * 0x82F63B78
    return crc ^ 0xFFFFFFFF


def masked_crc32c(data: bytes) -> bytes:
    crc = bitwise_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def test_crc32c_matches_reference_implementation():
    payloads = [
        random.Random(n).randbytes(n) for n in (0, 1, 3, 59, 60, 61, 124, 1_000, 20_000)
    ]
    assert crc32c(payloads).tolist() == [
        bitwise_crc32c(payload) for payload in payloads
    ]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("aB`' \u00a0\u0301"), min_size=1, max_size=4))
def test_word_by_word_encoding_matches_whole_text_encoding(word_vocabulary, texts):
    encoder = tokenizing.encoder_for(Path(word_vocabulary).read_text(encoding="utf-8"))
    with patch.object(tokenizing, "_REMEMBERED_WORDS", 10):
        assert encoder.word_by_word(pa.array(texts)) == encoder.whole_texts(
            pa.array(texts)
        )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_edge_case_records_are_ordered_and_match_reference_tokenizer(
    spark, tmp_path, name, by_word
):
    output_dir = str(tmp_path / "token files")
    tokenizer_path = queries.get_tokenizer_path(f"{name}.json")
    docs = add_conflicting_columns(create_df(spark, EDGE_CASE_DOCS), "tie", "start")
    write_token_records(
        docs, output_dir, tokenizer_path, end_id=1, drops_white_space=by_word
    )
    records = read_token_records(spark, output_dir).toArrow().sort_by("start")
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_rows_equal(records.drop(["start"]), expected)
    doc_ids, start_offsets, sequences = records.to_pydict().values()
    assert doc_ids == [-8, 1, 2, 3, 4, 5, 6, 7, 7, 7, None, None]
    assert start_offsets == [0, *accumulate(map(len, sequences))][:-1]


@pytest.fixture
def folder(spark, tmp_path, word_vocabulary):
    docs = create_df(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(40)]
    )
    write_token_records(docs, str(tmp_path / "tokens"), word_vocabulary)
    return tmp_path / "tokens"


def test_shards_can_be_read_without_the_index(folder):
    data = b"".join(shard.read_bytes() for shard in sorted(folder.glob("*.tfrecord")))
    doc_ids = []
    while data:
        end = 12 + int.from_bytes(data[:8], "little")
        assert (data[8:12], data[end : end + 4]) == (
            masked_crc32c(data[:8]),
            masked_crc32c(data[12:end]),
        )
        doc_ids.append(int.from_bytes(data[14:22], "little"))
        data = data[end + 4 :]
    assert doc_ids == list(range(40))


def test_index_supports_shuffled_and_filtered_reads(spark, folder):
    def read_doc_ids(**options) -> list[int]:
        return [
            row.doc_id
            for row in read_token_records(spark, str(folder), **options).collect()
        ]

    shuffled = read_doc_ids(shuffle_seed=1)
    assert shuffled == read_doc_ids(shuffle_seed=1) != read_doc_ids(shuffle_seed=2)
    assert shuffled != sorted(shuffled) == list(range(40))
    assert read_doc_ids(
        index=read_token_index(spark, str(folder)).filter("doc_id IN (3, 30)")
    ) == [3, 30]


def test_corrupted_shard_raises_checksum_error(spark, folder):
    shard = min(folder.glob("*.tfrecord"))
    corrupted = bytearray(shard.read_bytes())
    corrupted[23] ^= 1
    shard.write_bytes(corrupted)
    with pytest.raises(PythonException, match="checksum"):
        read_token_records(spark, str(folder)).collect()


def test_empty_table_round_trips(spark, tmp_path, word_vocabulary):
    write_token_records(create_df(spark, []), str(tmp_path / "none"), word_vocabulary)
    assert read_token_records(spark, str(tmp_path / "none")).collect() == []


def test_token_records_query_matches_reference_across_shards(
    spark, tiny_dir, word_vocabulary, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    encode = Tokenizer.from_file(word_vocabulary).encode
    start = 0
    expected = []
    for doc_id, text in sorted(
        read_stored_rows(tiny_dir, "documents", "doc_id", "text")
    ):
        ids = [*encode(text, add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows_equal(queries.token_records(spark, tiny_dir), expected)
