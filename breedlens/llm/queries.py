"""Queries that apply each text operator to a full table. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breedlens.llm.chats import format_chats
from breedlens.llm.contamination import mark_contamination
from breedlens.llm.extraction import extract_main_text
from breedlens.llm.licenses import scan_licenses
from breedlens.llm.line_chunks import remove_repeated_chunks
from breedlens.llm.near_duplicates import cluster_near_duplicates
from breedlens.llm.pieces import encode_pieces
from breedlens.llm.quality import score_quality, measure_quality
from breedlens.llm.sketches import SimilarityConfig
from breedlens.llm.token_records import read_token_records, write_token_records
from breedlens.llm.warc import read_warc, write_warc
from breedlens.runtime import new_temp_path
from breedlens.sources.inputs import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a subword segmentation of each document and check that it decodes losslessly."""
    encoded_df = encode_pieces(
        _read_texts(spark, data_dir), get_tokenizer_path(PIECE_MODEL), verify=True
    )
    n_pieces = F.array_size("piece_ids").cast("bigint").alias("n_pieces")
    return encoded_df.select("doc_id", "piece_ids", n_pieces, "lossless")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    folder = new_temp_path(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), folder)
    is_revisit = F.col("record_type") == "revisit"

    def get_payload_field(field: str) -> Column:
        declared = F.col(f"declared_{field}")
        computed = F.col(f"{field}_so_far")
        return (
            F.when(is_revisit, declared).otherwise(computed).alias(f"payload_{field}")
        )

    records = read_warc(spark, folder).filter("is_last")
    return records.select(
        "page_id",
        get_payload_field("bytes"),
        get_payload_field("digest"),
        "record_type",
        "refers_to",
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * n + 1:5 * n + 5])::INT + 1]
           FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM first_id, 'response', 'revisit') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that appear earlier in the corpus."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return mark_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("hit_items").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
    ]) AS wording
    FROM items WHERE width > 0
),
places AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place, unnest([
        array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
    ]) AS wording
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
        FROM places JOIN windows USING (wording)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 85% Jaccard similarity on 3-word shingles."""
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids as a binary record, then read it back and verify it."""
    folder = new_temp_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_VOCABULARY)
    docs = _read_texts(spark, data_dir)
    write_token_records(docs, folder, tokenizer_path, end_id=1, drops_white_space=True)
    return read_token_records(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names a common license, and all licenses its text matches."""
    all_matches = F.col("licenses")
    name_matches = F.filter(all_matches, lambda match: match["kind"] == "name")

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(name_matches).alias("n_base"),
        F.array_min(name_matches["first_word"]).alias("first_word"),
        F.array_max(name_matches["first_word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["confidence"]), F.lit(0.0)).alias("score"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with loss spans, dropping any that is a prefix of another."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, quality score and filter result."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = score_quality(
        measure_quality(_read_texts(spark, data_dir)).drop("text")
    )
    return scored_df.select("doc_id", *stat_cols, "base_failed", "kept", "quality")
