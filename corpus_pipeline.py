"""From raw documents to sampled SentencePiece ids: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the columns of ``docs``,
including any extra ones. Texts are never truncated, nulls in columns other than ``text`` are
passed through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breedlens.llm.contamination import decontaminate
from breedlens.llm.line_chunks import remove_repeated_chunks
from breedlens.llm.near_duplicates import drop_near_duplicates
from breedlens.llm.pieces import encode_pieces
from breedlens.llm.quality import filter_by_quality
from breedlens.llm.queries import PIECE_MODEL, read_corpus, get_tokenizer_path
from breedlens.llm.sketches import SimilarityConfig
from breedlens.runtime import get_session, materialize, scratch_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weakly supervised rules, including null and empty texts."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that already occur earlier in the corpus, and update ``n_chars``.

    Documents left blank by the removal are dropped. Null and empty texts are unchanged, and
    duplicate rows produce identical results.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_chunks(docs.select("doc_id", "text", metadata))
    is_modified = F.col("n_removed_chunks") > 0
    text = F.col("text")
    n_chars = F.when(is_modified, F.length(text)).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", text).withField("n_chars", n_chars)
    return (
        deduped_df.filter(~is_modified | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of exact or near duplicates.

    Null and empty texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word n-gram with the benchmark. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace ``text`` with sampled ``piece_ids``; ``lossless`` flags whether they round-trip.

    Null text produces null IDs, and empty text produces an empty array.
    """
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), verify=True).drop(
        "text"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
