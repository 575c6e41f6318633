"""Synthetic data and helpers for the text operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from breedlens.runtime import create_local_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of random words that are very unlikely to collide across seeds."""
    rng, words = random.Random(str(seed)), []
    for i in range(n_words):
        word = "".join(rng.choices("aeioubdfghklmnprst", k=rng.randint(3, 7)))
        words.append({0: word.capitalize(), 11: f"{word}."}.get(i % 12, word))
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(("long", line), 40) for line in range(2_500))

# Null, duplicate and negative keys; null, empty, blank and very long texts; duplicate rows.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n "),
    (4, "one"),
    (5, "Ünïcode  ΣΊΣΥΦΟΣ 漢字 🙂▁\x00 é no break <|endoftext|> it's 42"),
    (6, LONG_TEXT),
    (7, generate_text("repeated", 60)),
    (7, generate_text("repeated", 60)),
    (7, generate_text("same key", 60)),
    (None, generate_text("no key", 60)),
    (None, None),
    (-8, "  leading and trailing  "),
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).coalesce(2)


def add_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns, plus others that collide with the operators' internal columns."""
    internal_columns = (
        "fields",
        "row",
        "document",
        "spared",
        "content",
        "id",
        "input_0",
        "odd.name",
    )
    return df.withColumns(
        {name: F.lit("mine") for name in (*internal_columns, *columns)}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()
