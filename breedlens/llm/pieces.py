"""SentencePiece encoding with sampled segmentations and lossless decoding, without a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.llm.batches import with_arrow_columns
from breedlens.llm.piece_lattice import Vocabulary, sample, decode_to_bytes
from breedlens.schemas import SEED


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    alpha: float = 0.5,
    seed: int = SEED,
    verify: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``piece_ids``: a segmentation drawn by forward filtering and backward sampling.

    Segmentations are sampled in proportion to their probability raised to the power ``alpha``, so
    0 samples uniformly. Results depend only on ``seed``, the row's ``key`` and its text, so they are
    deterministic across partitionings and retries; use a different seed for each epoch. To keep
    decoding lossless, texts are not normalised and out-of-vocabulary characters fall back to byte
    pieces. ``verify`` runs a round-trip check in the same pass and adds the result as ``lossless``.

    A null text yields null, an empty text yields no ids, and long texts are not truncated. Null
    keys seed the sampler like any other key, duplicate rows get identical ids, and empty input
    gives empty output. Existing columns with the output names are replaced; all others pass through.
    """
    vocabulary = Vocabulary.load(model_path, alpha)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> list[pa.Array]:
        ids = sample(vocabulary, texts, seeds.to_numpy())
        if not verify:
            return [ids]
        return [
            ids,
            pc.equal(
                decode_to_bytes(vocabulary, ids), texts.cast(pa.binary())
            ).fill_null(True),
        ]

    schema = "piece_ids array<int>" + (", lossless boolean" if verify else "")
    inputs = F.col(text).cast("string"), F.xxhash64(F.lit(seed), key)
    return with_arrow_columns(docs, encode_batch, schema, *inputs)


def decode_pieces(
    df: DataFrame, model_path: str, *, ids: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a ``decoded`` text column, replacing any existing column of that name.

    A null list yields null and an empty list yields an empty string. Control pieces produce no
    output. Null or unknown ids, and byte pieces that form invalid UTF-8, become U+FFFD.
    """
    vocabulary = Vocabulary.load(model_path)
    decoded_df = with_arrow_columns(
        df,
        lambda sequences: [decode_to_bytes(vocabulary, sequences)],
        "decoded binary",
        F.col(ids).cast("array<int>"),
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
