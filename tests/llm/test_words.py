import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from breedlens.llm.batches import iter_slices
from breedlens.llm.words import ALPHANUMERIC_LOWER_TABLE, WHITESPACE_TABLE, Words
from tests.llm.samples import alphanumeric_words, spaced_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text("aA\x00 ", max_size=40), max_size=5))
def test_words_match_regex_tokenization_and_hash_without_collisions(texts):
    for char_table, tokenize in (
        (WHITESPACE_TABLE, spaced_words),
        (ALPHANUMERIC_LOWER_TABLE, alphanumeric_words),
    ):
        words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], char_table)
        expected = [word.encode() for text in texts for word in tokenize(text)]
        assert words.numbered().tolist() == expected
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert (
            len(set(zip(expected, words.hashes)))
            == len(set(expected))
            == len(set(words.hashes))
        )


def test_slices_cover_all_rows_once():
    texts = pa.array(["a" * 900, None, "b" * 5_000, "", "c", "d" * 700])
    batches = [
        texts[row_slice].tolist() for row_slice in iter_slices(texts, limit=1_000)
    ]
    assert sum(batches, []) == texts.tolist() and len(batches) > 2
    assert list(iter_slices(texts[:0])) == []
