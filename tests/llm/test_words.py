"""Tests for word tokenization against a regex reference, and for Arrow batch splitting."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crashsift.llm.arrays import split_batches
from crashsift.llm.words import NON_ALPHANUMERIC, WHITESPACE, tokenize
from tests.llm.corpora import tokenize_words

PATTERNS = {
    NON_ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    WHITESPACE: r"[^\x20\x09-\x0D]+",
}
TEXTS = st.lists(
    st.none() | st.text("aZ9 \t\x0b\x1c\x00_.É\xa0İ日", max_size=12), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokenize_matches_regex_reference(texts, separators):
    words = tokenize(pa.array(["skipped", *texts], pa.string())[1:], separators)
    decoded_words = [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    actual = [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [tokenize_words(text, PATTERNS[separators]) for text in texts]
    assert len(np.unique(words.hashes())) == len(set(decoded_words))


def test_splits_batches_by_size_at_row_boundaries():
    texts = [None, b"x" * 50, b"", *[b"abc"] * 9]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk in split_batches([batch], size=10)]
    assert [text for chunk in chunks for text in chunk] == texts
    assert [len(chunk) for chunk in chunks] == [2, 5, 3, 2]
