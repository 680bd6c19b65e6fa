"""Language-independent text features based on character classes and repetition."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from crashsift.llm.arrays import count_pairs, flatten_bytes, offsets_to_row_indices
from crashsift.llm.words import TokenizedTexts, ngram_hashes, tokenize

_SENTENCE_MARKS = ".,;:'\"()-"
_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "mark_share": _SENTENCE_MARKS,
    "symbol_share": "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))),
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
# Smoothing terms added to the denominators so that very short texts don't produce extreme ratios.
_PRIOR_BYTES, _PRIOR_WORDS = 30, 5

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "words_per_byte",
    "top_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_line_share",
)


def extract_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Compute one row of `FEATURES` from each text and its words; null or empty texts get zeros."""
    content, offsets = flatten_bytes(texts)
    byte_values = np.frombuffer(content, np.uint8)
    class_counts = [
        np.bincount(byte_values[start:end], minlength=256) @ _BYTE_CLASS_MATRIX
        for start, end in pairwise(offsets.tolist())
    ]
    smoothed_bytes = np.diff(offsets) + _PRIOR_BYTES
    smoothed_words = words.counts + _PRIOR_WORDS
    rows = offsets_to_row_indices(words.bounds)
    num_texts = len(texts)
    word_rows, _, word_freqs = count_pairs(rows, words.codes)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, word_rows, word_freqs - 1)
    same_row = rows[1:] == rows[:-1]
    repeats_previous = same_row & (words.codes[1:] == words.codes[:-1])
    bigrams = (ngram_hashes(words.hashes(), 2) >> np.uint64(32)).view(np.int64)
    bigram_rows, _, bigram_freqs = count_pairs(rows[1:][same_row], bigrams[same_row])
    lines = tokenize(texts, b"\n")
    line_rows, line_codes, line_freqs = count_pairs(
        offsets_to_row_indices(lines.bounds), lines.codes
    )
    line_bytes = np.diff(flatten_bytes(lines.vocabulary)[1])[line_codes]
    return np.column_stack(
        [
            np.array(class_counts) / smoothed_bytes[:, None],
            np.log1p(words.counts),
            words.counts / smoothed_bytes,
            max_repeats / smoothed_words,
            np.bincount(rows[1:][repeats_previous], minlength=num_texts)
            / smoothed_words,
            np.bincount(word_rows, word_freqs - 1, num_texts) / smoothed_words,
            np.bincount(bigram_rows, bigram_freqs - 1, num_texts) / smoothed_words,
            np.bincount(line_rows, (line_freqs - 1) * line_bytes, num_texts)
            / smoothed_bytes,
        ]
    )
