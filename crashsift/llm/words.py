"""Vectorized tokenization of text batches without creating a Python object per token."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from crashsift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    splitmix64,
)

# Separator byte sets. Non-ASCII characters are always treated as part of a token.
WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_NGRAM_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens, stored as a ragged array of ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """The 64-bit hash of each distinct token, stable across batches."""
        distinct_tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_tokens),
            np.uint64,
            len(distinct_tokens),
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every token, in text order."""
        return self.vocabulary_hashes[self.codes]


def tokenize(texts: pa.Array, separators: bytes = NON_ALPHANUMERIC) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ``separators``. Null texts produce no tokens."""
    data, offsets = flatten_bytes(texts)
    tokens, token_offsets = tokenize_bytes(data.lower(), offsets, separators)
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), token_offsets)


def tokenize_bytes(
    data: bytes, offsets: np.ndarray, separators: bytes, cuts: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize concatenated texts, returning a flat token array and each text's offsets into it.

    ``cuts`` is an optional mask of additional byte positions at which a new token starts.
    """
    is_token_byte = ~byte_mask(data, separators)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_token_byte[1:] & is_token_byte[:-1]
    is_continuation[offsets] = False
    if cuts is not None:
        is_continuation[:-1] &= ~cuts
    starts = np.flatnonzero(is_token_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_token_byte & ~is_continuation[1:])
    tokens = to_binary_array(
        data.translate(None, separators), lengths_to_offsets(ends - starts + 1)
    )
    return tokens, np.searchsorted(starts, offsets)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for shift in range(1, ngram_size):
        ngrams *= _NGRAM_HASH_MULTIPLIER
        ngrams += hashes[shift : shift + num_ngrams]
    return splitmix64(ngrams)
