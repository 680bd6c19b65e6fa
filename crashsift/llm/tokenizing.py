"""Convert documents to token ids using a tokenizer file from the ``tokenizers`` library."""

import string
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from crashsift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    split_batches,
    take_rows,
)
from crashsift.llm.tables import doc_id, text_bytes
from crashsift.llm.words import WHITESPACE, byte_mask, tokenize_bytes

# Bytes of text pre-tokenized per batch, and bytes of distinct words cached per task.
_BATCH_BYTES = 16 * 2**20
LEXICON_BYTES = 16 * 2**20
_WORDS_PER_CALL = 256
_LETTERS = string.ascii_letters.encode()
# Punctuation that ends a word; none of it appears in special tokens such as <|endoftext|> or [SEP].
_CLOSING_MARKS = b'.,;:!?)"#$%&*'

_Tokens = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def tokenize(
    docs: DataFrame, tokenizer_path: str | Path, eos_id: int, *, by_word: bool = False
) -> tuple[DataFrame, np.dtype]:
    """Encode every text without special tokens and append ``eos_id``.

    Returns a DataFrame of ``doc_id`` and ``ids`` (the token id array as bytes), and the array's dtype.

    ``by_word`` encodes each distinct word once per task, which is several times faster. It produces
    the same ids if the tokenizer drops whitespace and never merges a letter with the punctuation
    after it, as with tokenizers that use end-of-word suffixes. It does not suit byte-level tokenizers.

    Null and empty texts encode to just ``eos_id``, long texts are not truncated, and invalid UTF-8
    is decoded as the replacement character. Every row is encoded regardless of its id, and other
    columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize_batch = (
            CachedWordEncoder(tokenizer).encode
            if by_word
            else partial(_tokenize_by_text, tokenizer)
        )
        for batch in split_batches(batches, size=_BATCH_BYTES):
            for chunk, ids, offsets in tokenize_batch(batch):
                ids = np.insert(ids, offsets[1:], eos_id).astype(id_dtype)
                packed_ids = to_binary_array(ids, offsets + np.arange(len(offsets)))
                yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": packed_ids})

    texts = docs.select(doc_id(), text_bytes())
    return texts.mapInArrow(encode_batches, "doc_id long, ids binary"), id_dtype


class CachedWordEncoder:
    """Encodes texts word by word, caching each word's token ids across batches.

    When cached words exceed ``max_bytes``, the newest are evicted, as they tend to be the rarest.
    """

    def __init__(self, tokenizer: Tokenizer, max_bytes: int = LEXICON_BYTES):
        self.tokenizer = tokenizer
        self.most_bytes = max_bytes
        self.words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._id_bounds = lengths_to_offsets([])
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ()
        self._is_final = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_final[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, batch: pa.RecordBatch) -> Iterator[_Tokens]:
        """Yield chunks of ``batch``, each with the token ids and row offsets of its ``text`` column."""
        chunks = list(split_batches([batch]))
        words, word_offsets = zip(*(_pretokenize(chunk["text"]) for chunk in chunks))
        words = pa.concat_arrays(words).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        chunk_ends = np.cumsum([offsets[-1] for offsets in word_offsets])
        word_codes = np.split(words.indices.to_numpy(), chunk_ends)
        for chunk, codes, offsets in zip(chunks, word_codes, word_offsets):
            tokens, token_offsets = take_rows(
                self._ids, self._id_bounds, cache_indices[codes]
            )
            yield chunk, tokens, token_offsets[offsets]
        self._forget()

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's index in ``self.words``, encoding and caching any new words."""
        matches = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        ids, id_offsets = _encode_each(self.tokenizer, new_words, self._is_final)
        self.words = pa.concat_arrays([self.words, new_words])
        self._id_bounds = np.append(self._id_bounds, len(self._ids) + id_offsets[1:])
        self._ids = np.append(self._ids, ids)
        return cache_indices

    def _forget(self) -> None:
        cumulative_bytes = pc.binary_length(self.words).to_numpy().cumsum()
        cutoff = np.searchsorted(cumulative_bytes, self.most_bytes, side="right")
        self.words, self._id_bounds = self.words[:cutoff], self._id_bounds[: cutoff + 1]
        self._ids = self._ids[: self._id_bounds[-1]]


def _tokenize_by_text(tokenizer: Tokenizer, batch: pa.RecordBatch) -> Iterator[_Tokens]:
    for chunk in split_batches([batch]):
        texts = _decode_utf8(chunk["text"].fill_null(b""))
        token_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        yield chunk, np.fromiter(chain(*token_ids), np.uint32), lengths_to_offsets(
            list(map(len, token_ids))
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    content, offsets = flatten_bytes(texts)
    split_mask = byte_mask(content, _CLOSING_MARKS) & np.roll(
        byte_mask(content, _LETTERS), 1
    )
    return tokenize_bytes(content, offsets, WHITESPACE, cuts=split_mask)


def _encode_each(
    tokenizer: Tokenizer, words: pa.Array, is_final: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word and return the flattened token ids with per-word offsets.

    Encoding words joined into one string is twice as fast as encoding them separately. Alphabetic
    words use this fast path, because each has exactly one ``is_final`` token, which marks its end.
    """

    def encode_separately(chunk: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.array(encoding.word_ids, np.int64)

    def encode_joined(chunk: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (encoding,) = tokenizer.encode_batch_fast(
            [" ".join(chunk)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        cumulative_words = lengths_to_offsets(is_final[ids])
        return (
            (ids, cumulative_words[:-1])
            if cumulative_words[-1] == len(chunk)
            else encode_separately(chunk)
        )

    all_ids = [np.zeros(0, np.uint32)]
    word_indices = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = _decode_utf8(words.slice(start, _WORDS_PER_CALL))
        is_alpha = np.fromiter(map(str.isalpha, chunk), bool)
        for encode, mask in ((encode_joined, is_alpha), (encode_separately, ~is_alpha)):
            ids, local_indices = encode(list(compress(chunk, mask.tolist())))
            all_ids.append(ids)
            word_indices.append(start + np.flatnonzero(mask)[local_indices])
    word_indices = np.concatenate(word_indices)
    ordered_ids = np.concatenate(all_ids)[np.argsort(word_indices, kind="stable")]
    return ordered_ids, lengths_to_offsets(
        np.bincount(word_indices, minlength=len(words))
    )


def _decode_utf8(values: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in values.to_numpy(zero_copy_only=False)
    ]
