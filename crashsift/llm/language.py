"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. An n-gram is encoded by binding: its letter
vectors are rotated by their position and multiplied element-wise. A text profile is the sum
(bundle) of its n-gram vectors, and a language prototype is the sum of its text profiles. The
predicted language is the one whose prototype has the highest cosine similarity to the text.

Profiles have a fixed size regardless of the alphabet, so training shuffles one vector per language
and task, and prediction needs no shuffle. All sums are integer-valued, so results do not depend on
summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.errors import TooManyRowsError
from crashsift.llm.arrays import (
    lengths_to_offsets,
    count_pairs,
    offsets_to_row_indices,
    splitmix64,
    split_batches,
)
from crashsift.llm.tables import doc_id, materialize, text_bytes
from crashsift.llm.words import ngram_hashes

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1_000

# Maximum vectors a task holds in memory at once; applies separately to n-grams and texts.
_VECTORS_PER_BATCH = 1_024


@dataclass(frozen=True)
class HypervectorSpace:
    """Text encoder defined by profile dimensionality, n-gram length and letter vector seed."""

    dimensions: int = 2_048
    gram: int = 3
    seed: int = 42

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return a bipolar vector for each code point, derived by hashing rather than stored."""
        seeds = splitmix64(code_points.astype(np.uint64) + np.uint64(self.seed << 32))
        blocks = splitmix64(
            seeds[:, None] + np.arange(self.dimensions // 64 + 1, dtype=np.uint64)
        )
        bits = np.unpackbits(blocks.view(np.uint8), axis=1, count=self.dimensions)
        return 1 - 2 * bits.view(np.int8)

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each n-gram, given as a row of code points, as a hypervector."""
        letters, letter_indices = np.unique(ngrams, return_inverse=True)
        vectors = self.letter_vectors(letters)
        ngram_vectors = vectors[letter_indices[:, 0]]
        for position in range(1, self.gram):
            ngram_vectors *= np.roll(vectors, position, axis=1)[
                letter_indices[:, position]
            ]
        return ngram_vectors

    def bundle(
        self, texts: pa.Array, profile_indices: np.ndarray, num_profiles: int
    ) -> np.ndarray:
        """Sum texts into ``num_profiles`` profiles, grouped by ``profile_indices``.

        Each n-gram is weighted by the rounded square root of its count in the text, so repetition
        does not dominate.
        """
        rows, codes, counts, ngrams = _count_char_ngrams(texts, self.gram)
        weights = np.rint(np.sqrt(counts))
        batch_ids = codes // _VECTORS_PER_BATCH
        flat_indices = (
            profile_indices[rows] * _VECTORS_PER_BATCH + codes % _VECTORS_PER_BATCH
        )
        profiles = np.zeros((num_profiles, self.dimensions))
        for batch_id, start in enumerate(range(0, len(ngrams), _VECTORS_PER_BATCH)):
            vectors = self.bind(ngrams[start : start + _VECTORS_PER_BATCH]).astype(
                np.float32
            )
            mask = batch_ids == batch_id
            matrix = np.bincount(
                flat_indices[mask], weights[mask], num_profiles * _VECTORS_PER_BATCH
            )
            matrix = matrix.reshape(num_profiles, -1)[:, : len(vectors)].astype(
                np.float32
            )
            nonzero_rows = matrix.any(axis=1)
            profiles[nonzero_rows] += matrix[nonzero_rows] @ vectors
        return profiles


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, in the sorted order of ``languages``."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_language_profiles(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the full ``text`` of its documents.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Raises
    `TooManyRowsError` above ``max_languages`` languages, because all prototypes are broadcast to
    every task.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in _iter_chunks(batches):
            labels = batch["lang"].dictionary_encode()
            profiles = space.bundle(
                batch["text"], labels.indices.to_numpy(), len(labels.dictionary)
            )
            for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                sums[language] = sums.get(language, 0) + profile
            if len(sums) > max_languages:
                yield pa.record_batch(
                    {"lang": list(sums), "profile": list(sums.values())}
                )
                sums = {}
        if sums:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

    labelled = docs.select(F.col("lang").cast("string"), text_bytes()).dropna()
    components = materialize(
        labelled.mapInArrow(sum_profiles, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .filter(F.col("value") != 0)
    )
    if components.select("lang").distinct().count() > max_languages:
        raise TooManyRowsError(f"more than {max_languages:,} languages")
    table = components.toArrow()
    languages, rows = np.unique(table["lang"].to_numpy(), return_inverse=True)
    vectors = np.zeros((len(languages), space.dimensions))
    vectors[rows, table["dimension"].to_numpy()] = table["value"].to_numpy()
    return LanguageProfiles(space, tuple(languages), vectors)


def identify_languages(docs: DataFrame, prototypes: LanguageProfiles) -> DataFrame:
    """Predict each row's language using only its full ``text``.

    Returns ``doc_id``, ``lang_pred``, ``score`` (cosine similarity to the best prototype, clipped
    at 0) and ``margin`` (the difference from the second-best score). Ties go to the first language
    in sort order.

    A null text, a text without letters, or an empty set of prototypes yields ``und`` with zero
    score and margin. Rows are processed independently, so ids may be null or duplicated. Empty
    input returns no rows, and other columns are ignored.
    """
    space = prototypes.space
    labels = np.array([*prototypes.languages, UNDETERMINED_LANGUAGE], object)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(prototypes.vectors)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prototype_norms = np.linalg.norm(broadcast_vectors.value, axis=1)
        for batch in _iter_chunks(batches):
            profiles = space.bundle(
                batch["text"], np.arange(batch.num_rows), batch.num_rows
            )
            norms = np.linalg.norm(profiles, axis=1, keepdims=True)
            cosines = (
                profiles
                @ broadcast_vectors.value.T
                / prototype_norms
                / np.maximum(norms, 1)
            )
            # Sentinel scores outside [-1, 1] select "und" only for texts without letters.
            best_indices = np.hstack([cosines, np.where(norms == 0, 2, -2)]).argmax(
                axis=1
            )
            second_score, top_score = np.sort(
                np.pad(cosines.clip(0, 1), ((0, 0), (2, 0)))
            )[:, -2:].T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[best_indices],
                    "score": top_score,
                    "margin": top_score - second_score,
                }
            )

    schema = "doc_id long, lang_pred string, score double, margin double"
    return docs.select(doc_id(), text_bytes()).mapInArrow(predict, schema)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for start in range(0, batch.num_rows, _VECTORS_PER_BATCH):
            yield batch.slice(start, _VECTORS_PER_BATCH)


def _count_char_ngrams(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count the character n-grams in each text.

    Returns parallel arrays of text index, n-gram id and count, followed by the code points of each
    distinct n-gram. Letters are lowercased; other characters and text boundaries are treated as
    spaces. N-grams containing only spaces are skipped.
    """
    padding = " " * width
    strings = [
        f"{padding}{(text or b'').decode(errors='replace')}"
        for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join([*strings, padding]).encode("utf-32-le"), "<u4")
    lowercase_map = np.bincount(code_points).astype(np.uint64)
    alphabet = np.flatnonzero(lowercase_map)
    lowercase_map[alphabet] = [
        ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, alphabet)
    ]
    letters = lowercase_map.take(code_points)
    hashes = ngram_hashes(letters, width)
    starts = np.flatnonzero(hashes != hashes[0])
    encoded = pa.array(hashes[starts]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    start_by_code = np.zeros(len(encoded.dictionary), np.int64)
    start_by_code[codes] = starts
    rows = offsets_to_row_indices(lengths_to_offsets(list(map(len, strings))))[starts]
    return *count_pairs(rows, codes), letters[start_by_code[:, None] + np.arange(width)]
