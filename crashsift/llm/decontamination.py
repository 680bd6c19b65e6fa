"""Detect benchmark passages in training documents by winnowing.

The minimum k-gram hash in each window of words is selected as its fingerprint (Schleimer, Wilkerson
and Aiken, 2003). Identical windows have the same fingerprint, so joining both sides on it finds
every shared window. Each candidate match is extended to the full window and verified word for word,
which makes the result exact.

The benchmark can be any size: only a size-bounded Bloom filter is broadcast, and it just drops most
non-matching fingerprints before the join. Texts are read once and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from crashsift.llm.skew import join_salted
from crashsift.llm.tables import row_key, materialize, text_bytes, drop_rows_by_key
from crashsift.llm.words import TokenizedTexts, ngram_hashes, tokenize

# The low byte of a packed hash stores the k-gram's offset in its window.
_OFFSET_BITS = 8
# The Bloom filter has one 64-bit cell per benchmark window, within these limits (32 MB at most).
_FILTER_CELLS = (2**14, 2**22)
# Each fingerprint sets three bits in its cell, indexed by its 6-bit slices at these shifts.
_FILTER_SHIFTS = (32, 38, 44)

_WINDOWS = (
    "item_id string, length long, fingerprint long, offset long, words array<binary>"
)
_MARKS = "length: long, fingerprint: long, position: long, lead: long, context: array<binary>"


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for finding every shared run of ``window`` words via ``gram``-word fingerprints."""

    window: int = 10
    gram: int = 6

    def __post_init__(self):
        if not 1 <= self.gram <= self.window < self.gram + 2**_OFFSET_BITS:
            raise ValueError(
                "a window must hold between 1 and 256 grams of at least one word"
            )

    def reach(self, length: int) -> int:
        """Return the maximum k-gram offset in a window of ``length`` words."""
        return max(length - self.gram, 0)

    def select(
        self, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint of the window at each start and its offset (leftmost on ties)."""
        max_offset = self.reach(length)
        gram_hashes = ngram_hashes(hashes, length - max_offset) << np.uint64(
            _OFFSET_BITS
        )
        minima = gram_hashes[: max(len(gram_hashes) - max_offset, 0)].copy()
        for offset in range(1, max_offset + 1):
            np.minimum(
                minima,
                gram_hashes[offset : offset + len(minima)] | np.uint64(offset),
                out=minima,
            )
        selected = minima[starts]
        fingerprints = (selected >> np.uint64(_OFFSET_BITS)).view(np.int64)
        return fingerprints, selected.view(np.int64) & (2**_OFFSET_BITS - 1)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Report, for every row of ``docs``, the words it shares with items of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``config.window`` consecutive words of an item (``item_id``, ``text``), or the whole item if
    it is shorter. A document word counts as a hit if it lies inside any occurrence of a window.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (the zero-based first and last word index
    of each run of hits) and ``item_ids`` (distinct, as sorted strings).

    On both sides, null and empty texts have no words and long texts are not truncated. Rows with a
    null or duplicate ``doc_id`` are each evaluated on their own text. Duplicate items count once;
    an item with a null id produces hits but is not listed. An empty benchmark produces no hits,
    empty ``docs`` returns no rows, and other columns are ignored.
    """
    word_counts, hits = _match_benchmark(docs, benchmark, config)
    doc_hits = hits.groupBy("key").agg(
        F.collect_set(F.struct("first", "last")).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    covered = F.flatten(
        F.transform("windows", lambda hit: F.sequence(hit["first"], hit["last"]))
    )
    doc_hits = doc_hits.withColumn(
        "covered", F.sort_array(F.array_distinct(covered))
    ).select(
        "key",
        "item_ids",
        F.size("covered").cast("long").alias("n_hit"),
        _find_consecutive_runs(F.col("covered")).alias("spans"),
    )
    return word_counts.join(doc_hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have no `find_contamination` hits, with all columns."""
    _, hits = _match_benchmark(docs, benchmark, config)
    return drop_rows_by_key(docs, hits)


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's word count and every verified occurrence of a benchmark window."""
    windows = materialize(_build_benchmark_windows(benchmark, config))
    fingerprinted_docs = materialize(_fingerprint_documents(docs, windows, config))
    # A fingerprint has few offsets however many items share it, so the join fan-out is bounded.
    fingerprint_offsets = windows.select("length", "fingerprint", "offset").distinct()
    doc_fingerprints = fingerprinted_docs.select("key", F.inline("marks"))
    candidates = join_salted(
        doc_fingerprints, fingerprint_offsets, ["length", "fingerprint"], by="key"
    )
    context_offset = F.col("lead") - F.col("offset")
    window_start = F.col("position") - F.col("offset")
    window = F.slice(
        "context", (context_offset + 1).cast("int"), F.col("length").cast("int")
    )
    candidate_windows = candidates.select(
        "key",
        "length",
        window_start.alias("first"),
        (window_start + F.col("length") - 1).alias("last"),
        F.when(context_offset >= 0, window).alias("words"),
    )
    item_windows = windows.select("length", "words", "item_id").distinct()
    hits = join_salted(
        materialize(candidate_windows), item_windows, ["length", "words"], by="key"
    )
    return fingerprinted_docs.select("key", "n_words"), hits


def _build_benchmark_windows(
    benchmark: DataFrame, config: WinnowingConfig
) -> DataFrame:
    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize(batch["text"])
            hashes = words.hashes()
            lengths = np.minimum(words.counts, config.window)
            for length in np.unique(lengths[lengths > 0]).tolist():
                window_counts = np.where(
                    lengths == length, words.counts - length + 1, 0
                )
                starts = concat_ranges(words.bounds[:-1], window_counts)
                fingerprints, offsets = config.select(hashes, starts, length)
                sizes = np.full(len(starts), length)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(
                            offsets_to_row_indices(lengths_to_offsets(window_counts))
                        ),
                        "length": sizes,
                        "fingerprint": fingerprints,
                        "offset": offsets,
                        "words": _extract_word_spans(words, starts, sizes),
                    }
                )

    items = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    return items.mapInArrow(winnow, _WINDOWS)


def _fingerprint_documents(
    docs: DataFrame, windows: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Return each row's fingerprints that may match the benchmark, with their context words."""
    count, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows, count)
    )

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize(batch["text"])
            hashes = words.hashes()
            per_length = [
                _select_candidate_fingerprints(
                    words, hashes, length, config, bloom.value
                )
                for length in lengths or [config.window]
            ]
            rows = np.concatenate([rows for rows, _ in per_length])
            candidates = pa.concat_arrays(
                [candidates for _, candidates in per_length]
            ).take(np.argsort(rows))
            row_offsets = lengths_to_offsets(
                np.bincount(rows, minlength=batch.num_rows)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_words": words.counts,
                    "marks": to_list_array(candidates, row_offsets),
                }
            )

    texts = docs.select(row_key().alias("key"), text_bytes())
    schema = (
        texts.select("key").schema.toDDL()
        + f", n_words long, marks array<struct<{_MARKS}>>"
    )
    return texts.mapInArrow(winnow, schema)


def _select_candidate_fingerprints(
    words: TokenizedTexts,
    hashes: np.ndarray,
    length: int,
    config: WinnowingConfig,
    bloom: np.ndarray,
) -> tuple[np.ndarray, pa.StructArray]:
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - length + 1, 0))
    fingerprints, offsets = config.select(hashes, starts, length)
    positions = starts + offsets
    candidate_indices = np.flatnonzero(run_start_mask(positions))
    candidate_indices = candidate_indices[
        _might_contain(bloom, fingerprints[candidate_indices])
    ]
    positions = positions[candidate_indices]
    rows = np.searchsorted(words.bounds, positions, side="right") - 1
    context_starts = np.maximum(positions - config.reach(length), words.bounds[rows])
    context_ends = np.minimum(positions + length, words.bounds[rows + 1])
    fields = {
        "length": np.full(len(candidate_indices), length),
        "fingerprint": fingerprints[candidate_indices],
        "position": positions - words.bounds[rows],
        "lead": positions - context_starts,
        "context": _extract_word_spans(
            words, context_starts, context_ends - context_starts
        ),
    }
    return rows, pa.record_batch(fields).to_struct_array()


def _extract_word_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    span_words = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    return to_list_array(span_words, lengths_to_offsets(lengths))


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    cells = np.zeros(np.clip(1 << count.bit_length(), *_FILTER_CELLS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int((fingerprint >> {n}) & 63))" for n in _FILTER_SHIFTS
    )
    cell = F.col("fingerprint").bitwiseAND(len(cells) - 1).alias("cell")
    cell_masks = (
        windows.groupBy(cell).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _might_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << ((fingerprints >> n) & 63) for n in _FILTER_SHIFTS]
    )
    return (bloom[fingerprints & (len(bloom) - 1)] & masks) == masks


def _find_consecutive_runs(numbers: Column) -> Column:
    """Return the runs of consecutive values in a sorted array of distinct numbers."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            numbers, lambda n, i: ~F.get(numbers, i + step).eqNullSafe(n + step)
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: F.struct(a.alias("first_word"), b.alias("last_word")),
    )
