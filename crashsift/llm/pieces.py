"""N-best SentencePiece segmentation and decoding of whole documents.

No piece spans two words, so a document's lattice is a chain of word lattices, and the forward
Viterbi pass runs once per distinct word in a batch. The n best paths can differ from the best one
only in the n - 1 words with the smallest cost gap, so backward A* search covers only those words.

Text is not normalised, and out-of-vocabulary characters fall back to bytes, so decoding is
lossless. No shuffle is required.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashsift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    split_batches,
    take_rows,
)
from crashsift.llm.piece_lattice import UNITS_PER_NAT, Lattice, PieceModel
from crashsift.llm.tables import doc_id, text_bytes

N_BEST = 4

_SPACE = ord(" ")
_SEGMENTATION_SCHEMA = (
    "doc_id long, ids array<int>, score double, alternatives array<struct<score: double, "
    "edits: array<struct<start: int, length: int, ids: array<int>>>>>, round_trip boolean"
)


def encode_pieces(
    docs: DataFrame, model: PieceModel, n_best: int = N_BEST
) -> DataFrame:
    """Encode each full ``text`` as its most probable segmentations, up to ``n_best`` of them.

    Returns ``doc_id``, the best segmentation's ``ids`` and ``score`` (log probability), and
    ``round_trip`` (whether the ids decode to the text). ``alternatives`` lists the others by
    descending score, each as ``edits`` that replace ``length`` of the best ids at offset ``start``;
    `explode_segmentations` expands them. Ties are deterministic, with longer final pieces first.

    Null text yields null ids and empty text an empty array; both score 0 and have no alternatives.
    Rows are encoded independently, so document ids may be null or duplicated. Empty input returns
    no rows, and other columns are ignored.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENTATION_SCHEMA))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["text"]
            ids, scores, alternatives = _segment_texts(texts, model, n_best)
            round_trip = pc.equal(_decode(ids, model), texts).fill_null(True)
            yield pa.record_batch(
                [batch["doc_id"], ids, scores, alternatives, round_trip], schema
            )

    return docs.select(doc_id(), text_bytes()).mapInArrow(encode, _SEGMENTATION_SCHEMA)


def explode_segmentations(segmented_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``rank``, ``score`` and ``ids`` for each `encode_pieces` segmentation."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_alternative(alternative: Column) -> Column:
        ids = F.aggregate(F.reverse(alternative["edits"]), F.col("ids"), apply_edit)
        return F.struct(alternative["score"].alias("score"), ids.alias("ids"))

    paths = F.concat(
        F.array(F.struct("score", "ids")),
        F.transform("alternatives", expand_alternative),
    )
    return segmented_df.select(
        "doc_id", F.posexplode(paths).alias("place", "path")
    ).select("doc_id", (F.col("place") + 1).alias("rank"), "path.*")


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids into text.

    A null array returns null. Null and control ids are skipped; out-of-range ids raise an error.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield _decode(id_lists, model)

    return decode(F.array_compact(ids).cast("array<int>")).cast("string")


def _segment_texts(
    texts: pa.Array, model: PieceModel, n_best: int
) -> tuple[pa.Array, np.ndarray, list[list]]:
    words, word_offsets = _pretokenize(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    lattice = Lattice(model, *flatten_bytes(encoded.dictionary))
    ids, id_offsets = take_rows(lattice.ids, lattice.id_bounds, word_ids)
    costs = np.diff(
        lengths_to_offsets(np.diff(lattice.forward[lattice.bounds])[word_ids])[
            word_offsets
        ]
    )
    alternatives = [
        _find_alternative_segmentations(
            lattice, word_ids[start:end], id_offsets[start : end + 1], cost, n_best - 1
        )
        for cost, (start, end) in zip(costs.tolist(), pairwise(word_offsets.tolist()))
    ]
    best_ids = pc.if_else(
        texts.is_valid(), to_list_array(ids, id_offsets[word_offsets]), None
    )
    return best_ids, -costs / UNITS_PER_NAT, alternatives


def _find_alternative_segmentations(
    lattice: Lattice,
    word_ids: np.ndarray,
    id_offsets: np.ndarray,
    best_cost: int,
    limit: int,
) -> list[tuple[float, list]]:
    """Return the score and edits of up to ``limit`` next-best segmentations of one text."""
    if not limit or not len(word_ids):
        return []
    cost_gaps = lattice.regrets[word_ids]
    kth = min(limit, len(word_ids)) - 1
    candidates = np.flatnonzero(cost_gaps <= np.partition(cost_gaps, kth)[kth])
    positions = np.sort(
        candidates[cost_gaps[candidates].argsort(kind="stable")[:limit]]
    )
    starts = (id_offsets[positions] - id_offsets[0]).tolist()
    (_, best_path), *alternatives = islice(
        lattice.best_paths(word_ids[positions].tolist()), limit + 1
    )
    return [
        (
            -(best_cost + extra_cost) / UNITS_PER_NAT,
            [
                (start, len(old), new)
                for start, old, new in zip(starts, best_path, path)
                if new != old
            ],
        )
        for extra_cost, path in alternatives
    ]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text, then split into words, keeping leading spaces."""
    content, offsets = flatten_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    content = np.insert(
        np.frombuffer(content, np.uint8), offsets[:-1][is_nonempty], _SPACE
    )
    offsets = offsets + lengths_to_offsets(is_nonempty)
    is_word_start = np.zeros(len(content) + 1, bool)
    is_word_start[1:-1] = (content[1:] == _SPACE) & (content[:-1] != _SPACE)
    is_word_start[offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    return to_binary_array(content, word_starts), np.searchsorted(word_starts, offsets)


def _decode(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    content, offsets = model.spell(
        id_lists.flatten().to_numpy(), lengths_to_offsets(lengths)
    )
    has_leading_space = np.diff(offsets) > 0
    has_leading_space[has_leading_space] = (
        content[offsets[:-1][has_leading_space]] == _SPACE
    )
    texts = to_binary_array(
        np.delete(content, offsets[:-1][has_leading_space]),
        offsets - lengths_to_offsets(has_leading_space),
    )
    return pc.if_else(id_lists.is_valid(), texts, None)
