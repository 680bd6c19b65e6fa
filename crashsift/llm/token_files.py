"""Compact binary files of token ids, in ascending ``doc_id`` order.

Ids are remapped to their rank by descending corpus frequency, so the 256 most frequent take one data
byte in the `varbyte` encoding. A folder contains ``_ranks.json``, which maps ranks to ids, and
``part-*`` files whose names sort in corpus order. Each file is a sequence of little-endian blocks:

    magic "TOK1" | documents u32 | control bytes u32 | data bytes u32 | ids before the block u64
    per document: doc_id i64 | number of ids u32 | 1 if it has a doc_id, else 0
    control bytes | data bytes | one line feed

Blocks are written with Spark's built-in writer, so any file system is supported and task retries
leave no partial output. ``_ranks.json`` is written last and marks the folder as complete.
"""

import json
import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.llm import varbyte
from crashsift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    split_batches,
)
from crashsift.llm.tables import materialize
from crashsift.sources.files import create_text, read_text, working_folder

IDS_PER_SHARD = 2**24
# Every task holds all shard boundaries, so a huge corpus gets larger shards instead of more shards.
MOST_SHARDS = 50_000
BLOCKS_PER_FILE = 16

_DRAWS_PER_SHARD = 1_000
_MAGIC = b"TOK1"
_HEADER = "<4sIIIQ"
_ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
_RANKS = "_ranks.json"


def write_token_files(
    tokens: DataFrame,
    id_dtype: np.dtype,
    folder: str,
    ids_per_shard: int = IDS_PER_SHARD,
) -> None:
    """Write the result of `tokenize` to ``folder``, which must not exist yet.

    Each task writes about ``ids_per_shard`` ids. Frequency ties are broken by id value. Rows with a
    null ``doc_id`` come first, and rows with a duplicate ``doc_id`` are all written, ordered by their
    encoded bytes. Empty input produces a complete folder with no blocks.
    """
    spark = tokens.sparkSession
    with working_folder(spark, "tokens") as staging_dir:
        n_tokens = (F.length("ids") / id_dtype.itemsize).cast("long")
        tokens = materialize(
            tokens.select("doc_id", "ids", n_tokens.alias("n_tokens")), staging_dir
        )
        rank_to_id, total = _rank_ids_by_frequency(tokens, id_dtype)
        ids_per_shard = max(ids_per_shard, math.ceil(total / MOST_SHARDS))
        shard = _shard_index(_compute_shard_boundaries(tokens, total, ids_per_shard))
        shard_sizes = sorted(
            tokens.groupBy(shard.alias("shard")).agg(F.sum("n_tokens")).collect()
        )
        shard_offsets = dict(
            zip(
                (i for i, _ in shard_sizes),
                lengths_to_offsets([size for _, size in shard_sizes]).tolist(),
            )
        )
        sorted_df = (
            _encode_tokens(tokens, id_dtype, rank_to_id)
            .withColumn("shard", shard)
            .repartitionById(max(shard_offsets, default=0) + 1, "shard")
            .sortWithinPartitions("doc_id", "data", "control", "n_tokens")
        )
        # The text writer writes each value's bytes unchanged, followed by a line feed.
        blocks = _build_blocks(sorted_df, shard_offsets).select(
            F.col("block").cast("string")
        )
        blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(
            folder, "none", "\n"
        )
    create_text(spark, f"{folder}/{_RANKS}", json.dumps(rank_to_id.tolist()))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decode the documents in ``folder``.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids``
    (the original ids as little-endian unsigned 32-bit integers). A corrupt block raises an error.
    """
    rank_to_id = np.array(json.loads(read_text(spark, f"{folder}/{_RANKS}")), "<u4")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from decode_file(memoryview(content.as_buffer()), rank_to_id)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_file(
    content: bytes | memoryview, rank_to_id: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per block with the `read_token_files` schema. No Spark session is required."""
    position = 0
    while position < len(content):
        header = struct.unpack_from(_HEADER, content, position)
        magic, num_docs, control_size, data_size, start = header
        if magic != _MAGIC:
            raise ValueError(f"no block of token ids begins at byte {position}")
        position += struct.calcsize(_HEADER)
        entries = np.frombuffer(content, _ENTRY, num_docs, position)
        encoded = np.frombuffer(
            content, np.uint8, control_size + data_size, position + entries.nbytes
        )
        position += entries.nbytes + encoded.nbytes + 1
        lengths = entries["n_tokens"].astype(np.int64)
        ranks = varbyte.decode_rows(
            encoded[:control_size], encoded[control_size:], lengths
        )
        offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": start + offsets[:-1],
                "n_tokens": lengths,
                "ids": to_binary_array(rank_to_id.take(ranks), offsets),
            }
        )


def _rank_ids_by_frequency(
    tokens: DataFrame, id_dtype: np.dtype
) -> tuple[np.ndarray, int]:
    """Return the distinct token ids by descending frequency, and the total token count."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in split_batches(batches, ("ids",)):
            ids = np.frombuffer(flatten_bytes(batch["ids"])[0], id_dtype)
            prev_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(prev_counts)] += prev_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(count_ids, "id long, count long")
    total_counts = (
        partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    ranked = total_counts.sort_by([("count", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy(), int(ranked["count"].to_numpy().sum())


def _compute_shard_boundaries(
    tokens: DataFrame, total: int, ids_per_shard: int
) -> list[int]:
    """Return ``doc_id`` boundaries that split the tokens into shards of roughly equal size.

    The boundaries are quantiles of a length-weighted document sample and only affect shard balance.
    """
    num_shards = math.ceil(total / ids_per_shard)
    if num_shards < 2:
        return []
    sample_hash = F.pmod(
        F.xxhash64("doc_id"), math.ceil(ids_per_shard / _DRAWS_PER_SHARD)
    )
    fractions = F.lit(np.arange(1, num_shards) / num_shards)
    quantiles = F.percentile_approx("doc_id", fractions, 20 * num_shards)
    (boundaries,) = (
        tokens.filter(sample_hash < F.col("n_tokens")).agg(quantiles).first()
    )
    return sorted(set(boundaries or ()))


def _shard_index(boundaries: list[int]) -> Column:
    """Count the sorted ``boundaries`` below ``doc_id`` using binary search; a null id maps to 0."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<long>")
    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(boundary_array, index + step - 1) < F.col("doc_id"), step
        ).otherwise(0)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _encode_tokens(
    tokens: DataFrame, id_dtype: np.dtype, rank_to_id: np.ndarray
) -> DataFrame:
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ("ids",)):
            ids = np.frombuffer(flatten_bytes(batch["ids"])[0], id_dtype)
            control, data = varbyte.encode_rows(
                id_to_rank.take(ids), batch["n_tokens"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": batch["n_tokens"],
                    "control": to_binary_array(*control),
                    "data": to_binary_array(*data),
                }
            )

    return tokens.mapInArrow(
        encode_batches, "doc_id long, n_tokens long, control binary, data binary"
    )


def _build_blocks(sorted_df: DataFrame, shard_offsets: dict[int, int]) -> DataFrame:
    """Pack encoded documents into blocks. Expects one shard per partition."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches, ("control", "data")):
            entries = np.zeros(batch.num_rows, _ENTRY)
            entries["doc_id"] = batch["doc_id"].fill_null(0)
            entries["n_tokens"] = batch["n_tokens"]
            entries["has_id"] = batch["doc_id"].is_valid()
            control = flatten_bytes(batch["control"])[0]
            data = flatten_bytes(batch["data"])[0]
            start = shard_offsets[batch["shard"][0].as_py()] + tokens_written
            header = struct.pack(
                _HEADER, _MAGIC, len(entries), len(control), len(data), start
            )
            tokens_written += int(entries["n_tokens"].sum())
            yield pa.record_batch(
                {"block": [header + entries.tobytes() + control + data]}
            )

    return sorted_df.mapInArrow(pack_batches, "block binary")
