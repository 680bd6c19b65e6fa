"""Pack rows into matrix blocks for iterative algorithms that scan the data hundreds of times."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from crashsift.functions.values import shuffle_key
from crashsift.learning.features import InputSpec, as_matrix, input_columns
from crashsift.rules import SEED
from crashsift.session import cached, checkpoint_dataframe

# Keep blocks small enough to fit in a task and, data permitting, large enough to justify one.
MOST_BLOCK_ROWS = 100_000
LEAST_BLOCK_ROWS = 2_000

# Round block counts up to a multiple of this to fill whole task waves on common machines.
_WAVE = 8

# Task startup costs as much as a cheap pass over a block, so batch up to this many blocks per task.
TASK_BLOCKS = 16

# Round multi-block task counts up to a multiple of this, which is divisible by most core counts.
TASK_WAVE = 24

# Maximum number of tasks. Beyond this, each task processes more blocks.
MOST_TASKS = 20_000

# Maximum number of partial results merged by a single task or by the driver.
FAN_IN = 32

# If partial results exceed this total size, merge them in an extra stage before collecting.
MOST_COLLECTED_BYTES = 400_000

# A (block number, matrix) pair.
Block = tuple[int, np.ndarray]

_NUMBERED_BYTES = StructType().add("number", LongType()).add("payload", BinaryType())


def add(first: Any, second: Any) -> Any:
    """Add two arrays, or two identically nested lists of arrays, element-wise."""
    if isinstance(first, list):
        return [add(left, right) for left, right in zip(first, second, strict=True)]
    return first + second


@dataclass
class RowBlocks:
    """A DataFrame of ``count`` blocks, one per row, each a matrix of shape (records, inputs)."""

    frame: DataFrame
    inputs: list[InputSpec]
    count: int
    _result_bytes: int = field(default=0, init=False)

    def aggregate(
        self,
        map_fn: Callable[[int, np.ndarray], Any],
        merge: Callable[[Any, Any], Any] = add,
    ) -> Any:
        """Apply ``map_fn`` to each block's number and matrix in one pass, and merge the results.

        Results are merged within each task and then tree-reduced in a fixed order, so the output
        is bitwise reproducible regardless of which executors run the tasks.

        If the previous pass produced large results, the final merge also runs on the executors.
        The sums are unchanged, and the driver collects one result regardless of the task count.
        """
        return self.aggregate_tasks(
            lambda blocks: reduce(merge, starmap(map_fn, blocks)), merge
        )

    def aggregate_tasks(
        self,
        map_fn: Callable[[Iterator[Block]], Any],
        merge: Callable[[Any, Any], Any] = add,
    ) -> Any:
        """Like `aggregate`, but pass ``map_fn`` a non-empty iterator over each task's blocks."""
        width = len(self.inputs)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _deserialize_blocks(batches, width)
            if first := next(blocks, None):
                result = map_fn(chain([first], blocks))
                yield _to_record_batch(
                    TaskContext.get().partitionId(), pickle.dumps(result)
                )

        def merge_in_order(table: pa.Table) -> Any:
            return reduce(
                merge, map(pickle.loads, table.sort_by("number")["payload"].to_pylist())
            )

        def merge_siblings(table: pa.Table) -> pa.Table:
            parent = table["parent"][0].as_py()
            return pa.table(
                _to_record_batch(parent, pickle.dumps(merge_in_order(table)))
            )

        partials = self.frame.mapInArrow(aggregate_partition, _NUMBERED_BYTES)
        num_partials = task_count(self.count)
        max_partials_to_collect = max(
            MOST_COLLECTED_BYTES // max(self._result_bytes, 1), 1
        )
        while num_partials > min(FAN_IN, max_partials_to_collect):
            siblings = partials.withColumn("parent", F.floor(F.col("number") / FAN_IN))
            partials = siblings.groupBy("parent").applyInArrow(
                merge_siblings, _NUMBERED_BYTES
            )
            num_partials = math.ceil(num_partials / FAN_IN)
        collected = partials.toArrow()
        self._result_bytes = collected.nbytes // len(collected)
        return merge_in_order(collected)


def block_count(row_count: int) -> int:
    """Return the number of blocks for ``row_count`` rows, independent of cluster size."""
    if row_count <= _WAVE * LEAST_BLOCK_ROWS:
        return max(1, math.ceil(row_count / LEAST_BLOCK_ROWS))
    return _WAVE * math.ceil(row_count / (_WAVE * MOST_BLOCK_ROWS))


def task_count(num_blocks: int) -> int:
    """Return the task count, which ignores cluster size to keep summation order deterministic."""
    return min(
        num_blocks,
        TASK_WAVE * math.ceil(num_blocks / (TASK_WAVE * TASK_BLOCKS)),
        MOST_TASKS,
    )


@contextmanager
def row_blocks(
    rows: DataFrame,
    inputs: Sequence[InputSpec],
    row_count: int,
    id_column: str = "row_id",
) -> Iterator[RowBlocks]:
    """Partition the ``inputs`` of a non-empty DataFrame into cached blocks.

    ``row_count`` may be approximate. A hash of the unique ID determines each row's block and its
    position within it, so blocks are evenly sized random samples regardless of data skew or layout.
    Blocks are checkpointed so they can be reloaded after executor loss instead of being recomputed
    from the source table.
    """
    num_blocks = block_count(row_count)
    key = shuffle_key(id_column, SEED, "block")
    block_number = F.pmod(key, num_blocks).cast("int")
    blocks_df = (
        rows.select(
            block_number.alias("number"), key.alias("key"), *input_columns(rows, inputs)
        )
        .repartitionById(task_count(num_blocks), "number")
        .groupBy("number")
        .applyInArrow(lambda block: _serialize_block(block, inputs), _NUMBERED_BYTES)
    )
    with cached(checkpoint_dataframe(blocks_df)) as cached_df:
        yield RowBlocks(cached_df, list(inputs), num_blocks)


def _to_record_batch(number: int, payload: bytes) -> pa.RecordBatch:
    return pa.record_batch({"number": [number], "payload": [payload]})


def _serialize_block(block: pa.Table, inputs: Sequence[InputSpec]) -> pa.Table:
    """Serialize a block as float64 columns, columns that fit in int8, and an int8-column mask."""
    columns = as_matrix(
        block.sort_by("key").drop_columns(["number", "key"]).columns, inputs
    ).T
    is_int8 = (columns == columns.clip(-128, 127).round()).all(axis=1)
    sections = (columns[~is_int8], columns[is_int8].astype(np.int8), is_int8)
    payload = b"".join(section.tobytes() for section in sections)
    return pa.table(_to_record_batch(block["number"][0].as_py(), payload))


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[Block]:
    for batch in batches:
        for number, payload in zip(batch["number"], batch["payload"], strict=True):
            yield number.as_py(), _decode_matrix(
                np.frombuffer(payload.as_buffer(), np.int8), width
            )


def _decode_matrix(packed: np.ndarray, width: int) -> np.ndarray:
    data = packed[:-width]
    is_int8 = packed[-width:].astype(bool)
    num_int8_columns = np.count_nonzero(is_int8)
    num_rows = len(data) // (8 * (width - num_int8_columns) + num_int8_columns)
    float64_bytes, int8_bytes = np.split(
        data, [len(data) - num_int8_columns * num_rows]
    )
    columns = np.empty((width, num_rows))
    columns[~is_int8] = float64_bytes.view(float).reshape(-1, num_rows)
    columns[is_int8] = int8_bytes.reshape(-1, num_rows)
    return columns.T
