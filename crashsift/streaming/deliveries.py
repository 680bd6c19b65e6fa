"""Deduplicate streaming records, no matter how often or how late they are delivered."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Drop rows whose ``keys`` have already appeared in the stream."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], highest: str | None = None
) -> DataFrame:
    """Keep one row per key in each Arrow batch, preferring the largest value in column ``highest``.

    A stateful streaming operator shuffles every row to the task that holds its key's state. This
    step needs no shuffle and prevents a heavily duplicated record from causing skew on that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if highest:
                batch = batch.sort_by([(highest, "descending")])
            is_duplicate = batch.select(list(keys)).to_pandas().duplicated()
            yield batch.filter(~is_duplicate.to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)
