"""Tests for packing rows into blocks and aggregating over them."""

import pytest

from crashsift.learning import blocks
from crashsift.learning.features import InputSpec


def collect_blocks(row_blocks: blocks.RowBlocks) -> list[tuple[int, list[float]]]:
    return row_blocks.aggregate(
        lambda block_id, matrix: [(block_id, matrix[:, 0].tolist())], list.__add__
    )


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "LEAST_BLOCK_ROWS", 100)


def test_tree_aggregation_preserves_block_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    results = []
    for num_partitions in (1, 5):
        df = spark.range(700).toDF("row_id").repartition(num_partitions)
        with blocks.row_blocks(df, [InputSpec("row_id")], 700) as row_blocks:
            results.append(collect_blocks(row_blocks))
    assert results[0] == results[1]
    assert [block_id for block_id, _ in results[0]] == list(range(7))
    assert sorted(value for _, values in results[0] for value in values) == list(
        range(700)
    )


def test_blocks_are_pre_aggregated_within_each_task(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MOST_TASKS", 3)
    with blocks.row_blocks(
        spark.range(700).toDF("row_id"), [InputSpec("row_id")], 700
    ) as row_blocks:
        assert [block_id for block_id, _ in collect_blocks(row_blocks)] == [
            0,
            3,
            6,
            1,
            4,
            2,
            5,
        ]
        assert row_blocks.aggregate(lambda _, matrix: matrix.sum()) == sum(range(700))


def test_unpersisted_blocks_are_recovered_from_checkpoint(spark, tmp_path):
    table_path = str(tmp_path / "rows")
    spark.range(700).toDF("row_id").write.parquet(table_path)
    with blocks.row_blocks(
        spark.read.parquet(table_path), [InputSpec("row_id")], 700
    ) as row_blocks:
        before = collect_blocks(row_blocks)
        row_blocks.frame.unpersist(blocking=True)
        spark.range(0).toDF("row_id").write.parquet(table_path, mode="overwrite")
        assert collect_blocks(row_blocks) == before


@pytest.mark.parametrize("rows", [1, 16_001, 10**6, 10**12])
def test_block_size_stays_bounded_as_row_count_grows(rows):
    assert rows / blocks.block_count(rows) <= blocks.MOST_BLOCK_ROWS
