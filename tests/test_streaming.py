"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

import random
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from crashsift.errors import InputError
from crashsift.operators.validation import faulty_rows
from crashsift.sources.editions import SnapshotTable
from crashsift.sources.tables import read_table
from crashsift.streaming import jobs, jobs_sql
from crashsift.streaming.deliveries import deduplicate_within_batches
from crashsift.streaming.sinks import STATE_STORE_DEFAULTS, TriggerConfig
from tests.made_up import make_edge_case_tables, make_model_tables
from tests.support import (
    assert_same_rows,
    create_data_folder,
    collect_rows,
    write_table,
)

STREAM_SOURCES = ("report_feed", "submitted_scores")
OUTPUT_TABLES = {
    "stream_clean_reports": "clean_messages",
    "stream_daily_audit": "daily_audit",
    "stream_hourly_counts": "hourly_counts",
    "stream_cluster_mix": "cluster_mix",
    "stream_type_suggestions": "type_suggestions",
    "stream_model_accuracy": "monthly_accuracy",
}


def write_input_batches(input_dir: Path, *batch_ids: int) -> None:
    """Write the static tables and the given thirds of each streaming source.

    Source rows are shuffled so that duplicates and older versions arrive in different files.
    """
    for name, rows in make_edge_case_tables().items():
        if name not in STREAM_SOURCES:
            write_table(input_dir / f"{name}.parquet/all.parquet", name, rows)
            continue
        random.Random(1).shuffle(rows)
        for batch_id in batch_ids:
            write_table(
                input_dir / f"{name}.parquet/{batch_id}.parquet",
                name,
                rows[batch_id::3],
            )


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Delete the commit log entry for ``batch_id`` to simulate a crash just after its write."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        for commit_file in output_dir.glob(f"_checkpoints/*/commits/{name}"):
            commit_file.unlink()


def compute_expected_table(input_dir: Path, job_name: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in make_edge_case_tables():
            conn.read_parquet(f"{input_dir}/{name}.parquet/*.parquet").create_view(name)
        return (
            conn.sql(getattr(jobs_sql, job_name.upper())).to_arrow_table().to_pylist()
        )


@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_output_is_exactly_once_after_batch_replay_and_new_files(spark, tmp_path, name):
    job = getattr(jobs, name)
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_input_batches(input_dir, 0, 1)
    job(spark, input_dir, output_dir, pace=TriggerConfig(files_per_batch=1))
    delete_checkpoint_commit(output_dir, 1)
    write_input_batches(input_dir, 2)
    assert_same_rows(
        collect_rows(job(spark, input_dir, output_dir)),
        compute_expected_table(input_dir, name),
    )
    assert_same_rows(
        collect_rows(read_table(spark, output_dir, OUTPUT_TABLES[name])),
        compute_expected_table(input_dir, name),
    )


def test_redelivering_entire_feed_leaves_counts_unchanged(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_input_batches(input_dir, 0, 1, 2)
    jobs.stream_hourly_counts(
        spark, input_dir, output_dir, pace=TriggerConfig(files_per_batch=1)
    )
    delete_checkpoint_commit(output_dir, 2)
    redelivered_rows = make_edge_case_tables()["report_feed"]
    write_table(
        input_dir / "report_feed.parquet/again.parquet", "report_feed", redelivered_rows
    )
    counts = collect_rows(jobs.stream_hourly_counts(spark, input_dir, output_dir))
    assert_same_rows(counts, compute_expected_table(input_dir, "stream_hourly_counts"))


def test_restart_recovers_from_failure_before_publish(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_input_batches(input_dir, 0, 1, 2)

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "_switch", raise_disk_full)
        jobs.stream_hourly_counts(spark, input_dir, output_dir)
    for _ in range(2):
        counts = collect_rows(jobs.stream_hourly_counts(spark, input_dir, output_dir))
        assert_same_rows(
            counts, compute_expected_table(input_dir, "stream_hourly_counts")
        )


@pytest.mark.parametrize("store", ["RocksDB", "HDFSBacked"])
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, awkward, tmp_path, store
):
    session, (conf_key, provider) = spark.newSession(), next(
        iter(STATE_STORE_DEFAULTS.items())
    )
    provider_override = (
        None if store == "RocksDB" else provider.replace("RocksDB", store)
    )
    if provider_override:
        session.conf.set(conf_key, provider_override)
    jobs.stream_hourly_counts(session, awkward, tmp_path)
    offset_log = (tmp_path / "_checkpoints/hourly_counts/offsets/0").read_text()
    assert f"{store}StateStoreProvider" in offset_log
    assert session.conf.get(conf_key, None) == provider_override


def test_hot_key_is_reduced_to_latest_version_per_batch_before_shuffle(spark):
    versions_df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "'busy' AS report", "id"
    )
    output_ids = [
        row.id
        for row in deduplicate_within_batches(versions_df, ["report"], "id").collect()
    ]
    assert max(output_ids) == 29_999
    assert len(output_ids) < 10


def test_messages_are_deduplicated_per_batch_before_shuffle(spark):
    messages_df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "least(id, 99) AS message_id"
    )
    output_ids = [
        row.message_id
        for row in deduplicate_within_batches(messages_df, ["message_id"]).collect()
    ]
    assert set(output_ids) == set(range(100))
    assert output_ids.count(99) < 10


def test_invalid_messages_are_quarantined_once(spark, awkward, tmp_path):
    jobs.stream_clean_reports(spark, awkward, tmp_path)
    invalid_df = faulty_rows(read_table(spark, awkward, "report_feed")).select(
        "message_id", "fault"
    )
    quarantined_df = read_table(spark, tmp_path, "faulty_messages").select(
        "message_id", "fault"
    )
    assert collect_rows(quarantined_df) == collect_rows(invalid_df.distinct())


@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, name):
    write_input_batches(tmp_path)
    for table in STREAM_SOURCES:
        (tmp_path / f"{table}.parquet").mkdir()
    expected = 24 * 7 if name == "stream_hourly_counts" else 0
    assert getattr(jobs, name)(spark, tmp_path).count() == expected


def test_cluster_mix_rejects_different_model_on_restart(spark, tmp_path):
    input_dir = create_data_folder(tmp_path / "in", **make_edge_case_tables())
    jobs.stream_cluster_mix(spark, input_dir, tmp_path / "out")
    other_models_dir = create_data_folder(
        tmp_path / "other", **make_model_tables(seed=1)
    )
    with pytest.raises(InputError, match="another cluster model"):
        jobs.stream_cluster_mix(
            spark, input_dir, tmp_path / "out", models_dir=other_models_dir
        )
