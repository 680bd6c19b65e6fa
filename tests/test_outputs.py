"""Tests for job outputs and the command-line interface."""

import pytest

from crashsift.catalog import JOBS
from crashsift.cli import main
from crashsift.plans.description import describe_accidents
from crashsift.plans.features import (
    cluster_features,
    one_hot_categories,
    prepare_classifier_table,
    select_model_columns,
)
from crashsift.session import cached, get_checkpoint_dir
from crashsift.sources import files
from crashsift.sources.editions import SnapshotTable
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import read_table
from tests.made_up import make_accident, add_row_ids
from tests.support import assert_same_rows, create_data_folder, collect_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    invalid_report = make_accident(severity="", collision_type=None)
    reports = [
        make_accident(),
        make_accident(x=121.04, severity="Fatal"),
        invalid_report,
    ]
    return create_data_folder(
        tmp_path_factory.mktemp("few"), accident_reports=add_row_ids(reports)
    )


def test_describe_accidents_output_matches_individual_jobs(
    spark, folder, awkward, tmp_path
):
    describe_accidents(spark, folder, tmp_path)
    describe_accidents(spark, awkward, tmp_path)
    names = {path.stem for path in tmp_path.glob("*.parquet")} - {
        "overview",
        "accident_counts",
    }
    assert len(names) == 14
    for name in names:
        written_df = read_table(spark, tmp_path, name)
        expected_df = JOBS[name](spark, awkward)
        assert_same_rows(collect_rows(written_df), collect_rows(expected_df))


def test_classifier_columns_lists_features_and_targets(spark, folder, tmp_path):
    classifier_df = prepare_classifier_table(spark, folder, tmp_path)
    roles = collect_rows(read_table(spark, tmp_path, "classifier_columns"))
    assert [row["role"] for row in roles] == ["feature"] * 7 + ["target"] * 7
    assert [row["name"] for row in roles] == classifier_df.drop(
        "row_id", "hour"
    ).columns


def test_selects_model_columns_by_exact_name_or_prefix(spark, folder, tmp_path):
    names = {
        "features": ("severity", "hour", "X", "sever"),
        "targets": ("datetime_pst",),
    }
    selected_df = select_model_columns(spark, folder, tmp_path, **names).orderBy(
        "role", "position"
    )
    features = ["hour", "hour_sin", "hour_cos", "severity_Fatal", "severity_Property"]
    assert [row.column_name for row in selected_df.collect()] == [
        *features,
        "datetime_pst",
    ]
    assert [row.mean for row in selected_df.collect()][3:] == [0.5, 0.5, None]
    assert read_table(spark, tmp_path, "feature_table").columns == ["row_id", *features]


def test_one_hot_names_and_scaler_params_are_in_metadata_and_tables(
    spark, folder, tmp_path
):
    names = ["severity_", "severity_Fatal", "severity_Property"]
    encoded_df = one_hot_categories(spark, folder, tmp_path)
    assert encoded_df.schema["severity_flags"].metadata == {"names": names}
    assert (
        dict(read_table(spark, tmp_path, "flag_names").collect())["severity_flags"]
        == names
    )
    params = cluster_features(spark, folder, tmp_path).schema["x_scaled"].metadata
    assert params == pytest.approx({"mean": 121.02, "scale": 0.02})
    assert collect_rows(read_table(spark, tmp_path, "scaling"))[0] == {
        "column_name": "x",
        **params,
    }


def test_temp_output_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (OutputFolder(spark, None, "job").path for _ in range(2))
    assert first != second
    assert first.startswith(get_checkpoint_dir(spark))


def test_publish_keeps_table_readable_and_expires_old_snapshots(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, f"{tmp_path}/live.parquet")
    create_text, snapshot_dfs = files.create_text, []

    def read_before_commit(*args):
        snapshot_dfs.append(read_table(spark, tmp_path, "live"))
        assert [df.count() for df in snapshot_dfs[-2:]] == [
            *range(1, len(snapshot_dfs) + 1)
        ][-2:]
        create_text(*args)

    table.publish(spark.range(1))
    monkeypatch.setattr(files, "create_text", read_before_commit)
    for row_count in range(2, 8):
        table.publish(spark.range(row_count))
    assert (table.edition(), read_table(spark, tmp_path, "live").count()) == (6, 7)
    assert len(list(tmp_path.glob("live.parquet/_editions/*"))) == table.keep + 1


def test_cached_unpersists_only_what_it_persisted(spark):
    with cached(spark.range(3)) as outer_df:
        with cached(spark.range(3)):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


@pytest.mark.usefixtures("spark")
def test_cli_accepts_custom_coordinate_bounds(folder, capsys):
    assert main(["collision_frequency", folder, "--x-range", "121.03", "122"]) == 0
    assert "|Rear-End|1|100.0|" in capsys.readouterr().out.replace(" ", "")
    assert main(["collision_frequency", folder, "--x-range", "122"]) == 1


@pytest.mark.usefixtures("spark")
def test_cli_reports_invalid_input_on_stderr(folder, capsys):
    assert main(["clean_accidents", folder, "--strict"]) == 1
    assert "check bad_severity failed for 1 rows" in capsys.readouterr().err
    assert main(["clean_accidents", folder, folder]) == 1
    assert "holds the input" in capsys.readouterr().err
    assert main(["clean_accidents", f"{folder}/absent"]) == 1
    assert "Path does not exist" in capsys.readouterr().err
