"""Tests for validation, the cleaned study tables and upserting corrections into the archive."""

import math
from datetime import datetime

import pytest

from crashsift.errors import InputError, MissingColumnsError, ValidationError
from crashsift.functions.addresses import capitalize_words, standardize_address
from crashsift.operators.validation import clean_rows
from crashsift.plans.cleaning import (
    clean_accidents,
    clean_address_records,
    known_collision_rows,
    upsert_accident_reports,
)
from crashsift.plans.quality import audit_accidents, clean_value_ranges
from crashsift.rules import UNSTATED, StudyRules
from crashsift.session import create_small_dataframe
from crashsift.sources.tables import read_reports, read_table
from tests.made_up import make_accident, make_edge_case_tables, add_row_ids
from tests.support import create_data_folder, collect_rows, collect_column, write_table


def test_every_report_is_kept_rejected_or_unstated(spark, tmp_path):
    unstated = make_accident(collision_type=UNSTATED)
    reports = [make_accident(), unstated, unstated | {"x": 999.0}]
    folder = create_data_folder(tmp_path, accident_reports=add_row_ids(reports))
    output = tmp_path / "out"
    assert collect_column(clean_accidents(spark, folder, output), "row_id") == [1]
    rejected = collect_rows(read_table(spark, output, "rejected_accidents"))
    assert [(row["row_id"], row["fault"]) for row in rejected] == [(3, "out_of_bounds")]
    assert collect_rows(read_table(spark, output, "cleaning_report")) == [
        {"rows_read": 3, "rejected": 1, "unstated": 1, "kept": 1}
    ]


@pytest.mark.parametrize("job", [clean_accidents, clean_address_records])
def test_rerun_overwrites_output_table(spark, tmp_path, job):
    for count in (3, 2):
        reports = add_row_ids([make_accident(address="a")] * count)
        folder = create_data_folder(tmp_path / str(count), accident_reports=reports)
        assert job(spark, folder, tmp_path / "out").count() == count


@pytest.mark.parametrize(
    ("first", "check", "offenders"),
    [
        (0, "bad_severity", ["Minor", "fatal"]),
        (2, "bad_collision_type", ["Rollover"]),
        (3, "missing_value", []),
        (4, "out_of_bounds", []),
        (5, "bad_time", []),
    ],
)
def test_strict_cleaning_raises_on_first_failed_check(
    spark, tmp_path, first, check, offenders
):
    reports = [
        make_accident(severity="fatal"),
        make_accident(severity="Minor"),
        make_accident(collision_type="Rollover"),
        make_accident(x=math.nan),
        make_accident(x=999.0, collision_type=UNSTATED),
        make_accident(datetime_pst="soon"),
    ]
    folder = create_data_folder(
        tmp_path, accident_reports=add_row_ids(reversed(reports[first:]))
    )
    with pytest.raises(ValidationError) as exc_info:
        clean_accidents(spark, folder, tmp_path / "out", strict=True)
    assert (exc_info.value.check, exc_info.value.offenders) == (check, offenders)
    assert not (tmp_path / "out").exists()


def test_parses_free_form_timestamps_when_enabled(spark, tmp_path):
    reports = add_row_ids([make_accident(datetime_pst="Apr 2, 2016 4:10 pm")])
    folder = create_data_folder(tmp_path, accident_reports=reports)
    rules = StudyRules(free_form_times=True)
    assert clean_accidents(spark, folder, strict=True, rules=rules).first().hour == 16


@pytest.mark.parametrize(
    "job",
    [clean_accidents, clean_address_records, known_collision_rows, audit_accidents],
)
def test_error_lists_all_missing_columns(spark, awkward, tmp_path, job):
    reports_df = read_reports(spark, awkward)
    reports_df.drop("severity", "y").write.parquet(
        str(tmp_path / "accident_reports.parquet")
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        job(spark, str(tmp_path))
    assert exc_info.value.columns == ["severity", "y"]


def test_custom_rules_override_bounds_and_collision_types(spark, tmp_path):
    reports = [
        make_accident(),
        make_accident(x=-3.5, y=-40.0, collision_type="Rollover"),
    ]
    rules = StudyRules(
        collision_types=("Rollover",), x_range=(-4.0, -3.5), y_range=(-41.0, -39.0)
    )
    folder = create_data_folder(tmp_path, accident_reports=add_row_ids(reports))
    assert collect_column(clean_rows(read_reports(spark, folder), rules), "row_id") == [
        2
    ]
    assert collect_column(clean_accidents(spark, folder, rules=rules), "row_id") == [2]
    with pytest.raises(InputError, match="Rollover"):
        clean_value_ranges(spark, folder, rules=rules)


def test_standardizes_addresses_idempotently(spark):
    expected = {
        "ELM N.B. Bgy Ashgrove": "Elm (NB) Brgy. Ashgrove",
        "Elm Ave. Q.C.": "Elm Avenue Quezon City.",
        "  élm\t\r\nÑU-o'x  ": "Élm Ñu-o'x",
        "İZMİR ΟΔΟΣ straße 3RD": "İzmi̇r Οδος Straße 3rd",
        "Avenida Ave, snb ave\xa0sb (sb)": "Avenida Ave, Snb Ave\xa0sb (SB)",
    }
    df = create_small_dataframe(spark, [(text,) for text in expected], "raw string")
    df = df.withColumns(
        {"once": standardize_address("raw"), "plain": capitalize_words("raw")}
    )
    for row in df.withColumn("twice", standardize_address("once")).collect():
        assert row.once == row.twice == expected[row.raw]
        assert row.plain.split() == [
            word for word in row.plain.replace("\xa0", " ").split(" ")
        ]


def test_incremental_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    tables = make_edge_case_tables()
    expected = collect_rows(
        upsert_accident_reports(spark, create_data_folder(tmp_path / "all", **tables))
    )
    feed = tables["report_feed"]
    for batch_id, batch in enumerate([feed[200:], feed[:200], feed[100:300]]):
        folder = create_data_folder(
            tmp_path / str(batch_id), **{**tables, "report_feed": batch}
        )
        merged_df = upsert_accident_reports(spark, folder, tmp_path / "out")
    assert collect_rows(merged_df) == expected


def test_upsert_recovers_from_partial_write_and_quarantines_invalid_messages(
    spark, tmp_path
):
    common_fields = {"sent_at": datetime(2016, 1, 1)}
    feed = [
        make_accident(
            message_id=1, incidentdetails_id="a", severity="Fatal", **common_fields
        ),
        make_accident(
            message_id=2, incidentdetails_id="a", severity="grave", **common_fields
        ),
        make_accident(message_id=3, **common_fields),
    ]
    archive = add_row_ids([make_accident(incidentdetails_id="a")])
    folder = create_data_folder(
        tmp_path, accident_reports=archive, report_feed=feed * 2
    )
    output = tmp_path / "out"
    uncommitted_file = (
        output / "current_reports.parquet/_editions/slot-0/part=2015/unfinished.parquet"
    )
    write_table(uncommitted_file, "report_feed", feed)
    merged_df = upsert_accident_reports(spark, folder, output)
    assert [(row.outcome, row.severity) for row in merged_df.collect()] == [
        ("updated", "Fatal")
    ]
    rejection_reasons = collect_column(
        read_table(spark, output, "quarantined_messages"), "fault"
    )
    assert rejection_reasons == ["bad_severity", "missing_identifier"]


def test_upsert_rerun_includes_new_archive_rows(spark, tmp_path):
    tables = make_edge_case_tables()
    full_folder = create_data_folder(tmp_path / "whole", **tables)
    tables["accident_reports"] = tables["accident_reports"][:50]
    partial_folder = create_data_folder(tmp_path / "early", **tables)
    before = collect_rows(
        upsert_accident_reports(spark, partial_folder, tmp_path / "out")
    )
    after = collect_rows(upsert_accident_reports(spark, full_folder, tmp_path / "out"))
    assert before != after == collect_rows(upsert_accident_reports(spark, full_folder))
    assert read_table(spark, tmp_path / "out", "current_reports").count() == len(after)


def test_upsert_rewrites_only_changed_year_partitions(spark, tmp_path):
    def make_report(year: int, report_id: str, **overrides) -> dict:
        return make_accident(
            datetime_pst=f"1/1/{year} 1:00", incidentdetails_id=report_id, **overrides
        )

    def list_part_files() -> set:
        return set((tmp_path / "out/current_reports.parquet").rglob("part-*.parquet"))

    archive = add_row_ids(
        [make_report(2010, "a"), make_report(2011, "b"), make_report(2012, "c")]
    )
    folder = create_data_folder(tmp_path / "first", accident_reports=archive)
    upsert_accident_reports(spark, folder, tmp_path / "out")
    initial_files = list_part_files()
    upsert_accident_reports(spark, folder, tmp_path / "out")
    assert list_part_files() == initial_files
    feed = [make_report(2012, "b", message_id=1, sent_at=datetime(2016, 1, 1))]
    folder = create_data_folder(
        tmp_path / "second", accident_reports=archive, report_feed=feed
    )
    merged_df = upsert_accident_reports(spark, folder, tmp_path / "out")
    assert [row["occurred_at"].year for row in collect_rows(merged_df)] == [
        2010,
        2012,
        2012,
    ]
    assert {file.parent.name for file in list_part_files() - initial_files} == {
        "part=2012"
    }
