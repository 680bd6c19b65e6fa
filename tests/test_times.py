"""Tests for parsing local accident timestamps and deriving time features."""

import re
from datetime import datetime
from itertools import product

import pytest

from crashsift.functions.free_form_times import parse_free_form_timestamp
from crashsift.functions.times import encode_cyclic, parse_standard_timestamp, time_bin
from crashsift.operators.validation import clean_rows
from crashsift.plans.cleaning import parse_free_form_times
from crashsift.session import create_small_dataframe
from tests.made_up import make_accident, add_row_ids
from tests.support import create_data_folder, collect_rows, collect_column

TIMESTAMP_FORMATS = {
    r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d": "%Y-%m-%dT%H:%M:%S",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:[0-5]\d [AP]M": "%m/%d/%Y %I:%M:%S %p",
}


def parse_timestamp_reference(text: str) -> datetime | None:
    for pattern, fmt in TIMESTAMP_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII | re.IGNORECASE):
            try:
                return datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def make_timestamp_strings() -> list[str]:
    texts = ["", " 1/1/2015 1:00", "1/1/2015 1:00 ", "1/1/2015 1:00\n"]
    texts += ["١/1/2015 1:00", "1/1/15 1:00"]
    years = (0, 1, 4, 1582, 1900, 2000, 2015, 2016, 9999)
    for year, month, day in product(years, range(14), range(33)):
        texts += [
            f"{year:04}-{month:02}-{day:02} 02:30:00",
            f"{month}/{day}/{year:04} 2:30",
            f"{month:02}/{day:02}/{year:04} 12:00:01 AM",
        ]
    for hour, min_sec in product(
        range(26), ("00:00", "59:59", "60:00", "00:60", "5:00", "12:12")
    ):
        texts += [f"2012-12-12{separator}{hour:02}:{min_sec}" for separator in " Tt_"]
        for hour_text in (str(hour), f"{hour:02}"):
            am_pm_suffixes = ("", " AM", " pm", " Pm", "PM")
            texts += [
                f"12/12/2012 {hour_text}:{min_sec}{suffix}" for suffix in am_pm_suffixes
            ]
            texts.append(f"12/12/2012 {hour_text}:{min_sec[:-3]}")
    return texts


def test_standard_timestamps_match_reference_parser(spark):
    df = create_small_dataframe(
        spark, [(text,) for text in make_timestamp_strings()], "text string"
    )
    parsed = collect_rows(df.withColumn("time", parse_standard_timestamp("text")))
    expected = {
        text: parse_timestamp_reference(text) for text in make_timestamp_strings()
    }
    assert {row["text"]: row["time"] for row in parsed} == expected


def test_clean_rows_time_columns_match_reference_parser(spark):
    reports = [make_accident(datetime_pst=text) for text in make_timestamp_strings()]
    schema = "datetime_pst string, severity string, x double, y double, collision_type string"
    rows = collect_rows(clean_rows(create_small_dataframe(spark, reports, schema)))
    assert len(rows) == sum(
        parse_timestamp_reference(text) is not None for text in make_timestamp_strings()
    )
    for row in rows:
        expected = parse_timestamp_reference(row["datetime_pst"])
        assert (row["occurred_at"], row["year"], row["hour"]) == (
            expected,
            expected.year,
            expected.hour,
        )


def test_parses_free_form_timestamps(spark):
    expected = {
        "10 March 2010 12:42": datetime(2010, 3, 10, 12, 42),
        "01-JAN-2016 8:34": datetime(2016, 1, 1, 8, 34),
        "Apr 2, 2016 4:10 pm": datetime(2016, 4, 2, 16, 10),
        "Sunday, Sept. 1st, 2013 at 12 a.m.": datetime(2013, 9, 1, 0, 0),
        " 2014/7/4 23:59:58.25 ": datetime(2014, 7, 4, 23, 59, 58, 250_000),
        "20140704T06:05": datetime(2014, 7, 4, 6, 5),
        "1.2.16 9:00": datetime(2016, 1, 2, 9, 0),
        "13/2/99 9:00": datetime(1999, 2, 13, 9, 0),
        "3/8/2015 2:30": datetime(2015, 3, 8, 2, 30),
        "2016-01-02T03:04:05Z": datetime(2016, 1, 2, 11, 4, 5),
        "2016-01-02 03:04:05+08:00": datetime(2016, 1, 2, 3, 4, 5),
        "2015-03-07 13:00 -0530": datetime(2015, 3, 8, 2, 30),
        "20160102T030405": datetime(2016, 1, 2, 3, 4, 5),
        "Sat Jan 2 03:04:05 2016": datetime(2016, 1, 2, 3, 4, 5),
        "Sat Jan  2 23:04:05 UTC 2016": datetime(2016, 1, 3, 7, 4, 5),
        "3:04 PM January 2, 2016": datetime(2016, 1, 2, 15, 4),
        "2016-01-02 03:04:59.999999999": datetime(2016, 1, 2, 3, 4, 59, 999_999),
    }
    invalid = [
        "30 February 2015 1:00",
        "14/31/2012 9:40",
        "0000-00-00 00:00:00",
        "1 Jan 0000 1:00",
    ]
    invalid += ["May 5, 2015 13:00 pm", "5 May 2015 24:00", "5 May 2015"]
    invalid += ["2016-01-02 03:04+25:00", "9999-12-31 23:00Z", "2016-01-02 03:04:051"]
    invalid += ["5 Mayhem 2015 1:00", "###", "", None]
    df = create_small_dataframe(
        spark, [(text,) for text in [*expected, *invalid]], "text string"
    )
    parsed = collect_rows(df.withColumn("time", parse_free_form_timestamp("text")))
    assert {row["text"]: row["time"] for row in parsed} == expected | dict.fromkeys(
        invalid
    )


def test_recovered_timestamps_report_matched_format(spark, tmp_path):
    texts = ["1/2/2016 3:04", "9 June 2014 11:40", "not recorded", None]
    reports = add_row_ids(make_accident(datetime_pst=text) for text in texts)
    parsed = collect_rows(
        parse_free_form_times(
            spark, create_data_folder(tmp_path, accident_reports=reports)
        )
    )
    assert [(row["status"], row["layout"], row["hour"]) for row in parsed] == [
        ("standard", None, 3),
        ("recovered", "day_name_year", 11),
        ("unparseable", None, None),
        ("missing", None, None),
    ]


def test_time_bins_include_lower_bound(spark):
    hours_df = create_small_dataframe(
        spark, [(hour,) for hour in (-1, 0, 5, 6, 12, 23, 24)], "hour int"
    )
    bins = collect_column(hours_df.withColumn("bin", time_bin()), "bin")
    labels = [label and label.split()[0] for label in bins]
    assert labels == [None, "Night", "Night", "Morning", "Afternoon", "Evening", None]


def test_cyclic_encoding_maps_hours_to_unit_circle(spark):
    rows = collect_rows(
        spark.range(0, 24, 6).toDF("hour").withColumns(encode_cyclic("hour"))
    )
    assert [row["hour_sin"] for row in rows] == pytest.approx([0, 1, 0, -1])
    assert [row["hour_cos"] for row in rows] == pytest.approx([1, 0, -1, 0])
