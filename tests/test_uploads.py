"""Tests for loading and validating uploaded CSV exports. The invalid files are synthetic."""

import csv
import io
import random
import re

import pyarrow.parquet as pq
import pytest

from crashsift.errors import MissingColumnsError, ValidationError
from crashsift.operators import duplicates
from crashsift.plans.cleaning import clean_accidents
from crashsift.plans.description import collision_frequency
from crashsift.plans.features import split_accidents
from crashsift.plans.uploads import clean_accident_files, load_accident_files
from crashsift.rules import STUDY_COLUMNS
from crashsift.sources.exports import EXPORT_COLUMNS, header_name, read_export
from crashsift.sources.outputs import BatchTable
from crashsift.sources.tables import read_table
from tests.support import create_data_folder, sort_rows, collect_rows

HEADER = "DATETIME_PST,SEVERITY,X,Y,COLLISION_TYPE"
VALID_ROW = "1/2/2016 7:05,Injury,121.0,14.6,Head-On"
UNSTATED_COLLISION_ROW = "1/2/2016 7:05,Fatal,121,14.6,No Collision Stated"
LONG_TEXT = 'long "" text, ' * 9_000
MISNAMED_COLUMNS = ["DATETIME_PST", "SEVERITY", "Y"]
INVALID_TIMESTAMP_ROW = "now,Fatal,121,14.6,Head-On"
NON_NUMERIC_ROWS = "now,Fatal,NaN, 14.6,Head-On\nnow,Fatal,1d,0x1,Head-On"
QUOTED_ROWS = f'"a ""b"",\r\n\n\\",{VALID_ROW},9\n"",{VALID_ROW}\nc\\,{VALID_ROW}\n5"" by 6",{VALID_ROW}'
COUNT_FIELD_ROWS = (
    f"007,{VALID_ROW}\n-1,{VALID_ROW}\n1234567890,{VALID_ROW}\n 1,{VALID_ROW}"
)

# Maps CSV text to the expected (verdict, offending values, record count, clean row count).
EXPECTED_VALIDATION_RESULTS = {
    None: ("empty", [], 0, 0),
    "": ("empty", [], 0, 0),
    "\ufeff\r\n\n": ("empty", [], 0, 0),
    HEADER: ("accepted", [], 0, 0),
    f"\ufeff\n{HEADER}\r\n\r\n{VALID_ROW}\r\n{VALID_ROW}\n{UNSTATED_COLLISION_ROW}\n\n": (
        "accepted",
        [],
        3,
        2,
    ),
    f'\ufeff"DESC",{HEADER},X\n{QUOTED_ROWS}': ("accepted", [], 4, 4),
    f'DESC,{HEADER}\n"{LONG_TEXT}",{VALID_ROW}\n"""""",{VALID_ROW}': (
        "accepted",
        [],
        2,
        2,
    ),
    f"killed_total,{HEADER}\n{COUNT_FIELD_ROWS}": ("accepted", [], 4, 4),
    f'{HEADER}\n1/2/2016 7:05,"Fatal",+1.21e2,.146E+2,Multiple': ("accepted", [], 1, 1),
    f"{HEADER}\n{VALID_ROW},\n{VALID_ROW}": ("malformed", [], 2, 0),
    "X,y\n1,2,3": ("malformed", [], 1, 0),
    "y,COLLISION_TYPE,X, SEVERITY\n1,2": ("missing_columns", MISNAMED_COLUMNS, 1, 0),
    f"{HEADER}\n,,,,odd\n,b\n,B\n,b": ("bad_severity", ["B", "b"], 4, 0),
    f"{HEADER}\n,,,,odd\n{VALID_ROW} \n,": (
        "bad_collision_type",
        ["Head-On ", "odd"],
        3,
        0,
    ),
    f'{HEADER}\n{VALID_ROW}\n""\n ': ("missing_value", [], 3, 0),
    f"{HEADER}\n{NON_NUMERIC_ROWS}": ("missing_value", [], 2, 0),
    f"{HEADER}\n{INVALID_TIMESTAMP_ROW}\n{UNSTATED_COLLISION_ROW.replace('121', '1e999')}": (
        "out_of_bounds",
        [],
        2,
        0,
    ),
    f"{HEADER}\n{VALID_ROW}\n{UNSTATED_COLLISION_ROW.replace('1/2', '2/30')}": (
        "bad_time",
        [],
        2,
        0,
    ),
}


def make_uploads(csv_texts) -> list[dict]:
    return [
        {"file_id": i, "file_name": "a.csv", "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]


def cast_value(text: str | None, data_type: str) -> object:
    if not text or data_type == "string":
        return text or None
    if data_type == "int":
        return int(text) if re.fullmatch("[0-9]{1,9}", text) else None
    decimal_pattern = r"[-+]?([0-9]+\.?|[0-9]*\.[0-9]+)([eE][-+]?[0-9]+)?"
    return float(text) if re.fullmatch(decimal_pattern, text) else None


def load_uploads_reference(files: list[dict]) -> list[dict]:
    loaded_rows = []
    for file in files:
        text = (file["csv_text"] or "").removeprefix("\ufeff")
        csv_rows = [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ]
        header, *records = csv_rows or [[]]
        if any(header_name(column) not in header for column in STUDY_COLUMNS):
            continue
        for record_no, fields in enumerate(records, 1):
            if len(fields) > len(header):
                continue
            fields_by_name = {
                name: fields[header.index(name)] for name in header[: len(fields)]
            }
            values = {
                column: cast_value(fields_by_name.get(header_name(column)), data_type)
                for column, data_type in EXPORT_COLUMNS.items()
            }
            loaded_rows.append(
                {"file_id": file["file_id"], "record_no": record_no, **values}
            )
    return sort_rows(loaded_rows)


def test_sample_uploads_match_reference_csv_parser(spark, sample_data):
    files = pq.read_table(sample_data / "sf0.01/accident_files.parquet").to_pylist()
    assert collect_rows(
        load_accident_files(spark, sample_data / "sf0.01")
    ) == load_uploads_reference(files)


def test_invalid_uploads_match_reference_csv_parser(spark, tmp_path):
    files = make_uploads(EXPECTED_VALIDATION_RESULTS)
    output_dir = tmp_path / "out"
    loaded_df = load_accident_files(
        spark, create_data_folder(tmp_path, accident_files=files), output_dir
    )
    assert collect_rows(loaded_df) == load_uploads_reference(files)
    rejected_files = read_table(spark, output_dir, "refused_files").collect()
    missing_columns_by_file = {
        row.file_id: row.missing_columns for row in rejected_files
    }
    assert sorted(missing_columns_by_file) == [0, 1, 2, 10, 11]
    assert missing_columns_by_file[11] == MISNAMED_COLUMNS
    overlong_records = (
        read_table(spark, output_dir, "overlong_records").drop("batch").collect()
    )
    assert overlong_records == [(9, 1, f"{VALID_ROW},")]


def test_csv_round_trip_preserves_random_strings(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "\\", " ", "a", "é", "🚗"]
    columns = ["description", "road", "address"]
    csv_texts = []
    expected = []
    for _ in range(300):
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(map(header_name, [*columns, *STUDY_COLUMNS]))
        for _ in range(rng.randrange(6)):
            fields = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in columns]
            writer.writerow(fields)
            expected.append(tuple(field or None for field in fields))
        csv_texts.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
    loaded_df = load_accident_files(
        spark, create_data_folder(tmp_path, accident_files=make_uploads(csv_texts))
    )
    assert (
        loaded_df.orderBy("file_id", "record_no").select(columns).collect() == expected
    )


def test_bare_carriage_return_is_not_a_record_delimiter(spark, tmp_path):
    input_dir = create_data_folder(
        tmp_path, accident_files=make_uploads([f"DESC,{HEADER}\na\rb,{VALID_ROW}"])
    )
    assert [
        row.description for row in load_accident_files(spark, input_dir).collect()
    ] == ["a\rb"]


def test_rejects_file_on_first_failed_check(spark, tmp_path):
    input_dir = create_data_folder(
        tmp_path, accident_files=make_uploads(EXPECTED_VALIDATION_RESULTS)
    )
    output_dir = tmp_path / "out"
    verdicts = collect_rows(clean_accident_files(spark, input_dir, output_dir))
    assert [tuple(row.values())[1:] for row in verdicts] == list(
        EXPECTED_VALIDATION_RESULTS.values()
    )
    clean_df = read_table(spark, output_dir, "clean_file_rows")
    clean_counts_by_file = {
        row["file_id"]: row["clean_rows"] for row in verdicts if row["clean_rows"]
    }
    assert dict(clean_df.groupBy("file_id").count().collect()) == clean_counts_by_file
    assert clean_df.select("hour", "time_bin").distinct().collect() == [
        (7, "Morning (6-12)")
    ]


@pytest.mark.parametrize(
    ("job", "table", "ledger"),
    [
        (load_accident_files, "loaded_accidents", "loaded_uploads"),
        (clean_accident_files, "clean_file_rows", "file_verdicts"),
    ],
)
def test_rerun_after_interruption_is_idempotent(
    spark, tmp_path, monkeypatch, job, table, ledger
):
    files = make_uploads([f"{HEADER}\n{VALID_ROW}"] * 3)
    output_dir = tmp_path / "out"
    job(
        spark,
        create_data_folder(tmp_path / "first", accident_files=files[:1]),
        output_dir,
    )
    input_dir = create_data_folder(tmp_path / "second", accident_files=files)
    original_write = BatchTable.write

    def fail_on_ledger_write(self, batch_id, df):
        if ledger in self.path:
            raise InterruptedError
        return original_write(self, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", fail_on_ledger_write)
        job(spark, input_dir, output_dir)
    for _ in range(2):
        assert [
            row["file_id"] for row in collect_rows(job(spark, input_dir, output_dir))
        ] == [0, 1, 2]
    assert [
        row["file_id"] for row in collect_rows(read_table(spark, output_dir, table))
    ] == [0, 1, 2]


def test_ingests_uploads_from_csv_folder(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    valid_csv = f"\ufeff{HEADER}\r\n{VALID_ROW}"
    file_contents = {
        "a 100%.csv": valid_csv,
        "b.CSV": "X\n1",
        "c d.csv": "",
        "notes.txt": "X",
    }
    for name, text in file_contents.items():
        (input_dir / name).write_bytes(text.encode())
    clean_accident_files(spark, input_dir, output_dir, csv_folder=True)
    (input_dir / "b.CSV").write_text(f"{HEADER}\n{VALID_ROW}")
    clean_accident_files(spark, input_dir, output_dir, csv_folder=True)
    verdicts_df = read_table(spark, output_dir, "file_verdicts").select(
        "file_name", "verdict"
    )
    assert sorted(verdicts_df.collect()) == [
        ("a 100%.csv", "accepted"),
        ("b.CSV", "accepted"),
        ("b.CSV", "missing_columns"),
        ("c d.csv", "empty"),
    ]
    assert load_accident_files(spark, input_dir, csv_folder=True).count() == 2


def test_accepts_csv_export_in_place_of_archive(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    records = f'"two\nlines, ""quoted""",{VALID_ROW}\n,{VALID_ROW}\n,{UNSTATED_COLLISION_ROW}\n'
    export_path.write_text(f"\ufeffDESC,{HEADER}\n{records}")
    assert collision_frequency(spark, export_path).collect() == [
        ("Head-On", 2, 100.0, 1)
    ]
    (tmp_path / "short.csv").write_text("SEVERITY,X,Y\nFatal,121,14.6\n")
    with pytest.raises(MissingColumnsError, match="datetime_pst, collision_type"):
        collision_frequency(spark, tmp_path / "short.csv")
    (tmp_path / "empty.csv").touch()
    with pytest.raises(
        MissingColumnsError, match="datetime_pst, severity, x, y, collision_type"
    ):
        collision_frequency(spark, tmp_path / "empty.csv")


@pytest.mark.parametrize("block_bytes", [700, 2**27])
def test_export_rows_match_upload_rows_for_any_partition_size(
    spark, tmp_path, block_bytes
):
    rng = random.Random(0)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", '",', ',"', " ", "é"]
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(["DESC", "ROAD", "DESC", *HEADER.split(",")])
    for token_limit in (*[6] * 400, 2_000):
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(3)
        )
    excluded_verdicts = ("empty", "missing_columns")
    csv_texts = [
        text
        for text, (verdict, *_) in EXPECTED_VALIDATION_RESULTS.items()
        if verdict not in excluded_verdicts
    ]
    csv_texts = [text for text in csv_texts if HEADER in text and LONG_TEXT not in text]
    csv_texts.append(buffer.getvalue())
    for i, text in enumerate(csv_texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    reports_df, overlong_df = read_export(session, f"{tmp_path}/*.csv")
    columns = reports_df.drop("row_id").columns
    uploaded_df = load_accident_files(
        spark, create_data_folder(tmp_path, accident_files=make_uploads(csv_texts))
    )
    actual_rows = sorted(map(repr, reports_df.select(columns).collect()))
    assert actual_rows == sorted(map(repr, uploaded_df.select(columns).collect()))
    assert reports_df.select("row_id").distinct().count() == len(actual_rows)
    assert [row.overlong_record for row in overlong_df.collect()] == [f"{VALID_ROW},"]


def test_cleaning_export_quarantines_overlong_records(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    output_dir = tmp_path / "out"
    export_path.write_text(
        f'{HEADER},DESC,X\n{VALID_ROW},"{LONG_TEXT}",999\n{VALID_ROW},one,field,too many\n'
    )
    assert [
        row.x for row in clean_accidents(spark, export_path, output_dir).collect()
    ] == [121.0]
    assert read_table(spark, output_dir, "overlong_records").count() == 1
    with pytest.raises(ValidationError, match="malformed"):
        clean_accidents(spark, export_path, strict=True)


def test_split_is_independent_of_export_row_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(duplicates, "COPIES_PER_RUN", 7)
    records = [VALID_ROW.replace("121.0", f"121.0{i:03}") for i in range(170)] + [
        VALID_ROW
    ] * 30
    splits = []
    for name, ordered_records in (
        ("forward.csv", records),
        ("backward.csv", records[::-1]),
    ):
        (tmp_path / name).write_text("\n".join([HEADER, *ordered_records]))
        splits.append(collect_rows(split_accidents(spark, tmp_path / name)))
    assert splits[0] == splits[1]
    assert len({row["row_id"] for row in splits[0]}) == 200
