"""Readers for CSV exports of the accident register.

Exports have different schemas, but Spark's CSV reader applies one header to all files. They are
therefore parsed with regular expressions, using each file's own header. Small uploads and large
files differ only in how they are split into records.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashsift.operators.duplicates import replicate_rows
from crashsift.rules import STUDY_COLUMNS
from crashsift.session import create_small_dataframe
from crashsift.sources.files import create_scratch_dir, working_folder
from crashsift.sources.records import BLOCK_KEY, read_records

log = logging.getLogger(__name__)

# The 26 columns of an export, in their usual order.
EXPORT_COLUMNS = {
    "location_text": "string",
    "road": "string",
    "weather": "string",
    "light": "string",
    "description": "string",
    "reporting_agency": "string",
    "main_cause": "string",
    "incidentdetails_id": "string",
    "date_utc": "string",
    "time_utc": "string",
    "address": "string",
    "killed_driver": "int",
    "killed_passenger": "int",
    "killed_pedestrian": "int",
    "injured_driver": "int",
    "injured_passenger": "int",
    "injured_pedestrian": "int",
    "killed_uncategorized": "int",
    "injured_uncategorized": "int",
    "killed_total": "int",
    "injured_total": "int",
    "datetime_pst": "string",
    "severity": "string",
    "x": "double",
    "y": "double",
    "collision_type": "string",
}

_NUMBER_PATTERNS = {
    "int": r"^\d{1,9}\z",
    "double": r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}

# Quoting can only begin at the start of a field, and a doubled (escaped) quote does not end it.
# Quantifiers are possessive: matching never backtracks and needs no stack, however long a field is.
_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_PATTERN = r'(?:"[^"]*+")++'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"
_RECORD_PATTERN = (
    rf"(?:\A{_BYTE_ORDER_MARK})?+"
    rf'((?:[^"\r\n]++|(?<![^,\n{_BYTE_ORDER_MARK}]){_QUOTED_PATTERN}|"|\r(?!\n))*+)'
    r"(?:\r?\n|\z)"
)


class Export(NamedTuple):
    """An export's parsed ``reports`` and its ``overlong`` records (more fields than the header)."""

    reports: DataFrame
    overlong: DataFrame


def header_name(column: str) -> str:
    """Return the CSV header name for ``column``."""
    if column == "description":
        return "DESC"
    return column if EXPORT_COLUMNS[column] == "int" else column.upper()


def parse_uploads(
    uploads: DataFrame, columns: Sequence[str] = tuple(EXPORT_COLUMNS)
) -> DataFrame:
    """Parse uploads (``file_id``, ``file_name``, ``csv_text``) into one row per data record.

    Each row has a 1-based ``record_no``, the typed ``columns``, and ``overlong_record``: the raw
    text if it has more fields than the header. ``empty`` and ``missing_columns`` describe its file.
    A file without records is represented by one row whose ``record_no`` is null.
    """
    lines = F.array_remove(F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN)), "")
    lines_df = uploads.select("file_id", "file_name", lines.alias("lines"))
    data_lines = F.posexplode_outer(F.slice("lines", 2, F.size("lines")))
    records = _with_header_layout(lines_df, F.get("lines", 0), columns).select(
        "*", data_lines.alias("line_index", "text")
    )
    return _with_parsed_values(records, columns).select(
        "file_id",
        "file_name",
        (F.col("line_index") + 1).cast("long").alias("record_no"),
        (F.col("width") == 0).alias("empty"),
        "missing_columns",
        "overlong_record",
        *columns,
    )


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.csv`` files in ``folder`` as uploads (``file_id``, ``file_name``, ``csv_text``).

    ``file_id`` is a hash of the name and content, so a corrected file counts as a new upload.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .load(folder)
    )
    nonempty = files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").cast("string").alias("csv_text"),
    )
    # Spark lists zero-byte files but never scans them; add them back so they are still validated.
    names = [(unquote(path.rsplit("/", 1)[-1]),) for path in files.inputFiles()]
    empty = create_small_dataframe(spark, names, "file_name string").join(
        nonempty, "file_name", "left_anti"
    )
    uploads = nonempty.unionByName(empty, allowMissingColumns=True)
    return uploads.select(F.xxhash64("file_name", "csv_text").alias("file_id"), "*")


def read_export(spark: SparkSession, path: str) -> Export:
    """Read exports of any size as an archive, with the same parsing rules as `parse_uploads`.

    A column is dropped if it is missing from every header, a study column if it is missing from
    any. A report's ``row_id`` is a 64-bit hash of its values and its index among duplicates, so it
    is independent of record and file order. Both tables are materialized in a scratch directory.
    """
    columns = list(EXPORT_COLUMNS)
    folder = create_scratch_dir(spark, "export")
    with working_folder(spark, "records") as tmp_dir:
        records = _materialize_parquet(read_records(spark, path), f"{tmp_dir}/records")
        header = F.min(F.min(F.struct("block", "line_no", "text"))).over(
            Window.partitionBy("file")
        )
        headers = records.groupBy(*BLOCK_KEY).agg(header.alias("first"))
        layouts = _materialize_parquet(
            _with_header_layout(headers, F.col("first.text"), columns),
            f"{tmp_dir}/layouts",
        )
        data = records.join(layouts, BLOCK_KEY).filter(
            "(block, line_no) > (first.block, first.line_no)"
        )
        parsed = _with_parsed_values(data, columns).select(
            "file", "overlong_record", *columns
        )
        parsed = _materialize_parquet(parsed, f"{tmp_dir}/parsed")
        is_overlong = F.isnotnull("overlong_record")
        reports = _with_row_ids(
            parsed.filter(~is_overlong).select(_columns_in_headers(layouts, columns))
        )
        overlong = parsed.filter(is_overlong).select("file", "overlong_record")
        overlong = _materialize_parquet(overlong, f"{folder}/overlong")
        export = Export(_materialize_parquet(reports, f"{folder}/reports"), overlong)
    if count := export.overlong.count():
        log.warning(
            "%d records have more fields than their header; see %s/overlong",
            count,
            folder,
        )
    return export


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _columns_in_headers(layouts: DataFrame, columns: Sequence[str]) -> list[str]:
    checks = (
        (F.bool_and if column in STUDY_COLUMNS else F.bool_or)(F.get("places", i) >= 0)
        for i, column in enumerate(columns)
    )
    return [
        column
        for column, present in zip(columns, layouts.agg(*checks).first())
        if present
    ]


def _with_row_ids(reports: DataFrame) -> DataFrame:
    """Add ``row_id``. Duplicates are counted map-side; large groups are numbered in parallel."""
    numbered = replicate_rows(reports.groupBy(*reports.columns).count(), F.col("count"))
    row_id = F.xxhash64(F.to_json(F.struct(*reports.columns, "copy")))
    return numbered.select(row_id.alias("row_id"), *reports.columns)


def _with_header_layout(
    files: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Add the header's ``width``, ``missing_columns`` and ``places`` (indices of ``columns``)."""
    targets = F.lit([header_name(column) for column in columns])
    required = F.lit([header_name(column) for column in STUDY_COLUMNS])
    layout = {
        "width": F.size("names"),
        "missing_columns": F.array_except(required, "names"),
        "places": F.transform(
            targets, lambda x: F.array_position("names", x).cast("int") - 1
        ),
    }
    headers_df = files.withColumn("names", F.coalesce(_split_fields(header), F.array()))
    return headers_df.withColumns(layout).drop("names")


def _with_parsed_values(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``text`` using the header layout, adding typed ``columns`` and ``overlong_record``."""
    fields = F.col("fields")
    positions = F.col("places")
    raw_values = (F.get(fields, F.get(positions, i)) for i in range(len(columns)))
    values = {
        name: _cast_field(raw, name)
        for name, raw in zip(columns, raw_values, strict=True)
    }
    values["overlong_record"] = F.when(F.size(fields) > F.col("width"), F.col("text"))
    return records.withColumn("fields", _split_fields(F.col("text"))).withColumns(
        values
    )


def _split_fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _cast_field(text: Column, column: str) -> Column:
    """Cast ``text`` to the column's type. Empty strings and malformed numbers become null."""
    dtype = EXPORT_COLUMNS[column]
    if dtype == "string":
        return F.when(text != "", text)
    return F.when(F.rlike(text, F.lit(_NUMBER_PATTERNS[dtype])), text.try_cast(dtype))
