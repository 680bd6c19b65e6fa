"""Helpers for writing small test datasets and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from crashsift.rules import STUDY_COLUMNS
from crashsift.sources.exports import EXPORT_COLUMNS

_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
_VECTOR_TYPE = pa.list_(pa.float64())
_MATRIX_TYPE = pa.list_(_VECTOR_TYPE)
_SOURCE_FIELDS = {name: _ARROW_TYPES[dtype] for name, dtype in EXPORT_COLUMNS.items()}
_SCALING_FIELDS = dict.fromkeys(
    ("x_mean", "x_scale", "y_mean", "y_scale"), pa.float64()
)

SCHEMAS = {
    "accident_reports": {"row_id": pa.int64(), **_SOURCE_FIELDS},
    "accident_files": {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "csv_text": pa.string(),
    },
    "report_feed": {
        "message_id": pa.int64(),
        "sent_at": pa.timestamp("us"),
        "incidentdetails_id": pa.string(),
        **{name: _SOURCE_FIELDS[name] for name in STUDY_COLUMNS},
    },
    "submitted_scores": {
        "row_id": pa.int64(),
        "model_name": pa.string(),
        "scored_at": pa.timestamp("us"),
        "actual_type": pa.string(),
        "probabilities": _VECTOR_TYPE,
    },
    "linear_models": {
        "model_name": pa.string(),
        **_SCALING_FIELDS,
        "weights": _MATRIX_TYPE,
        "bias": _VECTOR_TYPE,
    },
    "network_models": {
        "model_name": pa.string(),
        **_SCALING_FIELDS,
        "w1": _MATRIX_TYPE,
        "b1": _VECTOR_TYPE,
        "w2": _MATRIX_TYPE,
        "b2": _VECTOR_TYPE,
    },
    "cluster_models": {"k": pa.int64(), **_SCALING_FIELDS, "centres": _MATRIX_TYPE},
}


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the schema for ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def create_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table to ``folder`` and return its path; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a sorted list of dicts."""
    return sort_rows(df.toArrow().to_pylist())


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values in the same order as `collect_rows`."""
    return [row[column] for row in collect_rows(df)]


def sort_rows(rows: Iterable[dict]) -> list[dict]:
    """Sort rows ignoring floats, lists and nulls, so floating-point error cannot reorder them."""

    def sort_key(row: dict) -> list:
        return [
            item for item in row.items() if not isinstance(item[1], float | list | None)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that rows match, ignoring row order and comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, list) and isinstance(second, list):
        return len(first) == len(second) and all(map(_values_match, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second
