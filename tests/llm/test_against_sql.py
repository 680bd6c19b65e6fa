"""Compare corpus jobs that have a SQL equivalent against that reference query on the sample data."""

import duckdb
import pytest

from crashsift.llm import jobs, jobs_sql
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "documents_without_boilerplate",
        "near_duplicate_groups",
    ],
)
def test_job_matches_reference_sql(spark, sample_data, name):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = (
            connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table().to_pylist()
        )
    assert_same_rows(collect_rows(getattr(jobs, name)(spark, data_dir)), expected)
