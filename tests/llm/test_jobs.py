"""Test every corpus job on empty and all-null tables, and test running a job from the CLI."""

import pytest
from pyspark.sql import functions as F

from crashsift.catalog import discover_jobs
from crashsift.cli import main
from crashsift.llm import jobs
from crashsift.sources.tables import read_table
from tests.llm.corpora import with_conflicting_columns

JOBS = discover_jobs(jobs)
NULL_ROWS = (0, 2)


@pytest.fixture(scope="module")
def hollow(spark, sample_data, tmp_path_factory):
    """Create data folders of empty or all-null tables, named by row count, and return their parent."""
    root_dir = tmp_path_factory.mktemp("hollow")
    for name in ("documents", "labels", "benchmark", "embeddings"):
        dtypes = read_table(spark, sample_data / "sf0.001", name).dtypes
        null_columns = [
            F.lit(None).cast(dtype).alias(column) for column, dtype in dtypes
        ]
        for num_rows in NULL_ROWS:
            df = with_conflicting_columns(spark.range(num_rows).select(null_columns))
            df.write.parquet(f"{root_dir}/{num_rows}/{name}.parquet")
    return root_dir


@pytest.mark.parametrize("rows", NULL_ROWS)
@pytest.mark.parametrize("name", JOBS)
def test_job_row_count_on_empty_and_all_null_tables(spark, hollow, name, rows):
    expected = 0 if name == "embedding_neighbours" else rows
    assert len(JOBS[name](spark, hollow / str(rows)).collect()) == expected


def test_cli_runs_job_with_options(spark, sample_data, tmp_path):
    arguments = [
        "embedding_neighbours",
        str(sample_data / "sf0.001"),
        str(tmp_path),
        "--k",
        "2",
    ]
    assert main(arguments, JOBS) == 0
    assert (
        read_table(spark, tmp_path, "embedding_neighbours")
        .agg(F.max("rank"))
        .first()[0]
        == 2
    )
