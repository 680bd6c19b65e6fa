"""Compare each job with its reference SQL query, if it has one, on sample and edge-case data."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pytest

from crashsift.catalog import JOBS
from tests.made_up import (
    make_accident,
    make_edge_case_tables,
    add_row_ids,
    make_model_tables,
)
from tests.support import SCHEMAS, assert_same_rows, create_data_folder, collect_rows


def _get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


REFERENCE_QUERIES = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}

DATA_SETS = {
    "awkward": make_edge_case_tables(),
    "identical_rows": {
        "accident_reports": add_row_ids([make_accident(x=121.03)] * 3),
        **make_model_tables(),
    },
    "no_rows": make_model_tables(),
    "no_models": {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if "_models" not in name
    },
}

# If a dataset differs from another in only some tables, test only the jobs that read those tables.
TABLE_FILTERS = {"identical_rows": "accident_reports", "no_models": "_models"}

CASES = [
    (data, name)
    for data in ("sample", *DATA_SETS)
    for name, sql in REFERENCE_QUERIES.items()
    if TABLE_FILTERS.get(data, "") in sql
]


@pytest.fixture(scope="module")
def folders(sample_data, tmp_path_factory) -> dict[str, str]:
    generated_folders = {
        name: create_data_folder(tmp_path_factory.mktemp(name), **tables)
        for name, tables in DATA_SETS.items()
    }
    return {"sample": str(sample_data / "sf0.01"), **generated_folders}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(data: str, name: str) -> list[dict]:
        return collect_rows(JOBS[name](spark, folders[data]))

    tests = (item for item in request.session.items if item.module is request.module)
    selected_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job_matches_reference_sql(folders, results, data, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folders[data]}/{table}.parquet").create_view(table)
        expected = conn.sql(REFERENCE_QUERIES[name]).to_arrow_table().to_pylist()
    assert_same_rows(results[data, name].result(), expected)
