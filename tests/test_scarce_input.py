"""Check that jobs run successfully on empty and single-row input tables."""

import inspect

import pytest

from fieldlens.cli import JOBS
from fieldlens.sources.tables import SCHEMAS
from tests.support import append_rows, read_pandas, submit_jobs


def needs_only_tables(job) -> bool:
    parameters = inspect.signature(job).parameters
    required = [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]


TABLE_JOBS = [job for job in JOBS if needs_only_tables(job)]


@pytest.fixture(scope="module")
def one_row_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("one_row")
    for table in SCHEMAS:
        append_rows(data_dir, table, read_pandas(small_dir, table)[:1])
    return str(data_dir)


@pytest.fixture(scope="module")
def columns_of(spark, empty_dir, one_row_dir):
    def run_and_get_schemas(job):
        results = [job(spark, data_dir) for data_dir in (empty_dir, one_row_dir)]
        for result in results:
            result.collect()
        return [result.dtypes for result in results]

    return submit_jobs(run_and_get_schemas, TABLE_JOBS)


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda job: job.__name__)
def test_output_schema_matches_for_empty_and_single_row_input(columns_of, job):
    empty_input_schema, single_row_schema = columns_of[job].result()
    assert empty_input_schema == single_row_schema
