import inspect

import duckdb
import pytest

from scorebook.llm import queries
from scorebook.llm.tables import SCHEMAS
from scorebook.statements import statement, statement_names
from tests.llm.support import table
from tests.support import assert_same_table

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
}


@pytest.fixture(scope="module")
def on_empty_tables(application, pool, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in SCHEMAS:
        table(application, name, []).write.parquet(str(data_dir / f"{name}.parquet"))
    return {
        name: pool.submit(
            lambda job=job: job(application.newSession(), str(data_dir)).count()
        )
        for name, job in JOBS.items()
    }


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_return_empty_result(on_empty_tables, name):
    assert on_empty_tables[name].result() == 0


@pytest.mark.parametrize("name", sorted(JOBS.keys() & statement_names()))
def test_job_matches_sql_statement(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for source in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{source}.parquet").create_view(
                source
            )
        assert_same_table(
            JOBS[name](spark, sample_dir).toArrow(),
            connection.sql(statement(name)).to_arrow_table(),
        )
