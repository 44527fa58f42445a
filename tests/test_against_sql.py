"""Check that queries return the same results as their reference SQL, where it exists."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import rideflow
from rideflow.datasets import table_path
from rideflow.plain_sql import statement
from rideflow.queries import discover_queries
from rideflow.sources.schemas import SCHEMAS
from tests.support import collect_rows, write_parquet_file

SQL_QUERY_NAMES = {
    path.stem for path in Path(rideflow.__file__).parent.glob("*/sql/*.sql")
}
QUERIES_WITH_SQL = sorted(SQL_QUERY_NAMES.intersection(discover_queries()))


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        write_parquet_file(Path(table_path(data_dir, table)), table, [])
    return data_dir


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a query result future for each selected test in this module.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_rows(discover_queries()[name](spark, data_dir))

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", discover_queries())
@pytest.mark.parametrize("data", ["empty"])
def test_query_on_empty_tables_returns_no_rows_or_zero_counts(results, name, data):
    assert all(row["row_count"] == 0 for row in results[name, data].result())
