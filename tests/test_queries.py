"""Compare each query that has a SQL equivalent against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from starledger.queries.registry import get_all_queries
from tests.support import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files("starledger.queries") / f"sql/{name}.sql").is_file()
]
SINGLE_STEP_QUERIES = [
    name for name in QUERIES if QUERIES[name].__module__.endswith(".steps")
]
CASES = [(name, "awkward") for name in QUERIES_WITH_SQL]
CASES += [
    (name, "generated") for name in QUERIES_WITH_SQL if name not in SINGLE_STEP_QUERIES
]
# All other cases fail if the result is empty.
EMPTY_CASES = {("reviewer_rings", "awkward")}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, data_root):
    """Run the selected cases concurrently, since a small query uses only one core."""
    data_dirs = {"awkward": awkward_dir, "generated": str(data_root / "sf0.01")}

    def compare_with_sql(name: str, dataset: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[dataset]),
            name,
            data_dirs[dataset],
            (name, dataset) in EMPTY_CASES,
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
