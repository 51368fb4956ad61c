import duckdb
import pyarrow as pa
import pytest

from starledger.llm import queries
from tests.support import assert_rows_equal

QUERIES_WITH_SQL = [
    queries.boilerplate_removal,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.phrase_collocations,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, generated_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{generated_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(queries.get_reference_sql(query.__name__)))
    result = query(spark, generated_dir)
    assert result.dtypes == spark.createDataFrame(expected).dtypes
    assert_rows_equal(result, [tuple(row.values()) for row in expected.to_pylist()])
