import pytest

from starledger.llm.tables import read_table
from tests.llm.corpus import make_documents_df, with_conflicting_columns

_SCHEMAS = {
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture
def corpus_dir(spark, tmp_path_factory):
    """Return a factory that writes documents and any additional tables to a new data directory."""

    def write_corpus(rows: list[tuple], **tables: list[tuple]) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
        for name, table_rows in tables.items():
            df = with_conflicting_columns(
                spark.createDataFrame(table_rows, _SCHEMAS[name]).coalesce(2)
            )
            df.write.parquet(f"{data_dir}/{name}.parquet")
        return str(data_dir)

    return write_corpus


@pytest.fixture(scope="session")
def generated_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def generated_rows(spark, generated_dir) -> list[tuple]:
    return list(
        map(
            tuple,
            read_table(spark, generated_dir, "documents").drop("n_chars").collect(),
        )
    )
