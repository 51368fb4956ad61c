import os
from pathlib import Path

import pytest

from starledger.operators.extraction import extract_fields
from starledger.plans.workspace import Workspace
from starledger.queries.registry import get_all_queries
from starledger.session import build_session
from starledger.sources.inputs import InputTables
from tests.awkward import make_edge_case_tables
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the generated data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["awkward", "generated"])
def tables(request, spark, awkward_dir, data_root) -> InputTables:
    return InputTables(
        spark, awkward_dir if request.param == "awkward" else data_root / "sf0.01"
    )


@pytest.fixture
def make_inputs(spark, tmp_path):
    """Return a factory that writes rows as input tables. Omitted tables are empty."""
    return lambda **tables: InputTables(
        spark, write_tables(tmp_path / "input", **tables)
    )


@pytest.fixture
def make_workspace(make_inputs, tmp_path):
    return lambda **tables: Workspace(make_inputs(**tables), tmp_path / "output")


@pytest.fixture
def report(spark, make_inputs):
    """Return a function that runs a named query on the given rows."""
    return lambda name, **tables: get_all_queries()[name](spark, make_inputs(**tables))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def parsed_pages(monkeypatch) -> list[int]:
    """Record the IDs of the captures whose HTML is passed to ``extract_fields`` during a run."""
    parsed_ids = []

    def spy_extract_fields(df, *args):
        parsed_ids.extend(
            capture_id for (capture_id,) in collect_sorted_rows(df, "capture_id")
        )
        return extract_fields(df, *args)

    monkeypatch.setattr("starledger.operators.pages.extract_fields", spy_extract_fields)
    return parsed_ids


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def override_settings(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
