"""Entry points for all jobs and reports, with default parameters. Each takes a Spark session and a data folder.

Queries also accept any ``InputTables``, such as ``Workspace.current_tables()``, instead of a folder.
Inputs are read-only. Queries that write tables use a new folder under
``spark.checkpoint.dir``; to persist a tracker's state across runs, call the jobs in
``starledger.plans`` with your own ``Workspace``.
"""

from datetime import date
from importlib.resources import files

# Default capture date for single-run queries.
RUN_DATE = date(2024, 3, 7)
# The date on which the stored reviews were last refreshed.
PREVIOUS_REFRESH = date(2024, 2, 26)


def load_reference_sql(name: str) -> str:
    """Load the DuckDB SQL that independently computes a query's result from views named after the input tables.

    The statement is read from ``sql/<name>.sql`` and prefixed with the definitions in ``shared_terms.sql``.
    """
    shared_sql, query_sql = (
        (files(__name__) / f"sql/{file_stem}.sql").read_text("utf-8")
        for file_stem in ("shared_terms", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
