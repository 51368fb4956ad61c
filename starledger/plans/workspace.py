"""The input tables and output folder shared by jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starledger.layout import DEFAULT_LAYOUT, SiteLayout
from starledger.operators.catalog import products
from starledger.plans.tables import HistoryTable, ReviewTable
from starledger.sources.commits import CommitLog
from starledger.sources.files import Folder
from starledger.sources.inputs import DataSource, InputTables
from starledger.sources.scratch import make_scratch_path
from starledger.sources.versioned import VersionedTable


class Workspace:
    """A tracker's state: read-only input tables and one folder per output table.

    ``history`` and ``reviews`` are seeded from the corresponding input tables and then maintained in
    the output folder, so each job sees the writes of earlier jobs.
    """

    def __init__(
        self, inputs: InputTables, output: str, layout: SiteLayout = DEFAULT_LAYOUT
    ):
        self.spark = inputs.spark
        self.inputs = inputs
        self.output = str(output).rstrip("/")
        self.layout = layout

    @classmethod
    def trial(cls, spark: SparkSession, data: DataSource) -> "Workspace":
        """Create a scratch workspace for ``data``, with a new output folder under the shared checkpoint folder."""
        return cls(InputTables.of(spark, data), make_scratch_path(spark, "output"))

    @property
    def history(self) -> HistoryTable:
        return HistoryTable(
            self.spark, self.path("rating_history"), self.inputs.history
        )

    @property
    def reviews(self) -> ReviewTable:
        return ReviewTable(self.spark, self.path("reviews"), self.inputs.reviews)

    def outputs(self) -> dict[str, CommitLog]:
        """Return the commit log of every table and export written to this workspace, keyed by name."""
        names = sorted(Folder(self.spark, self.output).names())
        return {
            name: log
            for name in names
            if (log := CommitLog(self.spark, self.path(name))).commits()
        }

    def current_tables(self) -> InputTables:
        """Return the input tables with the history and reviews replaced by their latest versions."""
        return self.inputs.with_tables(
            rating_history=self.history.read(), reviews=self.reviews.read()
        )

    def products(self) -> DataFrame:
        return products(self.inputs.catalog())

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table with ``df`` and return the written table."""
        table = VersionedTable(self.spark, self.path(name), df.schema)
        table.replace(df)
        return table.read()

    def publish_files(self, name: str, write: Callable[[str], None]) -> None:
        """Overwrite an export with the files that the ``write`` callback creates at the path passed to it."""
        CommitLog(self.spark, self.path(name)).replace_files(write)

    def files_of(self, name: str) -> str:
        """Return the folder containing the latest version of the named export."""
        log = CommitLog(self.spark, self.path(name))
        if not (parts := log.state().parts):
            raise FileNotFoundError(f"{name} has not been exported to {self.output}")
        return log.path_of(parts[0])
