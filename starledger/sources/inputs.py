"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.schemas import CATALOG_SCHEMA, INPUT_SCHEMAS
from starledger.sources.delimited import read_delimited
from starledger.sources.files import Folder


class CatalogError(ValueError):
    """Raised when the catalog fails table-level validation."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained catalog from Parquet, or from CSV with a header if the path ends in ``.csv``.

    Both columns are returned as strings, so a name such as ``000748`` keeps its leading zeros. The file's
    actual columns are validated, because applying the schema on read would hide a missing or misspelt one.
    """
    is_csv = path.rstrip("/").lower().endswith(".csv")
    catalog = read_delimited(spark, path) if is_csv else spark.read.parquet(path)
    actual = catalog.columns
    expected = CATALOG_SCHEMA.fieldNames()
    if len(actual) != len(expected):
        raise CatalogError(
            f"the catalog at {path} needs exactly two columns, but has {len(actual)}"
        )
    if sorted(actual) != sorted(expected):
        raise CatalogError(
            f"the catalog at {path} needs the columns {expected}, but has {actual}"
        )
    if is_csv:
        # Spark silently truncates rows with more fields than the header, e.g. when a name has an unquoted comma.
        with_extra_column = read_delimited(
            spark, path, "first string, second string, extra string", header=False
        )
        if malformed_row := with_extra_column.dropna(subset="extra").first():
            raise CatalogError(
                f"the catalog at {path} needs exactly two columns, but has a row starting {tuple(malformed_row)}"
            )
    return catalog.select(*(F.col(name).cast("string") for name in expected))


class InputTables:
    """Input tables read from ``<base_dir>/<table>.parquet``, unless overridden by keyword with a path or DataFrame.

    Pass ``None`` for a table that does not exist yet, such as a new tracker's history.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, **overrides: str | DataFrame | None
    ):
        unknown = overrides.keys() - INPUT_SCHEMAS.keys()
        if unknown:
            raise ValueError(
                f"unknown tables {sorted(unknown)}; the inputs are {list(INPUT_SCHEMAS)}"
            )
        self.spark = spark
        self._paths = {
            name: f"{str(base_dir).rstrip('/')}/{name}.parquet"
            for name in INPUT_SCHEMAS
        } | overrides

    @classmethod
    def of(cls, spark: SparkSession, data: "Data") -> "InputTables":
        return data if isinstance(data, cls) else cls(spark, data)

    def with_tables(self, **overrides: str | DataFrame | None) -> "InputTables":
        return InputTables(self.spark, "", **(self._paths | overrides))

    def catalog(self) -> DataFrame:
        """Read the catalog, falling back to a CSV file of the same name if the Parquet file is missing."""
        path = self._paths["product_catalog"]
        if not isinstance(path, str):
            return self._read("product_catalog")
        csv_path = path.removesuffix(".parquet") + ".csv"
        use_csv = (
            not Folder(self.spark, path).exists()
            and Folder(self.spark, csv_path).exists()
        )
        return read_catalog(self.spark, csv_path if use_csv else path)

    def filled_catalog(self) -> DataFrame:
        """Read the catalog for jobs that require rows, raising ``CatalogError`` if it is empty."""
        catalog = self.catalog()
        if catalog.isEmpty():
            raise CatalogError(
                f"the catalog at {self._paths['product_catalog']} has no rows"
            )
        return catalog

    def captures(self) -> DataFrame:
        return self._read("captures")

    def history(self) -> DataFrame:
        return self._read("rating_history")

    def reviews(self) -> DataFrame:
        return self._read("reviews")

    def sheets(self) -> DataFrame:
        return self._read("rating_sheets")

    def run_requests(self) -> DataFrame:
        return self._read("run_requests")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of the files that appear under its path."""
        path = self._paths[name]
        if not isinstance(path, str):
            raise ValueError(f"{name} can be streamed only from a path")
        if Folder(self.spark, path).is_file():
            # The file stream source requires a directory or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        # By default, Spark ignores files modified more than a week before the newest one.
        return (
            self.spark.readStream.schema(INPUT_SCHEMAS[name])
            .options(maxFileAge="36500d", **options)
            .parquet(path)
        )

    def _read(self, name: str) -> DataFrame:
        source = self._paths[name]
        schema = INPUT_SCHEMAS[name]
        if source is None:
            return empty_table(self.spark, schema)
        df = (
            source
            if isinstance(source, DataFrame)
            else self.spark.read.schema(schema).parquet(source)
        )
        return df.select(*schema.fieldNames())


# Query input: a data directory or an explicitly configured InputTables.
DataSource = str | InputTables
