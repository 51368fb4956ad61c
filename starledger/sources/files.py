"""A minimal Hadoop FileSystem wrapper that works on any storage Spark can access."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._as_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Streaming tables have thousands of entries, so fetch them from the JVM as a single string.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._location)
        )
        path_iterator = getattr(
            self._jvm, "org.apache.commons.collections4.iterators.ArrayIterator"
        )(paths)
        listing = getattr(self._jvm, "org.apache.commons.lang3.StringUtils").join(
            path_iterator, "\n"
        )
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._location).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file; fails if it exists."""
        self.write_text(name, "")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file; fails if it exists."""
        with closing(
            self._system.create(self._as_path(self._location, name), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._as_path(self._location, name))) as stream:
            return stream.readAllBytes().decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry created by this process. ``new_name`` must not already exist."""
        if not self._system.rename(
            self._as_path(self._location, name), self._as_path(self._location, new_name)
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this process."""
        self._system.delete(self._location, True)

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit; fails if it exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
