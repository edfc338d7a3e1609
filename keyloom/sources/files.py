"""Basic directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


class Folder:
    """A path on one of the cluster's file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.isFile(self._path)

    def children(self) -> list[str]:
        """Return sorted entry names, fetched in one call, or ``[]`` if the directory is missing."""
        if not self._system.exists(self._path):
            return []
        statuses = self._system.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory, recursively."""
        return self._system.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)


class OwnFolder(Folder):
    """A directory created and owned by this object. Only owned ones may be renamed or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._system.exists(self._path):
            raise FileExistsError(path)
        self.create()

    def rename_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if self._system.exists(target._path) or not self._system.rename(
            self._path, target._path
        ):
            raise OSError(f"could not rename {self._path} to {target._path}")
        self._path = target._path

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._path, True)
