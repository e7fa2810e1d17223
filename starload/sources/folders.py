"""Directory operations on any file system that Spark can write to."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starload.errors import ForeignTableError, StarloadError
from starload.runtime import get_java_class, resolve_hadoop_path, new_scratch_path

_TABLE_REGISTRY_DIR = "_tables"


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store path, accessed through the session's Hadoop client."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not use Hadoop's defaults."""
        file_system, path = self._locate("")
        return file_system.makeQualified(path).toUri().toASCIIString()

    def find(self, pattern: str) -> list[tuple[str, ...]]:
        """Return sorted glob matches, each as a tuple of path segments relative to this folder."""
        file_system, path = self._locate(pattern)
        statuses = file_system.globStatus(path)
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string, since each Py4J call costs a round trip.
        paths = get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = get_java_class(
            self.spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        scheme = joined_paths.partition(":/")[0]
        depth = pattern.count("/") + 1
        return sorted(
            tuple(match.split("/")[-depth:])
            for match in joined_paths.split(f",{scheme}:/")
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder called ``name`` exists in this folder."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def touch(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        file_system, path = self._locate(name)
        file_system.createNewFile(path)

    def move_to(self, target: "Folder") -> None:
        """Move this file or folder with a single rename. ``target`` must not exist."""
        (file_system, source), (_, destination) = self._locate(""), target._locate("")
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            source, destination
        ):
            raise StarloadError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this folder recursively. Use only on data the caller has just written."""
        file_system, path = self._locate("")
        file_system.delete(path, True)

    def owns(self, name: str) -> bool:
        """Return whether the subfolder ``name`` is registered as owned by this library."""
        return self.has(f"{_TABLE_REGISTRY_DIR}/{name}")

    def claim(self, name: str) -> "Folder":
        """Register the subfolder ``name`` as library-owned, allowing overwrites, and return it.

        Raises:
            ForeignTableError: the path already exists and was not created by this library.
        """
        if not self.owns(name):
            if self.has(name):
                raise ForeignTableError(
                    f"{(self / name).path} was not created by this library"
                )
            (self / _TABLE_REGISTRY_DIR).touch(name)
        return self / name

    def _locate(self, name: str):
        return resolve_hadoop_path(self.spark, (self / name).path)


def work_folder(spark: SparkSession, root: str | None = None) -> Folder:
    """Return the folder for a job's tables: ``root``, or a temporary folder deleted on exit."""
    if root:
        return Folder(spark, root)
    path = new_scratch_path(spark)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return Folder(spark, path)
