"""File and folder operations using the Hadoop FileSystem that Spark resolves for a path."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        # Resolve the fully qualified name at once to avoid a slow JVM call per package segment.
        return getattr(self.spark._jvm, class_name)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._system.getFileStatus(self._handle).isFile()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if the folder is missing."""
        statuses = self._system.globStatus((self / pattern)._handle)
        if not statuses:
            return []
        # Fetch the listing as one "{path,path}" string to avoid three JVM calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        prefix = f"{paths[0].getParent().toString()}/"
        return sorted(listing[1:-1].removeprefix(prefix).split(f",{prefix}"))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._handle).getLength()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._handle)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, creating parent folders. The file must not already exist."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self._system.mkdirs(self._handle):
            raise OSError(f"could not create {self.path}")

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not already exist."""
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def set_modified_at_ms(self, mtime_ms: int) -> bool:
        """Set the modification time. Return False if the file system ignores the change."""
        self._system.setTimes(self._handle, mtime_ms, -1)
        return (
            self._system.getFileStatus(self._handle).getModificationTime() == mtime_ms
        )

    def discard(self) -> None:
        """Delete the file or folder recursively. Use only on paths created by this run."""
        self._system.delete(self._handle, True)

    def discard_at_exit(self) -> None:
        """Delete the folder when the application exits. Use only on folders created by this run."""
        self._system.deleteOnExit(self._handle)
