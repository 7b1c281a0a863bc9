"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    """Join path components onto ``base``, which may be a URI."""
    return posixpath.join(str(base), *parts)


class HadoopPath:
    """A path on cluster storage, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(self._conf)

    def _class(self, name: str):
        return getattr(self._gateway.jvm, name)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._system.isDirectory(self._path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def uri(self) -> str:
        """Return the fully qualified URI of the path."""
        return self._system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: HadoopPath, *, replace: bool = False) -> None:
        """Rename this path. Fails if the target exists, unless ``replace`` is set."""
        rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._class("org.apache.hadoop.fs.FileContext").getFileContext(
            self._system.getUri(), self._conf
        )
        qualify = self._system.makeQualified
        file_context.rename(qualify(self._path), qualify(target._path), options)


class ManagedDirectory(HadoopPath):
    """A uniquely named directory created by this run. Only these directories support deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}{uuid.uuid4().hex}"
        self.path = join_path(parent, self.name)
        super().__init__(spark, self.path)
        self.make_folder()

    def remove(self) -> None:
        """Recursively delete the directory now."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Recursively delete the directory when the application exits."""
        self._system.deleteOnExit(self._path)
