"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def fingerprint_input_files(df: DataFrame) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten. Only metadata is read."""
    if not (paths := df.inputFiles()):
        return "no files"
    files_df = df.sparkSession.read.format("binaryFile").load(
        [unquote(path) for path in paths]
    )
    return f"{len(paths)} files {files_df.agg(bit_xor(xxhash64('path', 'length', 'modificationTime'))).first()[0]:x}"


class Folder:
    """A directory on cluster storage. All paths are relative to its root, and nothing is ever deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root)
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._new_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._files = self._new_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, *parts: str) -> str:
        """Return the full path of a file or directory under the root."""
        return posixpath.join(self.root, *parts)

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._new_path(self.path(name)))

    def count(self, directory: str) -> int:
        """Count the non-hidden entries in ``directory``."""
        return len(self._entries(directory, "[!._]*"))

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names in ``directory`` that match a glob pattern."""
        return sorted(
            entry.getPath().getName() for entry in self._entries(directory, pattern)
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._new_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._new_path(
            self.path(posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}")
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            temp_path, self._new_path(self.path(name))
        ):
            raise OSError(f"Could not create {self.path(name)}.")

    def _entries(self, directory: str, pattern: str):
        if not self.exists(directory):
            return []
        return self._files.listStatus(
            self._new_path(self.path(directory)), self._new_filter(pattern)
        )
