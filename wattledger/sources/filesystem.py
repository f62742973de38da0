"""Folder listing and small metadata file I/O on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``. Does not expose delete or overwrite."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(hadoop_conf)

    @property
    def is_mounted(self) -> bool:
        """Whether the file system is accessible through local file APIs (``file`` scheme)."""
        return self._hadoop.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._hadoop.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isFile()

    def names(self, folder: str) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        ]

    def walk(self, folder: str) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's URI, modification time (ms) and size, even if hidden."""
        pending_folders = [self._path(folder)] if self.exists(folder) else []
        while pending_folders:
            entries = self._hadoop.listStatusIterator(pending_folders.pop())
            while entries.hasNext():
                entry = entries.next()
                path = entry.getPath()
                if entry.isDirectory():
                    pending_folders.append(path)
                else:
                    yield path.toUri().toString(), entry.getModificationTime(), entry.getLen()

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Fail if the path exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        with closing(self._hadoop.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
