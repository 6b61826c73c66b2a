"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists folders and manages small metadata files. Never reads or writes table data."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path

    def absolute(self, location: str) -> str:
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_folder(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.isDirectory(path)

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def names(self, folder: str, pattern: str = "[^_.]*") -> list[str]:
        """Return sorted names in `folder` matching a glob. The default skips those Spark ignores."""
        fs, path = self._resolve(f"{folder}/{pattern}")
        return sorted(entry.getPath().getName() for entry in fs.globStatus(path) or ())

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Atomically create a text file by renaming a temporary file. Fail if it already exists."""
        folder, name = location.rsplit("/", 1)
        temp_location = f"{folder}/.{name}.{uuid.uuid4().hex}"
        fs, path = self._resolve(temp_location)
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_location, location)

    def make_folder(self, location: str) -> None:
        fs, path = self._resolve(location)
        fs.mkdirs(path)

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`. Fail if `target` already exists."""
        fs, path = self._resolve(target)
        if fs.exists(path) or not fs.rename(self._path(source), path):
            raise FileExistsError(target)

    def remove(self, location: str) -> None:
        fs, path = self._resolve(location)
        fs.delete(path, True)
