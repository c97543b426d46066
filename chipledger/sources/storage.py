"""Basic file operations on any storage accessible through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from os import PathLike

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

PathArgument = str | PathLike[str]


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: PathArgument) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def make(self) -> None:
        """Create the folder if it is missing."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder is missing."""
        folder_path = self._hadoop_path(self.path)
        if not self._files.exists(folder_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(folder_path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file, raising ``ValueError`` if it is corrupt."""
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise ValueError(f"{self.child(name)} fails its checksum") from error
            raise
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Create a small file atomically, so readers never see partial content."""
        temp_name = f".{name}.{uuid.uuid4().hex}" if text else name
        stream = self._files.create(self._hadoop_path(self.child(temp_name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if temp_name != name:
            self.move_in(self.child(temp_name), name)

    def move_in(self, path: str, name: str) -> None:
        """Move a file or folder on the same filesystem into this folder. ``name`` must not exist."""
        target = self._hadoop_path(self.child(name))
        if self._files.exists(target):
            raise FileExistsError(self.child(name))
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(path), target):
            raise OSError(f"could not rename {path} to {self.child(name)}")

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Create an empty subfolder with a unique name starting with ``prefix``."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        return OwnedFolder(path, self._files, self._hadoop_path(path))


class OwnedFolder:
    """A folder created and owned by the current run. The library deletes only folders it owns."""

    def __init__(self, path: str, files, hadoop_path) -> None:
        if files.exists(hadoop_path) or not files.mkdirs(hadoop_path):
            raise FileExistsError(path)
        self.path = path
        self._files = files
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.delete(self._hadoop_path, True)
