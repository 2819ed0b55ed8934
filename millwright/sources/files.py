"""File utilities built on the Hadoop FileSystem API, so any URI and credentials available to Spark work."""

import uuid
from collections.abc import Container
from functools import cached_property
from typing import ClassVar

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._system.mkdirs(self._path(""))

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(name)) if self.exists(name) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"{self.uri}/{new_name}")

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")


class OwnFolder(Folder):
    """A uniquely named subfolder of `parent`. Only these are ever deleted, and only by the creating application."""

    _made: ClassVar[dict[str, dict[str, "OwnFolder"]]] = {}

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._siblings = self._made.setdefault(parent.rstrip("/"), {})
        self._siblings[self.name] = self

    @classmethod
    def named_before(cls, parent: str, upper_bound: str) -> list["OwnFolder"]:
        """Return the folders this application created in `parent` whose names sort before `upper_bound`."""
        return [
            folder
            for name, folder in list(cls._made.get(parent, {}).items())
            if name < upper_bound
        ]

    def remove(self, but: Container[str] = ()) -> None:
        """Delete the folder unless its URI is in `but`. If `but` lists any of its subfolders, delete only the rest."""
        if self.uri in but:
            return
        to_delete = (
            {child for child in self._parts if f"{self.uri}/{child}" not in but}
            if but
            else None
        )
        if to_delete is None or to_delete == self._parts:
            self._siblings.pop(self.name, None)
            self._system.delete(self._path(""), True)
            return
        for child in to_delete:
            self._system.delete(self._path(child), True)
        self._parts -= to_delete

    @cached_property
    def _parts(self) -> set[str]:
        return set(self.children(""))


class TemporaryFolder(OwnFolder):
    """An `OwnFolder` that is deleted on application exit, unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self.create()
        self._system.deleteOnExit(self._path(""))

    def discard(self) -> None:
        self.remove()
        self._system.cancelDeleteOnExit(self._path(""))
