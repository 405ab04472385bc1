"""Directory operations missing from the DataFrame API, built on the Hadoop FileSystem API."""

import re
import uuid
from itertools import count

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Location:
    """A file or directory on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._new_path(path)
        self._files = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._new_path(self._files.makeQualified(raw_path).toString())

    def folder_uri(self) -> str:
        """Return the URI of this directory, or of this file's parent, with a trailing slash."""
        if not self._files.exists(self._path):
            raise FileNotFoundError(self._path.toString())
        directory = (
            self._path
            if self._files.isDirectory(self._path)
            else self._path.getParent()
        )
        return directory.toUri().toString().rstrip("/") + "/"

    def names_in(self, relative_path: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        directory = self._new_path(self._path, relative_path)
        if not self._files.exists(directory):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(directory)
        ]

    def files_named(self, glob: str) -> list[str]:
        """Recursively list the URIs of files that match ``glob`` or are in a matching subdirectory.

        The file system evaluates the glob, so only the matches are transferred to Python.
        """
        is_dir = self._files.isDirectory(self._path)
        root = self._path if is_dir else self._path.getParent()
        escaped_root = escape_glob(root.toString().rstrip("/"))
        uris = set()
        for depth in count() if is_dir else [0]:
            parent_glob = escaped_root + "/*" * depth
            if not self._files.globStatus(self._new_path(f"{parent_glob}/*")):
                break
            for status in self._files.globStatus(
                self._new_path(f"{parent_glob}/{glob}")
            ):
                if is_dir or status.getPath().equals(self._path):
                    uris.update(self._files_below(status))
        return sorted(uris)

    def modified_millis(self, relative_path: str) -> int:
        """Return the modification time (epoch ms) of this file or a file under this directory."""
        is_dir = self._files.isDirectory(self._path)
        path = self._new_path(self._path, relative_path) if is_dir else self._path
        return self._files.getFileStatus(path).getModificationTime()

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return self._files.exists(self._new_path(self._path, relative_path))

    def create(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def rename_child(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory."""
        source = self._new_path(self._path, name)
        target = self._new_path(self._path, new_name)
        if not self._files.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")

    def _files_below(self, status: JavaObject) -> list[str]:
        if not status.isDirectory():
            return [self._new_path(status.getPath().toString()).toUri().toString()]
        children = self._files.listStatus(status.getPath())
        return [uri for child in children for uri in self._files_below(child)]


class ManagedDirectory(Location):
    """A new directory with a generated unique name, and so the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._path)
