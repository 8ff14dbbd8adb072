"""Small-file I/O and directory listings on any file system Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_FILE = "_STATE"
STATE_COMPLETE = "complete"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, because Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(str(path))
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(self._root).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern such as 'data/*/year=*'."""
        depth = pattern.count("/") + 1
        matches = (
            self._files.globStatus(
                self._path_class(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        ]

    def read_text(self, name: str, default: str | None = None) -> str:
        """Read a small UTF-8 file. The file must exist unless a `default` is given."""
        if default is not None and not self.exists(name):
            return default
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._files.create(self._resolve(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target = self._resolve(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(name), target
        ):
            raise FileExistsError(
                f"cannot rename {name} to {new_name} in {self.uri}; is another job writing there?"
            )

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the name of a new hidden staging directory, which is deleted on exit unless it was renamed."""
        name = f"_draft-{uuid.uuid4().hex}"
        self._files.mkdirs(self._resolve(name))
        try:
            yield name
        finally:
            self._files.delete(self._resolve(name), True)

    def usage(self) -> tuple[int, int, int]:
        """Return the total file count, directory count and size in bytes."""
        summary = self._files.getContentSummary(self._root)
        return summary.getFileCount(), summary.getDirectoryCount(), summary.getLength()

    def state(self) -> str | None:
        """Return the last recorded state: `STATE_COMPLETE`, the operation in progress, or None if unset."""
        if not self.exists(STATE_FILE):
            return None
        return self.read_text(STATE_FILE).strip() or "noting its state"

    def set_state(self, state: str) -> None:
        """Record the directory's `state` in a marker file that Parquet readers ignore."""
        self.write_text(STATE_FILE, f"{state}\n")

    def _resolve(self, name: str):
        return self._path_class(self._root, name)
