"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> Folder:
        return Folder(self.spark, self.child(name))

    def has(self, name: str) -> bool:
        fs, path = self._locate(self.child(name))
        return fs.exists(path)

    def contains(self, qualified_path: str) -> bool:
        """Return whether a fully qualified path, as reported by Spark, is under this folder."""
        fs, path = self._locate(self.path)
        return qualified_path.startswith(
            fs.makeQualified(path).toString().rstrip("/") + "/"
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._locate(self.path)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, path = self._locate(self.path)
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        fs, path = self._locate(self.path)
        fs.mkdirs(path)

    def remove(self) -> None:
        fs, path = self._locate(self.path)
        fs.delete(path, True)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry within the same file system, failing if the destination exists."""
        if target.has(new_name):
            raise FileExistsError(target.child(new_name))
        target.create()
        fs, source = self._locate(self.child(name))
        if not fs.rename(source, self._locate(target.child(new_name))[1]):
            raise OSError(f"cannot move {self.child(name)} to {target.child(new_name)}")

    def write_json(self, name: str, document: Any) -> None:
        """Write a new JSON file atomically, so readers never see a partial file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        fs, path = self._locate(self.child(temp_name))
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode() + b"\n")
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def read_json(self, name: str) -> Any:
        fs, path = self._locate(self.child(name))
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _locate(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
