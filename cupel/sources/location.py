"""File and path utilities for any file system that Spark can access. Table data is read and written by Spark."""

import copy
import itertools
import math
import os
import re
import shutil
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ListedFile:
    """A file entry in a folder listing; `updated_at` is in epoch microseconds."""

    path: str
    updated_at: int
    size: int


class Location:
    """A file or folder, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: "str | os.PathLike | Location"):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = self._prefix + name
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers treat every path as a glob."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    @property
    def _prefix(self) -> str:
        return self.path.removesuffix("/") + "/"

    @property
    def _handle(self):
        return self._hadoop_path(self.path)

    @property
    def _content_files(self):
        """The file system used to access this file's content.

        Local file names containing a colon use the raw file system, as Hadoop cannot build their checksum paths.
        """
        has_colon = (
            self.path.startswith("file:") and ":" in self.path.rpartition("/")[2]
        )
        return self._files.getRawFileSystem() if has_colon else self._files

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._handle).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths under this folder that match `pattern`."""
        matches = (
            self._files.globStatus(self._hadoop_path(f"{self.pattern}/{pattern}")) or ()
        )
        return [
            status.getPath().toString().removeprefix(self._prefix) for status in matches
        ]

    def find(self, path: str) -> ListedFile | None:
        """Look up a file by its exact relative path without listing any folder. Return None if it is not found."""
        file = self / path
        if {"", ".", ".."}.intersection(path.split("/")) or not self._files.isFile(
            file._handle
        ):
            return None
        return _listed(path, self._files.getFileStatus(file._handle))

    def walk(self) -> list[ListedFile]:
        """List all files recursively, including the empty and hidden files that Spark's own listing skips."""
        return self.walk_up_to(math.inf)[0]

    def walk_up_to(self, max_entries: float) -> tuple[list[ListedFile], list[str]]:
        """Walk at most `max_entries` entries. Return the files found and the relative paths of unvisited folders."""
        files, folders = [], deque([""])
        while (
            folders
            and len(statuses := self._files.listStatus((self / folders[0])._handle))
            <= max_entries
        ):
            folders.popleft()
            max_entries -= len(statuses)
            for status in statuses:
                relative_path = status.getPath().toString().removeprefix(self._prefix)
                if status.isDirectory():
                    folders.append(relative_path)
                else:
                    files.append(_listed(relative_path, status))
        return files, list(folders)

    def lines(self) -> Iterator[str]:
        """Lazily yield the lines of a UTF-8 file. Close the iterator when stopping early."""
        jvm = self.spark._jvm
        stream_reader = getattr(jvm, "java.io.InputStreamReader")(
            self._content_files.open(self._handle), "UTF-8"
        )
        reader = getattr(jvm, "java.io.BufferedReader")(stream_reader)
        try:
            yield from iter(reader.readLine, None)
        finally:
            reader.close()

    def read_text(self) -> str:
        return "\n".join(self.lines())

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._hadoop_path(f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._take_over(temp_path)

    def touch(self) -> None:
        self._files.createNewFile(self._handle)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def move_to(self, target: "Location") -> None:
        self._files.mkdirs(target._handle.getParent())
        target._take_over(self._handle)

    def assemble(self, part_files: Sequence["Location"]) -> None:
        """Create this file by concatenating `part_files`, which must share a folder and may be moved or deleted."""
        sc = self.spark.sparkContext
        if not part_files:
            self.touch()
        elif len(part_files) == 1:
            part_files[0].move_to(self)
        elif self.path.startswith("file:"):
            self._files.mkdirs(self._handle.getParent())
            _copy_parts_on_executors(
                sc,
                *(
                    location.path.removeprefix("file:")
                    for location in (self, *part_files)
                ),
            )
        else:
            # HDFS concatenates files by relinking their blocks.
            remaining_paths = sc._gateway.new_array(
                self._hadoop_path, len(part_files) - 1
            )
            remaining_paths[:] = [part_file._handle for part_file in part_files[1:]]
            self._files.concat(part_files[0]._handle, remaining_paths)
            part_files[0].move_to(self)

    def set_updated_at(self, micros: int) -> None:
        self._files.setTimes(self._handle, micros // 1000, -1)

    def _take_over(self, source) -> None:
        if self.exists() or not self._content_files.rename(source, self._handle):
            raise OSError(f"could not move {source} to {self}")


class OwnedFolder:
    """A folder owned by this object. It must not already exist, and only owned folders may be deleted."""

    def __init__(self, location: Location):
        if location.exists():
            raise FileExistsError(f"{location} is not new")
        self.location = location

    def remove(self) -> None:
        self.location._files.delete(self.location._handle, True)


class TemporaryFolder(OwnedFolder):
    """Context manager that creates a uniquely named folder and deletes only that folder on exit."""

    PREFIX = "cupel-temporary-"

    def __init__(self, parent: Location):
        super().__init__(parent / f"{self.PREFIX}{uuid.uuid4().hex}")

    def __enter__(self) -> Location:
        self.location.make_folder()
        return self.location

    def __exit__(self, *_exc_info) -> None:
        self.remove()


def _listed(path: str, status) -> ListedFile:
    return ListedFile(path, status.getModificationTime() * 1000, status.getLen())


def _copy_parts_on_executors(sc: SparkContext, target: str, *part_paths: str) -> None:
    """Copy each part file to its offset in `target` on a mounted file system, using one idempotent task per part."""

    def copy_part(task: tuple[str, int]) -> None:
        source, offset = task
        with open(source, "rb") as part_file, open(target, "r+b") as target_file:
            target_file.seek(offset)
            shutil.copyfileobj(part_file, target_file)

    Path(target).touch(exist_ok=False)
    offsets = itertools.accumulate(map(os.path.getsize, part_paths[:-1]), initial=0)
    sc.parallelize(
        list(zip(part_paths, offsets, strict=True)), len(part_paths)
    ).foreach(copy_part)
