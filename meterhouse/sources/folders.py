"""Path operations on any Hadoop-compatible file system, and scratch space for jobs."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class ListingEntry(NamedTuple):
    """A file or folder in a directory listing."""

    name: str
    is_folder: bool
    size_bytes: int
    modified_millis: int


@dataclass(frozen=True)
class Folder:
    """A path on a shared file system. Notes are small JSON metadata files that track job progress."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def unique_child(self, prefix: str) -> "Folder":
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location in every session."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def last_bytes(self, num_bytes: int) -> bytes:
        """Read the last `num_bytes` bytes of the file, or the whole file if it is shorter."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            stream.seek(max(file_system.getFileStatus(path).getLen() - num_bytes, 0))
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def entries(self) -> list[ListingEntry]:
        """List the folder's entries with sizes and modification times. For a file, list only that file."""
        return sorted(
            ListingEntry(
                status.getPath().getName(),
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._statuses()
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files are added, removed or replaced."""
        file_system, path = self._resolve()
        summary = file_system.getContentSummary(path)
        status = file_system.getFileStatus(path)
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed {status.getModificationTime()}"

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file. Return None if it is missing or only partially written."""
        file_system, path = (self / f"_{name}.json")._resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Write a JSON metadata file, prefixing its name with an underscore so that data readers skip it."""
        (self / f"_{name}.json").write_bytes(json.dumps(content).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this path, overwriting any existing file."""
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move this path to `target`, which must be on the same file system and must not exist."""
        (file_system, path), (_, target_path) = self._resolve(), target._resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"Couldn't move {self.path} to {target.path}.")

    @contextmanager
    def new_subfolder(self, prefix: str) -> Iterator["Folder"]:
        """Yield a unique temporary subfolder that is deleted on success and kept on failure."""
        temp_folder = self.unique_child(prefix)
        file_system, path = temp_folder._resolve()
        file_system.mkdirs(path)
        yield temp_folder
        file_system.delete(path, True)

    def _statuses(self) -> list:
        file_system, path = self._resolve()
        return list(file_system.listStatus(path)) if file_system.exists(path) else []

    def _resolve(self) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def prepare_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, made ready for `DataFrame.checkpoint`.

    Only a session that runs on one machine falls back to a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="meterhouse-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> Folder:
    """Return a job's output folder: `out_dir` if given, otherwise a unique path under the checkpoint root."""
    return (
        Folder(spark, out_dir)
        if out_dir
        else Folder(spark, prepare_checkpoint_root(spark)).unique_child("run")
    )
