"""Path utilities for Hadoop-compatible file systems and the cluster's shared working directory."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from tillbook.session import is_local

Output = str | os.PathLike | None

_SCOPED_SCRATCH_FOLDERS: ContextVar[list[Folder]] = ContextVar("scratch_in_scope")


class Folder:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def parent(self) -> Folder:
        qualified_path = self._files.makeQualified(self._hadoop_path)
        return Folder(self.spark, qualified_path.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._hadoop_path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        ]

    def fingerprint(self) -> str:
        """Hash the path, size and modification time of this file, or of this folder's entries."""
        entries = sorted(
            (entry.getPath().toString(), entry.getLen(), entry.getModificationTime())
            for entry in self._files.listStatus(self._hadoop_path)
        )
        return hashlib.sha256(repr(entries).encode()).hexdigest()[:16]

    def rename(self, target: Folder) -> None:
        """Move this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._hadoop_path.getParent())
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_json(self, name: str) -> Any:
        with closing(self._files.open((self / name)._hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, name: str, value: Any) -> None:
        """Atomically write ``value`` to a new, small JSON file."""
        temp_file = self / f"_draft-{generate_unique_name()}"
        with closing(self._files.create(temp_file._hadoop_path, False)) as stream:
            stream.write(
                bytearray(json.dumps(value, indent=1, sort_keys=True).encode())
            )
        temp_file.rename(self / name)

    def settle(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return a value shared by all runs of a job, creating and storing it on the first run."""
        if not (self / name).exists():
            self.write_json(name, default_factory())
        return self.read_json(name)


def generate_unique_name() -> str:
    """Generate a unique name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return Folder(spark, sc.getCheckpointDir())


def get_job_folder(spark: SparkSession, output: Output, job_name: str) -> Folder:
    """Return a job's output folder: ``output`` if given, or a new path under the shared folder."""
    if output is not None:
        return Folder(spark, output)
    return get_shared_folder(spark) / "tillbook" / job_name / generate_unique_name()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder under the shared folder, deleted when its scope or the application ends."""
    folder = get_job_folder(spark, None, "scratch")
    folder._files.mkdirs(folder._hadoop_path)
    folder._files.deleteOnExit(folder._hadoop_path)
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the ``with`` block."""
    scratch_folders: list[Folder] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(scratch_folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in scratch_folders:
            folder._files.delete(folder._hadoop_path, True)
            folder._files.cancelDeleteOnExit(folder._hadoop_path)
