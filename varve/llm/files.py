"""File I/O for tasks on shared storage: a mounted folder, HDFS, S3 or GCS."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from varve.sources.folders import Folder


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an operator's output folder, raising ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder


class SharedFolder:
    """Executor-side access to a folder, given the full URI from ``Folder.uri``."""

    def __init__(self, uri: str):
        self._files, self._path = FileSystem.from_uri(uri)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file, then rename it, so a failed task exposes no partial output."""
        temp_path = f"{self._path}/_{uuid4().hex}"
        with self._files.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as stream:
            yield stream
        self._files.move(temp_path, f"{self._path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access: memory-mapped if local, otherwise with range reads."""
        path = f"{self._path}/{name}"
        if isinstance(self._files, LocalFileSystem):
            return pa.memory_map(path)
        return self._files.open_input_file(path)
