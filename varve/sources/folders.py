"""Small-file I/O and folder listings on any file system available to the Spark session."""

import tempfile
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration, so HDFS and S3 work alike."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return type(self)(self.spark, f"{self.path}/{name}")

    def fresh(self, prefix: str = "") -> "OwnFolder":
        """Return a subfolder with a unique name."""
        return OwnFolder(self.spark, f"{self.path}/{prefix}{uuid4().hex}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that lack the session's default file system."""
        return self._files.makeQualified(self._at()).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._at())

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._at())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_bytes``."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"_{uuid4().hex}")
        target = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _at(self, name: str = ""):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )

    @cached_property
    def _files(self):
        return self._at().getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Folder):
    """A folder this run created with ``Folder.fresh``. Only these can be moved or deleted."""

    def move_to(self, target: Folder) -> None:
        """Move the folder to ``target``, which must not already exist."""
        self._files.mkdirs(target._at().getParent())
        if target.exists() or not self._files.rename(self._at(), target._at()):
            raise FileExistsError(f"{target.path} exists already")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._at(), True)


def create_work_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="varve-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root).fresh(f"varve-{purpose}-")
