"""Paths and scratch directories on the cluster's shared file system."""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


class SharedPath:
    """A path on any file system that Spark can read: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self._path} to {target._path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnFolder(SharedPath):
    """A new directory created and owned by this process, which never deletes any other path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path = path
        self.make_folder()

    @classmethod
    def in_scratch(cls, spark: SparkSession, prefix: str) -> "OwnFolder":
        """Create a scratch directory shared by all executors and deleted on application exit."""
        scratch_dir = cls(
            spark, f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        scratch_dir._fs.deleteOnExit(scratch_dir._path)
        return scratch_dir

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch directory that is deleted on application exit; return its path."""
    return OwnFolder.in_scratch(spark, prefix).path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventweir-"))
    return sc.getCheckpointDir()
