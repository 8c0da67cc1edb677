"""File utilities for Spark-supported file systems, and the shared directory for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default file system if the path has no scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def has_folders(self) -> bool:
        return any(
            status.isDirectory() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(self._path).getLength()

    def version(self) -> str:
        """Return the file's size and modification time as a version string for detecting rewrites."""
        status = self._files.getFileStatus(self._path)
        return f"{status.getLen()} {status.getModificationTime()}"

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, target: str) -> None:
        if not self._files.rename(self._path, SharedPath(self._spark, target)._path):
            raise OSError(f"could not rename {self._path.toString()} to {target}")


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``SharedPath.uri`` to a PyArrow file system and path, since Python tasks cannot use Spark's."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="rimecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{checkpoint_root(spark)}/rimecast-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it is not recomputed and survives executor loss."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize as Parquet, which is far smaller than a checkpoint for many narrow rows and provides size statistics."""
    path = output_folder(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are recomputed, and no files are left behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
