"""Folder operations on any file system Spark is configured for, plus shared scratch storage."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from logtally.session import is_local

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, so HDFS and object stores are also supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._locate()
        return (
            [name for (name,) in self._listed(fs.listStatus(path), 1)]
            if fs.exists(path)
            else []
        )

    def glob(self, pattern: str) -> list[list[str]]:
        """Return sorted relative paths matching a glob such as ``*/marker``, each as a list of components."""
        fs, path = Folder(self.spark, f"{escape_glob(self.path)}/{pattern}")._locate()
        return self._listed(fs.globStatus(path), 1 + pattern.count("/"))

    def has(self, name: str) -> bool:
        """Check whether the folder contains an entry with the given name."""
        return (self / name).exists()

    def exists(self) -> bool:
        """Check whether the path exists."""
        fs, path = self._locate()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Check whether the path exists and is a directory."""
        fs, path = self._locate()
        return fs.isDirectory(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        fs, path = self._locate()
        fs.mkdirs(path)
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        fs, path = (self / name)._locate()
        fs.createNewFile(path)

    def move(self, name: str, target: "Folder") -> None:
        """Move a file to another folder on the same file system."""
        fs, path = (self / name)._locate()
        if not fs.rename(path, (target.create() / name)._locate()[1]):
            raise OSError(f"could not move {path.toString()} to {target.path}")

    def write_note(self, name: str, content: str | bytes) -> None:
        """Atomically write a new small file."""
        fs, path = (self / name)._locate()
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not write {path.toString()}")

    def read_note(self, name: str) -> str | None:
        """Read a small file as text, or return None if it does not exist."""
        fs, path = (self / name)._locate()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _listed(self, statuses, depth: int) -> list[list[str]]:
        """Return each path's last ``depth`` components, fetched as one string to avoid per-path JVM calls."""
        if not statuses:
            return []
        jvm = self.spark._jvm
        paths = jvm.scala.Predef.genericWrapArray(
            jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        return sorted(
            path.split("/")[-depth:] for path in paths.mkString("\0").split("\0")
        )

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A uniquely named folder owned by this process. Only managed folders are ever deleted."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        fs, path = self._locate()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        fs, path = self._locate()
        fs.deleteOnExit(path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_stream_glob(path: str) -> str:
    """Convert a path to a glob so a file stream accepts a single file or a path that does not exist yet."""
    parent, name = posixpath.split(escape_glob(path.rstrip("/")))
    return posixpath.join(parent, "{" + name.replace(",", r"\,") + "}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder shared by all executors, deleted when the scratch scope or application exits."""
    scope = _scratch_scope.get()
    if scope is None:
        return create_application_folder(spark, label).path
    folder = ManagedFolder(Folder(spark, _shared_root(spark)), label)
    scope.callback(folder.remove)
    return folder.create().path


def create_application_folder(spark: SparkSession, label: str) -> Folder:
    """Create a folder shared by all executors, deleted when the application exits."""
    folder = ManagedFolder(Folder(spark, _shared_root(spark)), label)
    folder.create()
    folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    return materialize_parquet(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to an empty folder as Parquet and read it back."""
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-"))
    return sc.getCheckpointDir()
