"""Basic file operations on any file system that Spark can access (local, HDFS or an object store)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.{name}")


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        path = _get_hadoop_class(self.spark, "fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob ``pattern``, or an empty list if the directory is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        statuses = file_system.listStatus(
            path, _get_hadoop_class(self.spark, "fs.GlobFilter")(pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        with self._open() as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str, *, overwrite: bool = True) -> None:
        with self.publishing(overwrite=overwrite) as writer:
            writer.write(text)

    def remove(self) -> None:
        """Delete this file or directory recursively. Use only on paths that the caller has just created."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    @contextmanager
    def _open(self):
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            yield stream
        finally:
            stream.close()

    @contextmanager
    def publishing(self, *, overwrite: bool = True) -> Iterator["Draft"]:
        """Write to a hidden temporary file and rename it on success, so that readers never see a partial file."""
        file_system, path = self._resolve()
        temp_path = _get_hadoop_class(self.spark, "fs.Path")(
            path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        try:
            stream = file_system.create(temp_path, False)
            try:
                yield Draft(stream)
            finally:
                stream.close()
            if not overwrite and file_system.exists(path):
                raise FileExistsError(self.path)
            if not file_system.rename(temp_path, path):
                if not overwrite:
                    raise FileExistsError(self.path)
                self._rename_over(file_system, temp_path, path)
        finally:
            file_system.delete(temp_path, False)

    def _rename_over(self, file_system, source, target) -> None:
        """Rename through ``FileContext``, which HDFS and object stores require to overwrite an existing file."""
        rename_enum = _get_hadoop_class(self.spark, "fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = _get_hadoop_class(self.spark, "fs.FileContext")
        file_context_cls.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(source, target, options)


class Draft:
    """Writer for a temporary file that has not been published yet."""

    def __init__(self, stream):
        self._stream = stream

    def write(self, text: str) -> None:
        self._stream.write(text.encode())

    def append_file(self, source: Location, *, skip_bytes: int = 0) -> None:
        """Append the bytes of ``source``, streaming them through a fixed-size buffer."""
        with source._open() as stream:
            stream.seek(skip_bytes)
            _get_hadoop_class(source.spark, "io.IOUtils").copyBytes(
                stream, self._stream, _COPY_BUFFER_BYTES, False
            )
