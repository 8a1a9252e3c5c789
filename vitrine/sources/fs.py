"""Small file-system operations through Hadoop's FileSystem, so paths may be local or shared storage."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._spark = spark
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def move_new(self, src: str, dst: str) -> bool:
        """Move a folder to a path that must not exist yet; false, with nothing moved, if it does."""
        hadoop = self._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.NONE
        try:
            hadoop.FileContext.getFileContext(self._p(dst).toUri(), self._conf).rename(self._p(src), self._p(dst), options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception.getClass()):
                raise
            return False
        return True

    def replace(self, src: str, dst: str) -> None:
        """Move a file to a path in one step, in place of the file that may be there."""
        hadoop = self._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(self._p(dst).toUri(), self._conf).rename(self._p(src), self._p(dst), options)

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._p(path), False)
        out.write(bytearray(text.encode()))
        out.close()

    def read_text(self, path: str) -> str | None:
        """The content of a small file, or None if there is none."""
        if not self.exists(path):
            return None
        source = self._fs.open(self._p(path))
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()

    def delete_own(self, path: str) -> None:
        """Remove a folder this process created in the same run."""
        self._fs.delete(self._p(path), True)

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().toString()) for s in self._fs.listStatus(self._p(path)) if s.isDirectory())

    def list_files(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().toString()) for s in self._fs.listStatus(self._p(path)) if s.isFile())
