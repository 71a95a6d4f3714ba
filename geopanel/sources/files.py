"""Small files and folder listings on whatever file system Spark reads and writes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedFiles:
    """Reads, lists and writes through Hadoop's file systems, as Spark itself does.

    A path that is missing is told apart from one that cannot be read: only
    the first counts as absent, every other error is raised.
    """

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def names(self, folder: str) -> list[str]:
        """Names in a folder, sorted; none when the folder does not exist."""
        fs, p = self._at(folder)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))

    def read_text(self, path: str) -> str:
        """A small file's text."""
        fs, p = self._at(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Writes a new small file so that readers see all of it or nothing."""
        fs, p = self._at(path)
        _, unfinished = self._at(f"{path.rsplit('/', 1)[0]}/_{uuid.uuid4().hex}")
        out = fs.create(unfinished)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        if not fs.rename(unfinished, p):
            raise OSError(f"{path} could not be published; another writer may have made it")

    def remove(self, path: str) -> None:
        """Removes a file or folder; for those that the caller made itself."""
        fs, p = self._at(path)
        fs.delete(p, True)
