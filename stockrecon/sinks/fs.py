"""Small helpers over Hadoop's FileSystem API, so paths work on any cluster store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystemView:
    """Listing, exclusive create and small reads on a Hadoop-compatible store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = self._path(root)
        self._fs = self._root.getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def list_names(self, p: str) -> list[str]:
        path = self._path(p)
        if not self._fs.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(path))

    def create_exclusive(self, p: str, data: bytes) -> bool:
        """Create ``p`` holding ``data``; False if it already exists.

        The body is written under a temporary name and then given its own name,
        which fails if that is taken. So a reader never meets a half-written file,
        and a stopped writer leaves the name free. Local files get the name as a
        hard link; other stores rename without overwriting.
        """
        path = self._path(p)
        if self._fs.exists(path):
            return False
        body = self._path(f"{path.getParent()}/.{path.getName()}.{uuid.uuid4().hex}")
        out = self._fs.create(body, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        try:
            self._name(body, path)
        except Exception:
            if self._fs.exists(path):
                return False
            raise
        finally:
            self._fs.delete(body, False)
        return True

    def _name(self, body, path) -> None:
        if self._fs.getUri().getScheme() == "file":
            files = self._jvm.java.nio.file
            as_path = lambda p: files.Path.of(self._jvm.java.net.URI.create(self._fs.makeQualified(p).toUri().toString()))
            files.Files.createLink(as_path(path), as_path(body))
            return
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf)
        kind = self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename")
        options = self._jvm.java.lang.reflect.Array.newInstance(kind, 1)
        self._jvm.java.lang.reflect.Array.set(options, 0, kind.getEnumConstants()[0])  # NONE: never overwrite
        context.rename(body, path, options)

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
