"""Utilities for small metadata files and directory names on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from routebook.functions.columns import ColumnOrName, column

_MAX_NAME_LENGTH = 230


def encode_folder_name(text: ColumnOrName) -> Column:
    """Encode text as a directory name that is safe in any locale and within file system length limits.

    Safe names are unchanged. Others are URL-encoded with ``~`` in place of ``%``, so ``Köln`` becomes
    ``K~C3~B6ln``. If the result is empty or too long, it is replaced by ``~~`` and the text's SHA-256 digest.
    """
    encoded = F.replace(
        F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), F.lit("%"), F.lit("~")
    )
    name = F.when(column(text).rlike(r"\A[\w ,.-]+\z"), column(text)).otherwise(encoded)
    return F.when(F.length(name).between(1, _MAX_NAME_LENGTH), name).otherwise(
        F.concat(F.lit("~~"), F.sha2(text, 256))
    )


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including the scheme, in the format Spark uses to report file paths."""
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, as expected by other libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """List file and subdirectory names, or return an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f"{uuid.uuid4().hex}.draft")
        target_path = self._new_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has already made {target_path.toString()}"
            )

    def replace(self, name: str, source: str) -> None:
        """Atomically overwrite the file ``name`` with a copy of ``source``."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        source_path = self._new_path(source)
        conf = self._files.getConf()
        temp_path = self._new_path(self._path, f"{uuid.uuid4().hex}.draft")
        hadoop_fs.FileUtil.copy(
            source_path.getFileSystem(conf),
            source_path,
            self._files,
            temp_path,
            False,
            conf,
        )
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(self._files.getUri(), conf)
        context.rename(temp_path, self._new_path(self._path, name), options)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller has just created."""
        self._files.delete(self._path, True)


class Journal:
    """A directory of versioned JSON documents, where the latest version is the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, Any]:
        """Return the latest ``(version, document)``, or ``(0, None)`` if the journal is empty."""
        name = max(
            (name for name in self._folder.names() if name.endswith(".json")),
            default=None,
        )
        if name is None:
            return 0, None
        return int(name.removesuffix(".json")), json.loads(self._folder.read(name))

    def publish(self, version: int, document: Any) -> None:
        """Commit a document as ``version``, failing if another writer has already committed that version."""
        self._folder.create(f"{version:012d}.json", json.dumps(document).encode())

    def append(self, document: Any) -> None:
        """Commit a document as the next version."""
        self.publish(self.latest()[0] + 1, document)

    def settle(self, document: Any) -> Any:
        """Return the latest document, initializing the journal with ``document`` if it is empty."""
        version, latest = self.latest()
        if not version:
            self.publish(1, document)
        return latest if version else document
