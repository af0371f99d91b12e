"""Small-file I/O and safe output replacement on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

REPLACED_SUFFIX = ".replaced"


class Folder:
    """A folder on the file system resolved from its path, such as HDFS, an object store or a mounted share."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._at("")).toUri().getPath().rstrip("/")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        """List the names of the folder's entries. If the path is a file, list its own name."""
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._at(""))]
            if self.exists()
            else []
        )

    def is_file(self, name: str = "") -> bool:
        return self.exists(name) and self._fs.getFileStatus(self._at(name)).isFile()

    def read_text(self, name: str) -> str:
        return self.read_start(name, 2**31 - 1).decode()

    def read_start(self, name: str, max_bytes: int) -> bytes:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(f"{self.path}/{staging_name}", name)

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` into this folder as ``name``, which must not already exist."""
        if not self.exists():
            self._fs.mkdirs(self._at(""))
        if self.exists(name) or not self._fs.rename(
            self._path_class(source), self._at(name)
        ):
            raise FileExistsError(
                f"Cannot publish {self.path}/{name}; is another job writing there?"
            )

    def replace(self, name: str, write: Callable[[str], str]) -> None:
        """Replace the output at ``name``. ``write`` populates a staging folder and returns the path to publish.

        The previous output stays in place until the new one is complete. It is then backed up to the hidden folder
        ``REPLACED_SUFFIX`` and restored if publishing fails. ``name`` therefore never contains mixed or partial
        output, and only the staging folder is ever deleted.
        """
        staging_name = f".draft-{uuid.uuid4().hex}"
        backup_name = f"{REPLACED_SUFFIX}/{name}-{uuid.uuid4().hex}"
        try:
            staged_path = write(f"{self.path}/{staging_name}")
            if self.exists(name):
                self._fs.mkdirs(self._at(REPLACED_SUFFIX))
                self.move_in(f"{self.path}/{name}", backup_name)
            self.move_in(staged_path, name)
        finally:
            if self.exists(backup_name) and not self.exists(name):
                self.move_in(f"{self.path}/{backup_name}", name)
            self._fs.delete(self._at(staging_name), True)

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")


def split_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    parent, name = posixpath.split(path.rstrip("/"))
    return Folder(spark, parent or "."), name


class DocumentLog:
    """An append-only log of versioned JSON documents. Publishing is atomic, and the latest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known_version = 0

    def version(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses exponential search to avoid listing the folder."""
        step = 1
        while step:
            if self._folder.exists(self._name(self._known_version + step)):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version

    def current(self) -> dict:
        """Return the latest document."""
        if not self.version():
            raise FileNotFoundError(f"Nothing has been stored in {self._folder.path}")
        return self.read(self._known_version)

    def read(self, version: int) -> dict:
        return json.loads(self._folder.read_text(self._name(version)))

    def publish(self, document: dict, after: int | None = None) -> None:
        """Commit ``document`` as the next version. If ``after`` is given, fail if it is no longer the latest."""
        previous_version = self.version() if after is None else after
        self._folder.publish_text(
            self._name(previous_version + 1), json.dumps(document)
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"version-{version:08d}.json"
