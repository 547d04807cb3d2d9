"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def below(self, name: str) -> "Folder":
        """Return the child path ``name`` as an instance of the same class."""
        child = copy.copy(self)
        child.path, child._root = f"{self.path}/{name}", self._hadoop_path(
            self._root, name
        )
        return child

    def sibling(self, suffix: str) -> "Folder":
        """Return the hidden sibling ``_<name>.<suffix>``, which Spark's readers ignore."""
        root = self._fs.makeQualified(self._root)
        return Folder(
            self._spark, f"{root.getParent().toString()}/_{root.getName()}.{suffix}"
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._root).getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._root, target._root):
            raise FileExistsError(f"{target.path} was created by another writer")

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._fs.exists(self._hadoop_path(self._root, name))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._root)

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme and host."""
        return self._fs.makeQualified(self._root).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme and host."""
        return self._fs.makeQualified(self._root).toUri().toString()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_file = self.below(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._root, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self.below(name))


class ScratchFolder(Folder):
    """A previously unused path owned by this application. No other paths are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, name: str | None = None):
        super().__init__(spark, f"{parent}/{name or f'scratch-{uuid.uuid4().hex}'}")
        if self.exists():
            raise FileExistsError(f"{self.path} was created by another writer")

    def remove(self) -> None:
        self._fs.delete(self._root, True)

    def remove_on_exit(self) -> None:
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)
