"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._is_own = False

    @property
    def uri(self) -> str:
        """The fully qualified URI, for tools that do not know the default file system."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None``."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file with :meth:`publish`."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` rather than overwrite one."""
        target_path = self._hadoop_path(self._root, name)
        temp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.path}/{name} exists: another writer came first"
            )

    def create(self) -> "Folder":
        """Create the directory if it does not exist, and return ``self``."""
        self._files.mkdirs(self._root)
        return self

    def create_for_this_run(self) -> None:
        """Create the directory, which must not exist, and mark it for deletion on exit."""
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._root)
        self._is_own = True

    def remove(self, name: str) -> None:
        """Delete an entry now. Only allowed after :meth:`create_for_this_run` on this instance."""
        if not self._is_own:
            raise PermissionError(f"{self.path} was not created for this run")
        self._files.delete(self._hadoop_path(self._root, name), True)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._hadoop_path(self._root, pattern)) or []
