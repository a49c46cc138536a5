"""Folder operations over the Hadoop FileSystem API: HDFS, object stores or local disk."""

import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessible to the Spark session. `folder / "name"` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        fs, hadoop_path = self._resolve()
        return fs.makeQualified(hadoop_path).depth()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def subfolders(self) -> list["Folder"]:
        """List immediate subfolders sorted by name, or none if this folder doesn't exist."""
        fs, hadoop_path = self._resolve()
        if not fs.exists(hadoop_path):
            return []
        entries = fs.listStatus(hadoop_path)
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        return [self / name for name in sorted(names)]

    def create(self) -> None:
        """Create the folder and any missing parents."""
        fs, hadoop_path = self._resolve()
        fs.mkdirs(hadoop_path)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        fs, hadoop_path = (self / name)._resolve()
        fs.createNewFile(hadoop_path)

    def read_text(self) -> str:
        """Read a small text file at this path."""
        fs, hadoop_path = self._resolve()
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file to this path."""
        fs, hadoop_path = self._resolve()
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, hadoop_path = self._resolve()
        return fs.getContentSummary(hadoop_path).getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not already exist."""
        fs, hadoop_path = self._resolve()
        if target.exists() or not fs.rename(hadoop_path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _resolve(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


class ManagedFolder:
    """A newly created, uniquely named folder. This library only ever deletes managed folders."""

    def __init__(self, parent: Folder, label: str, temporary: bool = False):
        """Create the folder under `parent`. If `temporary`, delete it on application exit."""
        self.folder = parent / f"{label}-{uuid.uuid4().hex}"
        self._system, self._location = self.folder._resolve()
        self._system.mkdirs(self._location)
        if temporary:
            self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
