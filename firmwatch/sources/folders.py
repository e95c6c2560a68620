"""Directory helpers and dataset versioning for any Hadoop-compatible file system."""

import logging
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_LOG = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"(\d+)\.[\w.-]+")
_COMMIT_MARKER = "_COMMITTED"
_JOINT_COMMITS_DIR = "_commits"
_JOINT_TAG_PATTERN = re.compile(r"\.(with-\w+)\.")


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, so local, HDFS and object-store paths work alike."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._to_path(str(path))
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(jvm_path).toString().rstrip("/")

    def locate(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._system.exists(self._to_path(self.locate(name)))

    def has_folder(self, name: str) -> bool:
        return self._system.isDirectory(self._to_path(self.locate(name)))

    def entries(self, name: str) -> list[str]:
        """List the entry names directly in the subdirectory ``name``, or return an empty list if it is missing."""
        if not self.has(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._to_path(self.locate(name)))
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(
            self._to_path(self.locate(name))
        ).getLength()

    def modified(self, name: str) -> int:
        """Return a file's modification time, or 0 for a directory, since object stores don't track one for those."""
        status = self._system.getFileStatus(self._to_path(self.locate(name)))
        return 0 if status.isDirectory() else status.getModificationTime()

    def touch(self, name: str) -> None:
        self._system.create(self._to_path(self.locate(name)), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small file with ``text``."""
        stream = self._system.create(self._to_path(self.locate(name)), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class JointCommit:
    """Atomically commits versions of several datasets with one marker file. Version names must contain its ``tag``."""

    def __init__(self, root: HadoopPath):
        self._root = root
        self.tag = f"with-{uuid.uuid4().hex[:16]}"

    def commit(self) -> None:
        self._root.touch(f"{_JOINT_COMMITS_DIR}/{self.tag}")
        _LOG.info("committed the versions %s under %s", self.tag, self._root.path)


class VersionedDataset:
    """A dataset stored as successive versions, in subdirectories named ``<number>.<kind>``.

    Versions are immutable and become visible only once their commit marker exists. A job that fails
    midway therefore leaves the previous state intact, and a job can read the dataset it is overwriting.
    Concurrent writers are not supported.
    """

    def __init__(self, root: HadoopPath, name: str):
        self._root = root
        self._name = name

    def locate(self, version: str) -> str:
        return self._root.locate(f"{self._name}/{version}")

    def size(self, version: str) -> int:
        return self._root.size(f"{self._name}/{version}")

    def unused(self, kind: str) -> str:
        """Return the next version name, numbered after all existing versions, including uncommitted ones."""
        latest_number = next((number for number, _ in self._newest_first()), 0)
        return f"{latest_number + 1:08d}.{kind}"

    def commit(self, version: str) -> None:
        self._root.touch(f"{self._name}/{version}/{_COMMIT_MARKER}")
        _LOG.info("committed %s", self.locate(version))

    def committed(self) -> Iterator[str]:
        """Yield the committed versions, newest first."""
        for _, version in self._newest_first():
            tag_match = _JOINT_TAG_PATTERN.search(version)
            if self._root.has(
                f"{_JOINT_COMMITS_DIR}/{tag_match[1]}"
                if tag_match
                else f"{self._name}/{version}/{_COMMIT_MARKER}"
            ):
                yield version

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.committed():
            return self.locate(version)
        raise FileNotFoundError(
            f"nothing has been committed under {self._root.locate(self._name)}"
        )

    def before(self, version: str) -> list[str]:
        """Return the paths of all versions older than ``version``, committed or not."""
        versions = [name for _, name in self._newest_first()]
        return [self.locate(name) for name in versions[versions.index(version) + 1 :]]

    def _newest_first(self) -> list[tuple[int, str]]:
        matches = filter(
            None, map(_VERSION_PATTERN.fullmatch, self._root.entries(self._name))
        )
        return sorted(((int(match[1]), match[0]) for match in matches), reverse=True)
