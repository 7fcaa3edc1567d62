"""Directory utilities and progress journals for any Hadoop-compatible file system."""

import json
import re
from bisect import bisect_left
from collections import Counter
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

SPARE_FILES = 16
SMALL_FILE_BYTES = 2**23


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if missing, and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def create_new_folder(spark: SparkSession, path: str) -> str:
    """Create a directory, failing if it already exists, and return a URI that other libraries can also open."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    return (
        _get_fs_and_path(spark, ensure_folder(spark, path))[1].toUri().toASCIIString()
    )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the directory contains anything other than Spark output files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        name = status.getPath().getName()
        if not name.lstrip(".").startswith(("part-", "_", "spark-staging")):
            raise FileExistsError(
                f"will not replace {path}: {name} in it is not the output of an earlier run"
            )


def list_partition_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """List the partition directories ``depth`` levels below ``path``, as relative paths. Depth 0 is ``path`` itself."""
    fs, pattern = _get_fs_and_path(
        spark, "/".join([literal_pattern(path), *["*=*"] * depth])
    )
    split_paths = (
        status.getPath().toString().split("/")
        for status in fs.globStatus(pattern) or []
    )
    return ["/".join(segments[len(segments) - depth :]) for segments in split_paths]


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark part files from ``source`` to ``target``. Their names are unique, so nothing is overwritten."""
    fs, pattern = _get_fs_and_path(spark, f"{literal_pattern(source)}/part-*")
    ensure_folder(spark, target)
    for status in fs.globStatus(pattern):
        if not fs.rename(
            status.getPath(),
            _get_fs_and_path(spark, f"{target}/{status.getPath().getName()}")[1],
        ):
            raise OSError(f"could not move {status.getPath()} to {target}")


def is_fragmented(spark: SparkSession, path: str, num_buckets: int = 1) -> bool:
    """Return whether a directory has too many files for its size and needs compaction.

    The threshold grows with the directory size, so compaction has a constant amortised cost per added file. The
    write with the most files, usually the initial load, counts as one file per bucket: it has a file from every
    task, and would otherwise cause the first small append to trigger a rewrite of a large table.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    excess_files = (
        summary.getFileCount()
        - SPARE_FILES * num_buckets
        - summary.getLength() // SMALL_FILE_BYTES
    )
    return (
        excess_files > 0
        and excess_files > _max_files_per_write(spark, path) - num_buckets
    )


def _max_files_per_write(spark: SparkSession, path: str) -> int:
    """Return the largest file count of any single write, identified by the UUID shared by its part file names."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    files_per_write = Counter(
        match[1]
        for name in names
        if (match := re.match(r"part-\d+-([0-9a-f-]{36})", name))
    )
    return max(files_per_write.values(), default=0)


class TemporaryFolder:
    """A new, randomly named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._file_system, self._created = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the directory immediately, leaving its parent untouched."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)


class Journal:
    """A durable log of job progress, stored as small numbered JSON files. The latest entry is the current state.

    Entries are committed atomically by renaming a temporary file. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def last(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the journal is empty."""
        entry_count = self._length()
        if not entry_count:
            return {}
        fs, hadoop_path = _get_fs_and_path(self._spark, self._entry_path(entry_count))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, **entry: Any) -> None:
        """Atomically append ``entry`` to the journal."""
        fs, temp_path = _get_fs_and_path(self._spark, f"{self._folder}/draft")
        _, final_path = _get_fs_and_path(
            self._spark, self._entry_path(self._length() + 1)
        )
        stream = fs.create(temp_path, True)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, final_path):
            raise OSError(f"could not add an entry to the journal in {self._folder}")

    def _entry_path(self, entry_number: int) -> str:
        return f"{self._folder}/{entry_number:010d}.json"

    def _length(self) -> int:
        """Count entries by binary search, since listing the directory would get slower as the journal grows."""

        def is_missing(entry_number: int) -> bool:
            return not exists(self._spark, self._entry_path(entry_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
