"""File system utilities for directories, marker files and scratch storage for intermediate tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Files are written under a random temporary name with this prefix, then renamed once complete.
DRAFT_PREFIX = ".draft-"

_STATUS_TEXT = re.compile(r"(?s)\{path=(.*); isDirectory=false; length=(\d+);")


class FileStatus(NamedTuple):
    """An entry in a directory listing."""

    name: str
    path: str
    size: int
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing ``path`` to its physical location, following any mount table (e.g. ``viewfs``)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(fs.makeQualified(hadoop_path)).toString()


def arrow_file_system(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for an existing ``path`` and the path within it, for use in Spark tasks."""
    return FileSystem.from_uri(
        quote(resolve_path(spark, path), safe=":/@").replace("s3a://", "s3://", 1)
    )


def literal_glob(path: str) -> str:
    """Escape glob characters in ``path`` for readers that treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``target`` equals, contains or is inside ``source``, since overwriting it would corrupt the input."""
    source_prefix, target_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"the target {target} overlaps the source {source}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under an existing ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def _parse_file_statuses(statuses) -> list[FileStatus]:
    entries = []
    for status in statuses or ():
        path = status.getPath().toString()
        entries.append(
            FileStatus(
                path.rsplit("/", 1)[-1],
                path,
                status.getLen(),
                status.getModificationTime(),
            )
        )
    return sorted(entries)


def listing(spark: SparkSession, path: str) -> list[FileStatus]:
    """List a directory, sorted by name. A file returns its own entry and a missing path returns an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        _parse_file_statuses(fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def find_first_data_file(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative path components of the first non-hidden file under ``folder``, or ``[]`` if none exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while statuses and statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isFile():
            return [name]
        if child_parts := find_first_data_file(spark, f"{folder}/{name}"):
            return [name, *child_parts]
    return []


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the path and size of every file at or under ``path``, including hidden files.

    ``path`` must already be resolved with :func:`resolve_path`.
    """
    if path.startswith("file:"):
        # Use os.walk because Hadoop's recursive listing spawns a process for each local file.
        root = path.removeprefix("file:")
        files = (
            os.path.join(folder, name)
            for folder, _, names in os.walk(root, followlinks=True)
            for name in names
        )
        for file in [root] if os.path.isfile(root) else files:
            with suppress(FileNotFoundError):
                yield f"file:{file}", os.path.getsize(file)
        return
    (fs, hadoop_path), apache = _get_fs_and_path(spark, path), spark._jvm.org.apache
    statuses = apache.hadoop.util.functional.RemoteIterators.toList(
        fs.listFiles(hadoop_path, True)
    )
    # Fetch all statuses as one string to avoid several JVM calls per file.
    # Fall back to the getters when a status string does not include the path.
    status_strings = apache.commons.lang3.StringUtils.join(statuses, "\0\0").split(
        "\0\0"
    )[: len(statuses)]
    for index, match in enumerate(map(_STATUS_TEXT.search, status_strings)):
        if match and match[1].startswith(path):
            yield match[1], int(match[2])
        else:
            yield statuses[index].getPath().toString(), statuses[index].getLen()


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` contains anything other than Spark output, to avoid overwriting a mistyped path."""
    for entry in listing(spark, folder):
        if not (entry.name.startswith(("part-", "_", ".")) or "=" in entry.name):
            raise ValueError(
                f"{folder} cannot be replaced: {entry.name} is not the output of a job"
            )


def glob_status(spark: SparkSession, pattern: str) -> list[FileStatus]:
    """Return the files and directories matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return _parse_file_statuses(fs.globStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file containing ``text``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _open(spark: SparkSession, path: str):
    fs, hadoop_path = _get_fs_and_path(spark, path)
    # Hadoop's default local file system fails to build the checksum path when a file name contains a colon.
    if ":" in hadoop_path.getName() and fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()
    return closing(fs.open(hadoop_path))


def read_bytes(spark: SparkSession, path: str, count: int | None = None) -> bytes:
    """Read the first ``count`` bytes of a file, or the whole file if ``count`` is omitted (small files only)."""
    with _open(spark, path) as stream:
        return bytes(
            stream.readAllBytes() if count is None else stream.readNBytes(count)
        )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically copy a file to a new ``target`` by writing a temporary file and renaming it."""
    fs, target_path = _get_fs_and_path(spark, target)
    temp_path = target_path.getParent().suffix(f"/{DRAFT_PREFIX}{uuid.uuid4().hex}")
    with _open(spark, source) as input_stream, closing(
        fs.create(temp_path)
    ) as output_stream:
        input_stream.transferTo(output_stream)
    if not fs.rename(temp_path, target_path):
        raise OSError(f"cannot create {target}")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would be a folder
    of one machine, so there the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


class ManagedFolder:
    """A uniquely named directory created by this run. The library never deletes anything outside these."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = qualify_path(spark, f"{parent}/{self.name}")
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_file(self, name: str) -> None:
        """Delete a single file from the directory."""
        self._file_system.delete(self._location.suffix(f"/{name}"), False)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)

    def publish(self, name: str, target: str) -> None:
        """Atomically move a file from the directory to ``target``, so readers never see a partial file."""
        # Drop the local file system's checksum sidecar, which would make the file unreadable after a manual edit.
        self.remove_file(f".{name}.crc")
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._location.toUri(), self._file_system.getConf()
        )
        context.rename(
            self._location.suffix(f"/{name}"),
            hadoop.Path(qualify_path(self._spark, target)),
            options,
        )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under :func:`shared_folder` that is deleted when the application exits."""
    folder = ManagedFolder(spark, shared_folder(spark), label)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. This truncates lineage and survives executor loss."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_glob(path))


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block, in which the source tables can safely be modified."""
    folder = ManagedFolder(rows.sparkSession, shared_folder(rows.sparkSession), "table")
    try:
        rows.write.parquet(f"{folder.path}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            literal_glob(f"{folder.path}/rows")
        )
    finally:
        folder.remove()
