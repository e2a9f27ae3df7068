"""Utilities for folders and small control files on any Hadoop file system (HDFS, object store or local).

Existing output is never deleted. Replaced content is moved to a sibling ``_replaced`` folder, where it
remains recoverable until its owner cleans it up.
"""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STAGING = "_staging"
INCOMING = "_incoming"
REPLACED = "_replaced"
OUTPUT_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary")
CONCAT_CAPABILITY = "fs.capability.paths.concat"


class Location:
    """A path bound to its Hadoop file system. ``str()`` returns a path that Spark readers accept."""

    def __init__(self, spark: SparkSession, path: object):
        if not path:
            raise ValueError("a path is required")
        self.spark = spark
        self._text = str(path).rstrip("/") or "/"
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self._text)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self._text, name))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def data_files(self) -> Iterator[str]:
        """Recursively yield the relative paths of data files, skipping hidden and metadata entries."""
        for status in self._fs.listStatus(self._path):
            if (name := status.getPath().getName()).startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from (f"{name}/{file}" for file in (self / name).data_files())
            else:
                yield name

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def new_scratch_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = OwnFolder(self, prefix)
        folder._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        folder = self.new_scratch_folder(prefix)
        try:
            yield folder
        finally:
            folder.remove()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def _plain_fs(self):
        """Return the file system, unwrapping Hadoop's local one so that it writes no checksum sidecar files."""
        is_wrapper = is_instance_of(
            self.spark.sparkContext._gateway,
            self._fs,
            "org.apache.hadoop.fs.FilterFileSystem",
        )
        return (
            self._fs.getRawFileSystem()
            if is_wrapper and self._fs.getUri().getScheme() == "file"
            else self._fs
        )

    def write_text(self, text: str) -> None:
        with closing(self._plain_fs().create(self._path, False)) as output_stream:
            output_stream.write(text.encode())

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_file = self.parent / f".{self.name}.{uuid4().hex}"
        temp_file.write_text(text)
        temp_file.move_to(self)

    def write_copy(self, segments: Sequence[tuple["Location", int]]) -> None:
        """Create this file from the first ``length`` bytes of each ``(source, length)``, streaming within the JVM."""
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        bounded_stream_class = getattr(
            self._jvm, "org.apache.commons.io.input.BoundedInputStream"
        )
        with closing(self._plain_fs().create(self._path, False)) as output_stream:
            for source, length in segments:
                with closing(source._fs.open(source._path)) as input_stream:
                    copy_bytes(
                        bounded_stream_class(input_stream, length),
                        output_stream,
                        1 << 20,
                        False,
                    )

    def write_concatenation(self, files: Sequence["Location"]) -> None:
        """Create this file by concatenating non-empty files in the same folder. The inputs may be removed.

        HDFS relinks the existing blocks without copying data. Object stores fall back to a copy.
        """
        file_system = self._plain_fs()
        if not files or not file_system.hasPathCapability(
            self._path, CONCAT_CAPABILITY
        ):
            self.write_copy([(file, file.size()) for file in files])
            return
        paths = self.spark.sparkContext._gateway.new_array(self._path_class, len(files))
        for index, file in enumerate(files):
            paths[index] = file._path
        self.write_text("")
        file_system.concat(self._path, paths)


class OwnFolder(Location):
    """A uniquely named folder created by this run, and therefore the only kind the run may delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, posixpath.join(str(parent), f"{prefix}-{uuid4().hex}")
        )
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def replace_folder(
    root: Location, name: str, write: Callable[[Location], None]
) -> None:
    """Replace ``root/name`` with the output that ``write`` produces in a new staging folder.

    The existing content stays in place until the write completes, so an interruption never loses data.
    """
    staging_folder = new_staging_path(root)
    write(staging_folder)
    commit_staged_folder(root, name, staging_folder)


def append_to_folder(
    root: Location, name: str, *writes: Callable[[Location], None]
) -> list[str]:
    """Run ``writes`` concurrently in separate staging folders, then move their files into ``root/name``.

    Returns the appended file paths. Spark jobs writing to the same folder share its ``_temporary`` subfolder, which
    the first job to finish deletes. Staging each write separately makes concurrent appends safe.
    """
    complete_pending_swap(root, name)
    with (root / STAGING).temporary_folder(
        "append"
    ) as staging_root, ThreadPoolExecutor() as pool:
        staging_folders = [staging_root / str(index) for index in range(len(writes))]
        inherit_session = inheritable_thread_target(root.spark)
        for future in [
            pool.submit(inherit_session(write), folder)
            for write, folder in zip(writes, staging_folders)
        ]:
            future.result()
        (target := root / name).make_folder()
        moves = [
            (folder / file, target / file)
            for folder in staging_folders
            for file in folder.data_files()
        ]
        for source, destination in moves:
            source.move_to(destination)
    return [str(destination) for _, destination in moves]


def new_staging_path(root: Location) -> Location:
    """Return a unique staging path on the same file system as ``root``, hidden from readers of ``root``."""
    return root / STAGING / uuid4().hex


def commit_staged_folder(root: Location, name: str, staging_folder: Location) -> None:
    """Replace ``root/name`` with a fully written staging folder."""
    complete_pending_swap(root, name)
    staging_folder.move_to(root / INCOMING / _flatten_path(name))
    complete_pending_swap(root, name)


def complete_pending_swap(root: Location, name: str) -> None:
    """Complete any pending swap of ``root/name``. Writers call this before modifying the folder."""
    incoming = root / INCOMING / _flatten_path(name)
    target = root / name
    if incoming.exists():
        if target.exists():
            target.move_to(root / REPLACED / f"{_flatten_path(name)}-{uuid4().hex}")
        incoming.move_to(target)


def resolve_read_path(root: Location, name: str) -> Location:
    """Return the path to read ``root/name`` from, accounting for an interrupted swap."""
    incoming = root / INCOMING / _flatten_path(name)
    return incoming if incoming.exists() else root / name


def write_folder(
    spark: SparkSession, path: object, write: Callable[[str], None]
) -> None:
    """Write an output folder, replacing any previous run's output. Fails if the folder contains anything else."""
    target = Location(spark, path)
    complete_pending_swap(target.parent, target.name)
    if not target.exists():
        write(str(target))
    elif all(
        name.lstrip(".").startswith(OUTPUT_FILE_PREFIXES) for name in target.names()
    ):
        replace_folder(
            target.parent,
            target.name,
            lambda staging_folder: write(str(staging_folder)),
        )
    else:
        raise FileExistsError(
            f"{target} holds something other than the output of an earlier run"
        )


def _flatten_path(name: str) -> str:
    return name.replace("/", ".")
