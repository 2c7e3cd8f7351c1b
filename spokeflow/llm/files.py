"""Direct file I/O from tasks (byte-range reads and writes) on any Arrow file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources import folders


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list the URI (`path`) and size (`bytes`) of non-empty files matching a glob."""
    reader = spark.read.format("binaryFile")
    files_df = reader.load(directory, pathGlobFilter=pattern, recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path AS path", "length AS bytes")


def create_output_dir(spark: SparkSession, directory: str) -> str:
    """Create a task output directory and return its URI. Raise FileExistsError if not empty."""
    if folders.list_dir(spark, directory):
        raise FileExistsError(f"{directory} is not empty")
    folders.make_dirs(spark, directory)
    return folders.qualify_path(spark, directory)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access with `read_at`."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def write_whole(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so a failed task leaves no partial output."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return a URI's file system and path, mapping Hadoop's s3a and s3n schemes to Arrow's s3."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
