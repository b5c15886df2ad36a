"""Stream archive files inside tasks. Spark lists and distributes the files, which are never fully loaded into memory.

Works with any file system supported by both Spark and PyArrow, such as HDFS, S3 or a shared mount.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from io import BufferedReader
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantbook.files import Folder
from grantbook.llm.archives.members import GZIP_MAGIC, decompress_members
from grantbook.llm.archives.records import ByteStreamReader

_READ_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**23


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List the plain and gzipped archives under the absolute ``folder``, as relative paths in ``archive``.

    The rows are partitioned by file size. The files are not opened.
    """
    files = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{extension}{{,.gz}}",
    )
    return files.select(F.substr("path", F.lit(len(folder) + 2)).alias("archive"))


def resolve_uri(spark: SparkSession, folder: str) -> str:
    return Folder(spark, folder).uri


def scan_archives(
    archives: DataFrame, read_rows: Callable[[str], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``read_rows`` to each archive and pass the resulting rows to Spark in batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for archive in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            for row in read_rows(archive):
                rows.append(row | {"archive": archive})
                n_bytes += sum(
                    len(value)
                    for value in row.values()
                    if isinstance(value, str | bytes)
                )
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return archives.mapInArrow(scan_partition, schema)


@contextmanager
def reading(location: str, opening: re.Pattern[bytes]) -> Iterator[ByteStreamReader]:
    """Open an archive whose record headers match ``opening``.

    The file is decompressed if it starts with the gzip signature, or if it has a ``.gz`` extension and does
    not start with a record header.
    """
    file_system, path = _resolve_filesystem(location)
    with BufferedReader(file_system.open_input_file(path), _READ_BUFFER_BYTES) as file:
        prefix = file.peek()
        is_gzipped = prefix.startswith(GZIP_MAGIC) or (
            path.endswith(".gz") and not opening.match(prefix)
        )
        yield ByteStreamReader(
            decompress_members(file, opening)
            if is_gzipped
            else iter(partial(file.read, _READ_BUFFER_BYTES), b"")
        )


def make_folder(location: str) -> None:
    file_system, path = _resolve_filesystem(location)
    file_system.create_dir(path)


@contextmanager
def publishing(location: str) -> Iterator[BinaryIO]:
    """Write a file atomically via a temporary file, so that task retries are idempotent."""
    file_system, path = _resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, which is unescaped and may use ``s3a`` or ``s3n``."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))
