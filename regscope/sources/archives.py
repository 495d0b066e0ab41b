"""Release archives (gzip-compressed tar) -> one row per regular file.

Archives are untrusted input. They are decompressed as a stream inside the task
that holds them, nothing is written to disk, and only regular file members are
kept. Members with an absolute path, a ``..`` component or nothing after
the archive's top folder are skipped, as are directories, links and special
files. An archive that cannot be read completely yields no file rows and
one failure row instead.

A first pass reads an archive to its end and keeps nothing, which finds damage and
archives that unpack to absurd sizes. Only then are files handed on, one at a time,
and only those whose path is asked for. A task never holds more than one
archive as it came, and one file of it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import tarfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .batches import plain_rows, record_batches

UNPACKED_SCHEMA = "release_slug string, path string, content string, size bigint, error string"

MAX_FILE = 512 << 20  # bytes of a single file; a Spark string holds at most 2 GB
MAX_ARCHIVE = 16 << 30  # bytes that an archive may unpack to

def as_text(data: bytes) -> str:
    """File content as text; invalid bytes become U+FFFD."""
    return data.decode("utf-8", errors="replace")


def as_digest(data: bytes) -> str:
    """The hex SHA-256 of file content."""
    return hashlib.sha256(data).hexdigest()


Read = Callable[[bytes], str]
Row = tuple[str, "str | None", "str | None", "int | None", "str | None"]


def release_slug_of(file_name: str) -> str:
    return file_name[: -len(".tar.gz")] if file_name.endswith(".tar.gz") else file_name


_TAR_END = bytes(1024)  # two empty blocks


class _Unzipped(io.RawIOBase):
    """The decompressed archive as a stream that knows its length and its last bytes."""

    def __init__(self, blob: bytes, most: int):
        self.source, self.most, self.length, self.tail = gzip.GzipFile(fileobj=io.BytesIO(blob)), most, 0, b""

    def read(self, size: int = -1) -> bytes:
        data = self.source.read(size if size > 0 else 1 << 20)  # checks length and checksum at the end
        self.length += len(data)
        self.tail = (self.tail + data)[-len(_TAR_END):] if len(data) < len(_TAR_END) else data[-len(_TAR_END):]
        if self.length > self.most:
            raise ValueError(f"the archive unpacks to more than {self.most} bytes")
        return data


def member_path(name: str) -> str | None:
    """Path below the archive's top folder, or None when the member is unsafe."""
    if name.startswith("/"):
        return None
    parts = name.split("/")
    if ".." in parts:
        return None
    rest = "/".join(parts[1:])
    return rest or None


def _members(stream: _Unzipped) -> Iterator[tuple[tarfile.TarFile, tarfile.TarInfo]]:
    with tarfile.open(fileobj=stream, mode="r|", errors="replace") as tar:
        for member in tar:
            yield tar, member


def check_archive(blob: bytes, max_file: int = MAX_FILE, max_archive: int = MAX_ARCHIVE) -> str | None:
    """Why the archive cannot be unpacked as a whole, or None."""
    stream = _Unzipped(blob, max_archive)
    try:
        for _, member in _members(stream):
            if member.isreg() and member.size > max_file:
                raise ValueError(f"{member.name} has more than {max_file} bytes")
        while stream.read():
            pass
        if stream.tail != _TAR_END:
            raise tarfile.ReadError("the archive ends before its end mark")
    except (tarfile.TarError, EOFError, OSError, zlib.error, ValueError) as exc:
        return f"{type(exc).__name__}: {exc}"
    return None


def unpack_checked(
    blob: bytes, path_pattern: str | None = None, content: Read | None = as_text, max_archive: int = MAX_ARCHIVE
) -> Iterator[tuple[str, str | None, int]]:
    """Path, text and size of one file after the other, from an archive that ``check_archive`` passed."""
    wanted = re.compile(path_pattern or "").search
    for tar, member in _members(_Unzipped(blob, max_archive)):
        path = member_path(member.name) if member.isreg() else None
        if path is not None and wanted(path):
            yield path, content(tar.extractfile(member).read()) if content else None, member.size


def unpack(
    file_name: str, blob: bytes, path_pattern: str | None = None, content: Read | None = as_text,
    max_file: int = MAX_FILE, max_archive: int = MAX_ARCHIVE,
) -> Iterator[Row]:
    """Rows for one archive: its files whose path matches, or a single failure row."""
    slug = release_slug_of(file_name)
    problem = check_archive(blob, max_file, max_archive)
    if problem:
        yield slug, None, None, None, problem
        return
    for path, text, size in unpack_checked(blob, path_pattern, content, max_archive):
        yield slug, path, text, size, None


def unpack_archives(
    archives: DataFrame, path_pattern: str | None = None, content: Read | None = as_text,
    max_file: int = MAX_FILE, max_archive: int = MAX_ARCHIVE,
) -> DataFrame:
    """File rows and failure rows (``error`` set, ``path`` NULL) together.

    With ``path_pattern`` (a regular expression searched in the path) only those
    files leave the archive. ``content`` says what to keep of a file's bytes, in the
    column of that name; without it only paths and sizes leave.
    """
    schema = to_arrow_schema(StructType.fromDDL(UNPACKED_SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            row for name, blob in plain_rows(batches)
            for row in unpack(name, blob, path_pattern, content, max_file, max_archive)
        )
        return record_batches(files, schema)

    return archives.select("file_name", "content").mapInArrow(run, UNPACKED_SCHEMA)


def archive_files(unpacked: DataFrame) -> DataFrame:
    """release_slug, path, content, size of every regular file."""
    return unpacked.where(F.col("error").isNull()).select("release_slug", "path", "content", "size")


def archive_failures(unpacked: DataFrame) -> DataFrame:
    """release_slug and error of every archive that could not be unpacked."""
    return unpacked.where(F.col("error").isNotNull()).select("release_slug", "error")
