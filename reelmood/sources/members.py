"""Stream the members of a single ZIP or gzip file within a Spark task."""

from __future__ import annotations

import gzip
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO, NamedTuple

from reelmood.sources.files import resolve_task_filesystem

_CHUNK_BYTES = 1 << 20

# Exceptions the codecs raise for truncated, corrupt, encrypted or unsupported files.
_FORMAT_ERRORS = (
    zipfile.BadZipFile,
    gzip.BadGzipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BZIP2_ERROR = "Invalid data stream"


class DamagedArchiveError(Exception):
    """Raised when a file is not a complete, readable archive."""


class Member(NamedTuple):
    name: str
    open: Callable[[], BinaryIO]

    @property
    def is_unsafe(self) -> bool:
        """Whether extracting this member would write outside the target folder (path traversal)."""
        return self.name.startswith("/") or ".." in self.name.split("/")

    def chunks(self) -> Iterator[bytes]:
        with self.open() as stream:
            yield from iter(partial(stream.read, _CHUNK_BYTES), b"")

    def verify(self) -> None:
        """Read to the end so that the codec validates the member's length and checksum."""
        for _ in self.chunks():
            pass


class _ArchiveFile(io.BufferedReader):
    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Seek, raising the `OSError` `zipfile` expects when it probes before a short file's start."""
        try:
            return super().seek(offset, whence)
        except ValueError as error:
            raise io.UnsupportedOperation(str(error)) from error


def is_gzip(file_name: str) -> bool:
    return file_name.endswith(".gz")


@contextmanager
def open_members(uri: str, file_name: str) -> Iterator[list[Member]]:
    """Yield an archive's members, excluding folders. A gzip file has one, named after the file.

    Format errors anywhere in the `with` block are raised as `DamagedArchiveError`. Storage errors
    propagate and fail the task, so that Spark retries it instead of rejecting a valid archive.
    """
    fs, path = resolve_task_filesystem(uri)
    try:
        with _ArchiveFile(fs.open_input_file(path), _CHUNK_BYTES) as file:
            if not file.peek(1):
                raise EOFError("empty file")
            if is_gzip(file_name):
                yield [Member(file_name.removesuffix(".gz"), partial(gzip.open, file))]
            else:
                with zipfile.ZipFile(file) as archive:
                    entries = (
                        e for e in archive.infolist() if not e.filename.endswith("/")
                    )
                    yield [
                        Member(e.filename, partial(archive.open, e)) for e in entries
                    ]
    except Exception as error:
        if isinstance(error, _FORMAT_ERRORS) or str(error) == _BZIP2_ERROR:
            raise DamagedArchiveError(f"{uri}: {error}") from error
        raise
