"""Multi-member gzip files on shared storage, with byte-range reads."""

import hashlib
import zlib
from typing import Self
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to a filesystem and a path within it."""
    return fs.FileSystem.from_uri(folder)


class GzipMemberWriter:
    """Writes a file of independently readable gzip members.

    Data goes to a temporary file that is renamed to its content digest once complete. A failed task
    therefore leaves no partial file under a final name, and one task attempt cannot corrupt a file
    published by another.
    """

    def __init__(self, folder: str):
        self._files, self._folder = resolve_filesystem(folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid4().hex}.draft"
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha1()
        self.size = 0

    def add(self, content: bytes) -> tuple[int, int]:
        """Append a member and return its offset and length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        """Close the file, rename it to its content digest, and return the final name."""
        self._stream.close()
        name = self._digest.hexdigest() + suffix
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


class GzipMemberReader:
    """Reads gzip members by byte range, caching the most recent file handle and member."""

    def __init__(self, folder: str):
        self._files, self._folder = resolve_filesystem(folder)
        self._place: tuple[str, int, int] | None = None
        self._stream: pa.NativeFile | None = None
        self._content = b""

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._stream is not None:
            self._stream.close()

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Return the decompressed content of one member."""
        if not self._place or name != self._place[0]:
            self.__exit__()
            self._stream = self._files.open_input_file(f"{self._folder}/{name}")
        if self._place != (name, offset, length):
            self._content = zlib.decompress(
                self._stream.read_at(length, offset), _GZIP_WBITS
            )
            self._place = (name, offset, length)
        return self._content
