"""File access by exact name, from any process and on any file system that Arrow supports.

Spark's writers generate their own file names, and its readers skip names that start with an
underscore or a dot. Neither suits bundles or spool files, so tasks use this module instead.
"""

import os
import re
import uuid
from functools import cached_property

from pyarrow import NativeFile, fs

_LOCAL_SCHEME = re.compile(r"^file:(//(?=/))?")
_HADOOP_S3_SCHEME = re.compile(r"^s3[an]:")

# Segments that are valid in an object name but would cause path traversal or alias a directory.
_UNSAFE_SEGMENTS = {"": "%", ".": "%2E", "..": "%2E%2E"}


def escape_path(name: str) -> str:
    """Escape unsafe segments in a name taken from input data to prevent path traversal."""
    delimited = f"/{name}/"
    if "/." not in delimited and "//" not in delimited and "\0" not in name:
        return name
    segments = name.replace("\0", "%00").split("/")
    return "/".join(_UNSAFE_SEGMENTS.get(segment, segment) for segment in segments)


class Folder:
    """A directory identified by a URI. Instances are picklable and can be sent to executors."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_connection"
        }

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith(("file:", "/")):
            return fs.LocalFileSystem(), _LOCAL_SCHEME.sub("", self.uri)
        return fs.FileSystem.from_uri(_HADOOP_S3_SCHEME.sub("s3:", self.uri))

    @property
    def filesystem(self) -> fs.FileSystem:
        return self._connection[0]

    @property
    def is_local(self) -> bool:
        return isinstance(self.filesystem, fs.LocalFileSystem)

    def is_linked(self, name: str) -> bool:
        """Return whether the path from this directory to ``name`` contains a symbolic link."""
        return (
            self.is_local
            and os.path.realpath(self.path(name))
            != f"{os.path.realpath(self.path())}/{name}"
        )

    def path(self, name: str = "") -> str:
        """Return the file system path of ``name``, or of this directory if omitted."""
        root = self._connection[1]
        return f"{root}/{escape_path(name)}" if name else root

    def info(self, name: str) -> fs.FileInfo:
        return self.filesystem.get_file_info(self.path(name))

    def exists(self, name: str) -> bool:
        return self.info(name).type != fs.FileType.NotFound

    def entries(self, name: str = "") -> list[fs.FileInfo]:
        """List a subdirectory non-recursively. Return an empty list if it doesn't exist."""
        return self.filesystem.get_file_info(
            fs.FileSelector(self.path(name), allow_not_found=True)
        )

    def read(self, name: str) -> bytes:
        with self.filesystem.open_input_file(self.path(name)) as stream:
            return stream.read()

    def open_draft(self, name: str) -> tuple[str, NativeFile]:
        """Open a hidden temporary file next to ``name``. Each task attempt gets a unique file."""
        parent, separator, _ = name.rpartition("/")
        self.filesystem.create_dir(self.path(parent))
        temp_name = f"{parent}{separator}.{uuid.uuid4().hex}.draft"
        return temp_name, self.filesystem.open_output_stream(
            self.path(temp_name), compression=None
        )

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed temporary file or directory so that readers never see a partial write."""
        self.filesystem.move(self.path(temp_name), self.path(name))

    def write(self, name: str, content: bytes) -> None:
        temp_name, stream = self.open_draft(name)
        with stream:
            stream.write(content)
        self.publish(temp_name, name)
