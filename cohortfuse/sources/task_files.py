"""Direct file I/O from executor tasks, for formats that Spark does not support."""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

_MAX_STEM_LENGTH = 150


def file_stem(subject: str) -> str:
    """Encode a subject id as a unique, length-limited file stem that is safe from path traversal."""
    stem = quote(subject, safe="")
    if len(stem) > _MAX_STEM_LENGTH:
        return (
            f"{stem[:_MAX_STEM_LENGTH]}-{hashlib.sha256(subject.encode()).hexdigest()}"
        )
    return stem


@contextmanager
def replacing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and move it into place, so a failed task never exposes a partial file."""
    fs, folder = _locate(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def open_input_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, folder = _locate(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")


def make_content_reader(folder_uri: str) -> Callable[[str], bytes]:
    """Return a function that reads whole files by path relative to a folder, reusing one connection."""
    fs, folder = _locate(folder_uri)

    def read_bytes(relative_path: str) -> bytes:
        with fs.open_input_file(f"{folder}/{relative_path}") as stream:
            return stream.read()

    return read_bytes


def list_directory(folder_uri: str) -> Iterator[str]:
    """List the names of a folder's files and subfolders, non-recursively."""
    fs, folder = _locate(folder_uri)
    return (entry.base_name for entry in fs.get_file_info(FileSelector(folder)))


def walk(folder_uri: str, name: str) -> Iterator[tuple[str, FileInfo]]:
    """Yield each file at or under ``name`` with its path relative to ``folder_uri``, listing one folder at a time."""
    fs, folder = _locate(folder_uri)
    pending = [fs.get_file_info(f"{folder}/{name}")]
    while pending:
        entry = pending.pop()
        if entry.is_file:
            yield entry.path.removeprefix(f"{folder}/"), entry
        elif entry.type == FileType.Directory:
            pending += fs.get_file_info(FileSelector(entry.path, allow_not_found=True))


def _locate(folder_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
