"""Read and write individual files.

A location is a plain path or a ``scheme://authority/path`` URI for any file system supported by
``pyarrow.fs``. As in Hadoop, the path component is literal and is not percent-decoded.
"""

import contextlib
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs

CHUNK_BYTES = 8 * 1024 * 1024

# File suffixes that Spark decompresses on read, and codecs for those that can be streamed.
COMPRESSED_SUFFIXES = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")
CODECS = {
    "bz2": "bz2",
    "deflate": "gzip",
    "gz": "gzip",
    "gzip": "gzip",
    "zst": "zstd",
    "zstd": "zstd",
}

_LOCATION_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORE_TYPES = ("s3", "gcs")
_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and the path within it."""
    match = _LOCATION_PATTERN.fullmatch(location)
    scheme, authority, path = match.groups("") if match else ("file", "", location)
    root = f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
    if root not in _file_systems:
        _file_systems[root] = fs.FileSystem.from_uri(root)
    file_system, base_path = _file_systems[root]
    return file_system, base_path.rstrip("/") + path


def is_supported(location: str) -> bool:
    """Return whether the location is on a supported file system."""
    try:
        resolve(location)
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def exists(location: str) -> bool:
    """Return whether a file exists at the location."""
    file_system, path = resolve(location)
    return file_system.get_file_info(path).is_file


def read_chunks(location: str) -> Iterator[bytes]:
    """Yield a file's raw bytes in chunks, without decompressing, regardless of its suffix."""
    file_system, path = resolve(location)
    with file_system.open_input_file(path) as stream:
        size = stream.size()
        for offset in range(0, size, CHUNK_BYTES):
            yield stream.read(min(CHUNK_BYTES, size - offset))


def read_decompressed(location: str, chunk_bytes: int) -> Iterator[bytes]:
    """Yield a file's content in chunks, decompressing it if its suffix is in ``CODECS``."""
    file_system, path = resolve(location)
    with file_system.open_input_stream(
        path, CODECS.get(path.rpartition(".")[2])
    ) as stream:
        while chunk := stream.read(chunk_bytes):
            yield chunk


def write(location: str, chunks: Iterable[bytes]) -> None:
    """Create or overwrite a file via a hidden staging file, so readers never see a partial write."""
    with _staged_write(location) as (file_system, staging_path):
        with file_system.open_output_stream(staging_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)


def copy(source: str, destination: str) -> None:
    """Copy a file, staged as in :func:`write`. Use a native copy within the same file system."""
    source_file_system, source_path = resolve(source)
    if not source_file_system.equals(resolve(destination)[0]):
        write(destination, read_chunks(source))
        return
    with _staged_write(destination) as (file_system, staging_path):
        file_system.copy_file(source_path, staging_path)


def compute_fingerprint(location: str) -> tuple[int, str]:
    """Return the size and SHA-256 digest of a file's raw bytes."""
    n_bytes, digest = 0, hashlib.sha256()
    for chunk in read_chunks(location):
        n_bytes += len(chunk)
        digest.update(chunk)
    return n_bytes, digest.hexdigest()


def store(
    location: str, chunks: Iterable[bytes], overwrite: bool = True
) -> tuple[int, str]:
    """Write a file if it is missing or ``overwrite`` is set, then fingerprint the stored file."""
    if overwrite or not exists(location):
        write(location, chunks)
    return compute_fingerprint(location)


def copy_file(source: str, destination: str) -> tuple[int, str]:
    """Copy a file and return the fingerprint of the destination."""
    copy(source, destination)
    return compute_fingerprint(destination)


def is_visible_and_uncompressed(location: str) -> bool:
    """Return whether Spark's file sources would discover the file and read it without a codec."""
    path = resolve(location)[1]
    name = path.rpartition("/")[2]
    is_hidden = name.startswith(("_", ".")) or name.endswith("._COPYING_")
    is_unsupported_path = not name or any(
        part in path for part in (":", "//", "/./", "/../")
    )
    return not (
        is_hidden
        or is_unsupported_path
        or name.rpartition(".")[2].lower() in COMPRESSED_SUFFIXES
    )


def entries(directory: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield each directory entry's relative path and info, skipping leftover staging files."""
    file_system, base_path = resolve(directory)
    selector = fs.FileSelector(base_path, allow_not_found=True, recursive=recursive)
    for info in file_system.get_file_info(selector):
        if not re.fullmatch(r"\.[0-9a-f]{32}\.draft", info.base_name):
            yield info.path.removeprefix(f"{base_path}/"), info


@contextlib.contextmanager
def _staged_write(location: str) -> Iterator[tuple[fs.FileSystem, str]]:
    """Yield the file system and a hidden staging path, which is moved to ``location`` on success."""
    file_system, path = resolve(location)
    parent_dir = path.rpartition("/")[0]
    staging_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    if file_system.type_name not in _OBJECT_STORE_TYPES:
        file_system.create_dir(parent_dir)
    try:
        yield file_system, staging_path
        file_system.move(staging_path, path)
    except OSError:
        with contextlib.suppress(OSError):
            file_system.delete_file(staging_path)
        raise
