"""File-system access shared by the driver and the Python workers.

Paths held in data are *logical*: a URI such as ``hdfs://nn:8020/dir/f``, a bare
absolute path ``/dir/f`` or a relative path ``dir/f``.  A :class:`MountTable`
qualifies them (bare absolute paths live on the default file system, relative
ones under a working directory) and maps logical prefixes to the physical
location that workers open through ``pyarrow.fs`` -- the same idea as a Hadoop
``viewfs`` mount table.  With no mounts, a logical path is its own physical
location, so the same code runs against a real HDFS or object store.

Everything here is plain Python so that a pickled ``MountTable`` can travel to
executors inside ``mapInArrow`` closures.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from dataclasses import dataclass, field

import pyarrow.fs as pafs

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


def has_scheme(path: str) -> bool:
    return bool(_SCHEME.match(path))


def strip_one_slash(path: str) -> str:
    """Drop one trailing slash, keeping a root such as ``/`` or ``hdfs://h/``."""
    if path.endswith("/") and not path.endswith("//") and len(path) > 1:
        return path[:-1]
    return path


def base_name(path: str) -> str:
    """Text after the last ``/``; the whole path if it has none."""
    return path.rsplit("/", 1)[-1]


@dataclass(frozen=True)
class MountTable:
    """Qualifies logical paths and maps them to physical URIs.

    ``default_fs``  file system of bare absolute paths, e.g. ``hdfs://nn:8020``.
    ``working_dir`` qualified directory that relative paths resolve under.
    ``mounts``      pairs (logical prefix, physical URI prefix); the longest
                    matching prefix wins.
    """

    default_fs: str | None = None
    working_dir: str | None = None
    mounts: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    # -- logical paths -------------------------------------------------
    def qualify(self, path: str) -> str:
        if has_scheme(path):
            return path
        if path.startswith("/"):
            return (self.default_fs or "file://") + path
        base = self.working_dir
        if base is None:
            return path
        return base.rstrip("/") + "/" + path

    def display_dir(self, path: str) -> str:
        """A configured directory as files under it are reported: one trailing
        slash dropped and a bare absolute path put on the default file system;
        relative paths stay relative."""
        p = strip_one_slash(path)
        if p.startswith("/") and self.default_fs:
            return self.default_fs + p
        return p

    # -- physical paths ------------------------------------------------
    def physical(self, path: str) -> str:
        q = self.qualify(path)
        best = None
        for logical, phys in self.mounts:
            lp = logical.rstrip("/")
            if q == lp or q.startswith(lp + "/"):
                if best is None or len(lp) > len(best[0]):
                    best = (lp, phys.rstrip("/"))
        if best is None:
            return q
        return best[1] + q[len(best[0]):]

    def resolve(self, path: str) -> tuple[pafs.FileSystem, str]:
        uri = self.physical(path)
        return _filesystem_for(uri)


_FS_CACHE: dict[str, pafs.FileSystem] = {}


def _filesystem_for(uri: str) -> tuple[pafs.FileSystem, str]:
    if not has_scheme(uri):
        uri = "file://" + posixpath.abspath(uri)
    scheme, rest = uri.split(":", 1)
    if scheme == "file":
        fs = _FS_CACHE.get("file")
        if fs is None:
            fs = _FS_CACHE["file"] = pafs.LocalFileSystem()
        path = rest[2:] if rest.startswith("//") else rest
        # file:///a -> /a ; file://host/a is not supported by the local FS
        if not path.startswith("/"):
            path = "/" + path.split("/", 1)[-1]
        return fs, path
    key = uri.split("/", 3)[:3]
    key_s = "/".join(key)
    fs = _FS_CACHE.get(key_s)
    if fs is None:
        fs, _ = pafs.FileSystem.from_uri(uri)
        _FS_CACHE[key_s] = fs
    _, path = pafs.FileSystem.from_uri(uri)
    return fs, path


# -- small helpers used by workers -------------------------------------

def file_info(mounts: MountTable, path: str) -> pafs.FileInfo:
    fs, p = mounts.resolve(path)
    return fs.get_file_info(p)


def kind(mounts: MountTable, path: str) -> str:
    """'file', 'dir' or 'missing'."""
    t = file_info(mounts, path).type
    if t == pafs.FileType.File:
        return "file"
    if t == pafs.FileType.Directory:
        return "dir"
    return "missing"


def open_input(mounts: MountTable, path: str, start: int = 0):
    """Read a file from byte ``start`` on; what lies before it is not read."""
    if start:
        f = open_file(mounts, path)
        f.seek(min(start, f.size()))
        return f
    fs, p = mounts.resolve(path)
    return fs.open_input_stream(p, compression=None)


def open_file(mounts: MountTable, path: str):
    """A file that can be read from any position."""
    fs, p = mounts.resolve(path)
    return fs.open_input_file(p)


def open_output(mounts: MountTable, path: str):
    fs, p = mounts.resolve(path)
    parent = posixpath.dirname(p)
    if parent:
        fs.create_dir(parent, recursive=True)
    return fs.open_output_stream(p, compression=None)


def move(mounts: MountTable, src: str, dst: str) -> None:
    """Rename ``src`` over ``dst``, creating ``dst``'s parents first.

    The rename itself replaces an older file, so readers always find one.  Only
    where the file system refuses that is the older file deleted first."""
    fs, s = mounts.resolve(src)
    fs2, d = mounts.resolve(dst)
    parent = posixpath.dirname(d)
    if parent:
        fs2.create_dir(parent, recursive=True)
    try:
        fs.move(s, d)
    except OSError:
        if {fs.get_file_info(s).type, fs2.get_file_info(d).type} != {pafs.FileType.File}:
            raise
        fs2.delete_file(d)
        fs.move(s, d)


def digest(mounts: MountTable, path: str) -> tuple[int, str]:
    """Size and md5 of a file's bytes."""
    h, n = hashlib.md5(), 0
    with open_input(mounts, path) as stream:
        while chunk := stream.read(8 << 20):
            h.update(chunk)
            n += len(chunk)
    return n, h.hexdigest()


def delete_file(mounts: MountTable, path: str) -> None:
    fs, p = mounts.resolve(path)
    if fs.get_file_info(p).type == pafs.FileType.File:
        fs.delete_file(p)


def delete_dir(mounts: MountTable, path: str) -> None:
    fs, p = mounts.resolve(path)
    if fs.get_file_info(p).type == pafs.FileType.Directory:
        fs.delete_dir(p)


def make_dirs(mounts: MountTable, path: str) -> None:
    fs, p = mounts.resolve(path)
    fs.create_dir(p, recursive=True)


def list_children(mounts: MountTable, path: str) -> list[pafs.FileInfo]:
    fs, p = mounts.resolve(path)
    return fs.get_file_info(pafs.FileSelector(p, recursive=False, allow_not_found=True))
