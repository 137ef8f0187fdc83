"""Small file-system operations on the driver: listing, moving and removing the
staging files a job wrote itself. Works on any URI ``pyarrow.fs`` understands (local
paths, ``file:``, ``hdfs://``, ``s3://``; ``s3a://`` is read as ``s3://``)."""

from __future__ import annotations

import pyarrow.fs as pafs


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return pafs.FileSystem.from_uri(uri)


def list_files(uri: str, recursive: bool = False) -> list[pafs.FileInfo]:
    fs, path = filesystem(uri)
    return [i for i in fs.get_file_info(pafs.FileSelector(path, recursive=recursive))
            if i.type == pafs.FileType.File]


def list_dirs(uri: str) -> list[pafs.FileInfo]:
    fs, path = filesystem(uri)
    return [i for i in fs.get_file_info(pafs.FileSelector(path))
            if i.type == pafs.FileType.Directory]


def exists(uri: str) -> bool:
    fs, path = filesystem(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def is_dir(uri: str) -> bool:
    fs, path = filesystem(uri)
    return fs.get_file_info(path).type == pafs.FileType.Directory


def make_dirs(uri: str) -> None:
    fs, path = filesystem(uri)
    fs.create_dir(path, recursive=True)


def move_file(src_uri: str, dst_uri: str) -> None:
    """Move one file, replacing ``dst_uri`` if it exists (a copy and delete on object
    stores)."""
    fs, src = filesystem(src_uri)
    _, dst = filesystem(dst_uri)
    fs.move(src, dst)


def remove_own_dir(uri: str) -> None:
    """Remove a staging folder this job created in the same run."""
    fs, path = filesystem(uri)
    if fs.get_file_info(path).type == pafs.FileType.Directory:
        fs.delete_dir(path)


def remove_own_files(uri: str, mark: str) -> None:
    """Remove the files of a folder whose names start with ``mark``, which only this run gives, and the folder if
    that leaves it empty."""
    fs, path = filesystem(uri)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return
    for info in fs.get_file_info(pafs.FileSelector(path)):
        if info.type == pafs.FileType.File and info.base_name.lstrip(".").startswith(mark):
            fs.delete_file(info.path)
    if not fs.get_file_info(pafs.FileSelector(path)):
        fs.delete_dir(path)


def drop_key_names(uri: str) -> None:
    """Rename the ``key=value`` folders that a partitioned write left under ``uri`` to ``value``.
    Files move one by one, as object stores have no folders to rename."""
    fs, root = filesystem(uri)
    for info in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
        folders = info.path[len(root):].strip("/").split("/")[:-1]
        if info.type != pafs.FileType.File or not any("=" in f for f in folders):
            continue
        target = "/".join([root.rstrip("/"), *(f.split("=", 1)[-1] for f in folders)])
        fs.create_dir(target, recursive=True)
        fs.move(info.path, f"{target}/{info.base_name}")
    for info in fs.get_file_info(pafs.FileSelector(root)):
        if info.type == pafs.FileType.Directory and "=" in info.base_name:
            fs.delete_dir(info.path)


def data_files(uri: str) -> list[str]:
    """Data files Spark wrote into a folder: no markers, checksums or hidden files."""
    return sorted(i.path for i in list_files(uri)
                  if not i.base_name.startswith(("_", ".")))


def write_empty(uri: str) -> None:
    """Create an empty file (a delivery with no rows)."""
    fs, path = filesystem(uri)
    with fs.open_output_stream(path, compression=None):
        pass
