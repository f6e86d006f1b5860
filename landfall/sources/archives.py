"""ZIP archives stored as binary rows: list their members or unpack them.

Input is a DataFrame with ``archive_name`` (string) and ``content`` (binary,
the whole archive), such as ``spark.read.format("binaryFile")`` gives after
renaming ``path``.  Each archive is opened inside an executor task; the driver
never sees the bytes.  ZIP decoding has no Spark built-in, so it runs in
``mapInPandas`` with the standard library's ``zipfile``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame

MEMBER_SCHEMA = "archive_name string, member string, is_dir boolean, size_bytes bigint"
OUTCOME_SCHEMA = "archive_name string, member string, size_bytes bigint, status string"

WRITTEN = "written"
UNSAFE_NAME = "unsafe_name"
DUPLICATE_NAME = "duplicate_name"
UNREADABLE = "unreadable"


def member_name(info) -> str:
    """The member name as stored, decoded as UTF-8 even without the UTF-8 flag."""
    if info.flag_bits & 0x800:
        return info.filename
    try:
        return info.filename.encode("cp437").decode("utf-8")
    except UnicodeError:
        return info.filename


def is_unsafe(name: str) -> bool:
    """Absolute names and names with a '..' component could escape the landing folder."""
    parts = name.replace("\\", "/").split("/")
    return name.startswith(("/", "\\")) or ".." in parts


def member_path(name: str) -> tuple[str, ...]:
    """The folders and file that a member name leads to: ``a//b`` and ``a/./b`` are ``a/b``."""
    return tuple(part for part in name.split("/") if part not in ("", "."))


def clashing_names(names: list[str]) -> set[str]:
    """Members that can't all be written: some share a path, or one is a file where another needs a folder."""
    at: dict[tuple[str, ...], list[str]] = {}
    for name in names:
        at.setdefault(member_path(name), []).append(name)
    clashing = {name for same in at.values() if len(same) > 1 for name in same}
    for path, own in at.items():
        for above in (path[:n] for n in range(1, len(path))):
            if above in at:
                clashing.update(own, at[above])
    return clashing


def _list_batches(batches):
    import io
    import zipfile

    import pandas as pd

    for pdf in batches:
        rows = []
        for archive, content in zip(pdf["archive_name"], pdf["content"]):
            try:
                infos = zipfile.ZipFile(io.BytesIO(content)).infolist()
            except (zipfile.BadZipFile, OSError, ValueError, EOFError):
                rows.append((archive, None, None, None))
                continue
            for info in infos:
                name = member_name(info)
                rows.append((archive, name, name.endswith("/"), int(info.file_size)))
        yield pd.DataFrame(rows, columns=["archive_name", "member", "is_dir", "size_bytes"])


def list_members(archives: DataFrame) -> DataFrame:
    """One row per central-directory entry; an unreadable archive gives one row
    with NULL member, is_dir and size_bytes."""
    return archives.select("archive_name", "content").mapInPandas(_list_batches, MEMBER_SCHEMA)


def local_path(path: str) -> str:
    """A filesystem path for Python code in tasks (``file:`` URIs are unwrapped)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"unpacking needs a folder mounted on every executor, not {path!r}")
    return path


def _extract_batches(landing: str):
    def run(batches):
        import io
        import os
        import uuid
        import zipfile
        import zlib

        import pandas as pd

        for pdf in batches:
            rows = []
            for archive, content in zip(pdf["archive_name"], pdf["content"]):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(content))
                    infos = zf.infolist()
                except (zipfile.BadZipFile, OSError, ValueError, EOFError):
                    rows.append((archive, None, None, UNREADABLE))
                    continue
                root = os.path.join(landing, archive[:-4] if archive.lower().endswith(".zip") else archive)
                groups: dict[str, list] = {}
                for info in infos:
                    name = member_name(info)
                    if not name.endswith("/"):
                        groups.setdefault(name, []).append(info)
                clashing = clashing_names([name for name in groups if not is_unsafe(name)])
                for name, group in groups.items():
                    if is_unsafe(name) or not member_path(name):
                        rows.append((archive, name, None, UNSAFE_NAME))
                        continue
                    if len(group) > 1 or name in clashing:
                        rows.append((archive, name, None, DUPLICATE_NAME))
                        continue
                    try:
                        data = zf.read(group[0])
                    except (zipfile.BadZipFile, OSError, ValueError, EOFError, RuntimeError, zlib.error):
                        rows.append((archive, name, None, UNREADABLE))
                        continue
                    target = os.path.join(root, *member_path(name))
                    os.makedirs(os.path.dirname(target), exist_ok=True)
                    # Write aside, then rename: a retried task or a new delivery
                    # replaces the member whole and never leaves a partial file.
                    part = f"{target}.part-{uuid.uuid4().hex}"
                    with open(part, "wb") as fh:
                        fh.write(data)
                    os.replace(part, target)
                    rows.append((archive, name, len(data), WRITTEN))
            yield pd.DataFrame(rows, columns=["archive_name", "member", "size_bytes", "status"])

    return run


def extract(archives: DataFrame, landing: str) -> DataFrame:
    """Unpack every member to ``<landing>/<archive without .zip>/<member>``.

    Members of one archive that clash, by the same path or by a file where another needs
    a folder, are refused as duplicates and none of them is written.

    Lazy: the files are written when the result is computed, so callers should
    materialise it once (for example by writing it as a table).
    """
    return archives.select("archive_name", "content").mapInPandas(
        _extract_batches(local_path(landing)), OUTCOME_SCHEMA)


# Tasks receive these functions by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
