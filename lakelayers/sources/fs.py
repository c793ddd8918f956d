"""Small file-system helpers over the session's Hadoop FileSystem.

Everything here goes through the Hadoop ``FileSystem`` that Spark itself
uses, so the same code works for local folders, HDFS and S3-compatible
stores (``s3a://``) without a second client library. Only metadata calls and
first-line reads happen on the driver; row data is always read by Spark.
"""

from __future__ import annotations

import dataclasses
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Reads of file headers run this many requests at a time; object stores
# answer many small reads in parallel far faster than one after another.
HEADER_READ_THREADS = 32

# Longest first line read as a header; a file without a line break in its
# first MiB is not a CSV export.
MAX_HEADER_BYTES = 1 << 20


@dataclasses.dataclass(frozen=True)
class FileEntry:
    """One file found in a folder listing."""

    location: str  # fully qualified location, as a path string (not encoded)
    name: str  # base name, decoded (a space stays a space)
    encoded_name: str  # base name as Spark's ``_metadata.file_name`` shows it
    size: int  # bytes
    modified_ms: int  # modification time, epoch milliseconds


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, location: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(location)


def filesystem(spark: SparkSession, location: str):
    """The Hadoop FileSystem that serves ``location``."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, location).getFileSystem(conf)


def glob_literal(location: str) -> str:
    """``location`` with glob characters escaped, for readers that expand globs.

    Spark's file sources treat every path as a pattern; a file named
    ``exports[1].csv`` must be passed as ``exports\\[1\\].csv`` to be read.
    """
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", location)


def qualify(spark: SparkSession, location: str) -> str:
    """``location`` as a fully qualified URI string (scheme and authority)."""
    fs = filesystem(spark, location)
    return fs.makeQualified(_path(spark, location)).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    return bool(filesystem(spark, location).exists(_path(spark, location)))


def qualified_location(spark: SparkSession, location: str) -> str:
    """``location`` fully qualified, as a plain (not encoded) path string."""
    fs = filesystem(spark, location)
    return fs.makeQualified(_path(spark, location)).toString()


def _entry(status) -> FileEntry:
    p = status.getPath()
    raw = p.toUri().getRawPath()
    return FileEntry(
        location=p.toString(),
        name=p.getName(),
        encoded_name=raw.rsplit("/", 1)[-1],
        size=int(status.getLen()),
        modified_ms=int(status.getModificationTime()),
    )


def list_files(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Plain files directly inside ``folder`` (not recursive), sorted by name."""
    fs = filesystem(spark, folder)
    path = _path(spark, folder)
    if not fs.exists(path):
        raise FileNotFoundError(f"folder not found: {folder}")
    out = [_entry(s) for s in fs.listStatus(path) if s.isFile()]
    out.sort(key=lambda e: e.name)
    return out


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``; none if it is missing."""
    if not exists(spark, folder):
        return []
    return sorted(s.getPath().getName() for s in filesystem(spark, folder).listStatus(_path(spark, folder)) if s.isDirectory())


def file_entry(spark: SparkSession, location: str) -> FileEntry:
    """The listing entry of one file; FileNotFoundError when it is missing."""
    fs = filesystem(spark, location)
    path = _path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(f"file not found: {location}")
    status = fs.getFileStatus(path)
    if not status.isFile():
        raise FileNotFoundError(f"not a file: {location}")
    return _entry(status)


def relative_name(spark: SparkSession, entry: FileEntry, root: str | None) -> str:
    """The file's path below ``root`` with ``/`` separators, or its base name."""
    if root is None:
        return entry.name
    prefix = qualified_location(spark, root).rstrip("/") + "/"
    if entry.location.startswith(prefix):
        return entry.location[len(prefix):]
    return entry.name


def _read_first_line(spark: SparkSession, location: str) -> str | None:
    """Line 1 of a file without its line break, or None for an empty file.

    Only the bytes up to the first ``\\n`` are fetched; a ``\\r`` just before
    it belongs to the line break, not to the text. A file whose name says that
    it is compressed, such as ``a.csv.gz``, is unpacked, as Spark does too.
    """
    jvm = _jvm(spark)
    fs = filesystem(spark, location)
    path = _path(spark, location)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(path)
    stream = fs.open(path)
    try:
        if codec is not None and fs.getFileStatus(path).getLen():
            stream = codec.createInputStream(stream)
        reader = jvm.org.apache.hadoop.util.LineReader(stream, bytearray(b"\n"))
        line = jvm.org.apache.hadoop.io.Text()
        consumed = reader.readLine(line, MAX_HEADER_BYTES, MAX_HEADER_BYTES + 1)
        if consumed == 0:
            return None
        if consumed > MAX_HEADER_BYTES:
            raise ValueError(f"no line break in the first {MAX_HEADER_BYTES} bytes of {location}")
        text = line.toString()
    finally:
        stream.close()
    # A byte-order mark at the start of a file is no text; Spark's reader drops it too.
    return text.removeprefix("\ufeff").removesuffix("\r")


def read_first_lines(spark: SparkSession, locations: list[str]) -> list[str | None]:
    """First line of each file, fetched concurrently (one small read per file).

    ``locations`` are plain path strings such as :attr:`FileEntry.location`.
    """
    if not locations:
        return []
    with ThreadPoolExecutor(max_workers=min(HEADER_READ_THREADS, len(locations))) as pool:
        return list(pool.map(lambda u: _read_first_line(spark, u), locations))


def one_slash(location: str) -> str:
    """A local location with one slash after its scheme, as ``file:/a`` and ``file:///a`` are the same."""
    return re.sub(r"^file:/+", "file:/", location)


def plain_location(uri: str) -> str:
    """An encoded URI, as Spark gives for input files, as a plain location."""
    return one_slash(unquote(uri))


def first_inside(spark: SparkSession, uris: list[str], folder: str) -> str | None:
    """The first of the input files ``uris`` that is ``folder`` or lies below it.

    Only the folder is looked up; the files are compared as text.
    """
    own = one_slash(qualified_location(spark, folder)).rstrip("/")
    return next((f for f in map(plain_location, uris) if f == own or f.startswith(own + "/")), None)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs = filesystem(spark, src)
    dst_path = _path(spark, dst)
    parent = dst_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(_path(spark, src), dst_path):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, location: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    fs = filesystem(spark, location)
    fs.delete(_path(spark, location), True)


def write_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file, such as a completion marker."""
    out = filesystem(spark, location).create(_path(spark, location), True)
    out.close()


def set_modification_time(spark: SparkSession, location: str, epoch_ms: int) -> None:
    filesystem(spark, location).setTimes(_path(spark, location), int(epoch_ms), -1)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach.
    When it is unset (a local session, as in tests) a fresh local folder is
    made and recorded as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        import tempfile

        root = tempfile.mkdtemp(prefix="lakelayers-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below :func:`scratch_root` (not yet created)."""
    import uuid

    safe = "".join(ch if ch.isalnum() or ch in "-_" else "-" for ch in label)
    return f"{scratch_root(spark)}/{safe}-{uuid.uuid4().hex[:12]}"

