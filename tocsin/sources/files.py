"""Path utilities for any file system supported by Spark."""

import hashlib
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

_HEAD_BYTES = 16 << 10


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under ``folder`` recursively, returning 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getFileCount()
        if fs.exists(hadoop_path)
        else 0
    )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size of ``folder`` in bytes, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return a Parquet file's row group count, which limits its scan parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents unless they exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def publish_text(spark: SparkSession, path: str, text: str, draft_dir: str) -> None:
    """Write a small file atomically by staging it in ``draft_dir`` and renaming it to ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = join(draft_dir, f"_draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_head(spark: SparkSession, path: str) -> bytes:
    """Read a file's first few kilobytes, decompressing if its extension matches a codec."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return stream.readNBytes(_HEAD_BYTES)


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that Spark reads for a file, directory or glob pattern."""
    df = spark.read.option("recursiveFileLookup", True).text(str(path))
    return sorted(map(unquote, df.inputFiles()))


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def fingerprint_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each data file to a digest of its size, head and tail, ignoring file timestamps."""

    def fingerprint_file(file_path: str) -> str:
        fs, hadoop_path = resolve_hadoop_path(spark, file_path)
        length = fs.getFileStatus(hadoop_path).getLen()
        with closing(fs.open(hadoop_path)) as stream:
            head = stream.readNBytes(_HEAD_BYTES)
            stream.seek(max(length - _HEAD_BYTES, 0))
            return short_digest(length, head, stream.readNBytes(_HEAD_BYTES))

    file_paths = list_data_files(spark, path)
    with ThreadPoolExecutor() as pool:
        return dict(zip(file_paths, pool.map(fingerprint_file, file_paths)))


def short_digest(*values: object) -> str:
    """Return a 16-character hex digest of plain Python values, based on their ``repr``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = (resolve_hadoop_path(spark, first), resolve_hadoop_path(spark, second))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )
