"""File operations missing from the PySpark API, for any Hadoop file system available to the session."""

import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a path or a URI."""
    return "/".join((str(folder).rstrip("/"), *names))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_input_files(rows: DataFrame) -> list[str]:
    """Return the decoded URIs of a DataFrame's input files."""
    return [unquote(uri) for uri in rows.inputFiles()]


def with_zstd_compression(writer: DataFrameWriter) -> DataFrameWriter:
    """Set the Parquet codec to Zstandard. Snappy, the default, does not compress random ids."""
    return writer.option("parquet.compression", "zstd")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_subdirectories(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_data_files(spark: SparkSession, path: str) -> int:
    """Count the ``part-*`` files directly under ``path``."""
    fs, pattern = resolve(spark, join(escape_glob(path), "part-*"))
    return len(fs.globStatus(pattern))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(path, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, path: str) -> None:
    write_text(spark, join(path, SUCCESS_MARKER), "")


def contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is missing or contains only data files, partition directories and Spark markers."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return True
    _, spark_output_glob = resolve(
        spark, join(path, "{part-*,*=*,_*,.spark-staging-*}")
    )
    return len(fs.listStatus(hadoop_path)) == len(fs.globStatus(spark_output_glob))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any session."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, path) == qualify_path(spark, other_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def resolve(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
