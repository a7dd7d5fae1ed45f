"""Group Parquet files by schema, since Spark infers a whole directory's schema from a single file."""

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fraudloom.filesystem import escape_glob

_FILES_PER_TASK = 200
_PARALLEL_SCHEMA_JOBS = 16


def group_files_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group files that share a schema and can be read together. Footers are read on the executors.

    On file systems that PyArrow cannot access, this falls back to one small Spark job per footer.
    """
    if len(paths) < 2:
        return [list(paths)]

    def read_footer_schema(path: str) -> str | None:
        try:
            file_system, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
            schema = pq.read_metadata(fs_path, filesystem=file_system).schema
        except (OSError, pa.ArrowException):
            return None
        return repr(
            [
                (column.path, column.physical_type, str(column.logical_type))
                for column in schema
            ]
        )

    def read_footer_schemas(batch: pa.Array) -> pa.Array:
        return pa.array(map(read_footer_schema, batch.to_pylist()), pa.string())

    paths_df = spark.createDataFrame(pa.table({"path": paths})).repartition(
        len(paths) // _FILES_PER_TASK + 1
    )
    fingerprints = dict(
        paths_df.select(
            "path", F.md5(F.arrow_udf(read_footer_schemas, "string")("path"))
        ).collect()
    )
    fallback_paths = [
        path for path, fingerprint in fingerprints.items() if fingerprint is None
    ]
    with ThreadPoolExecutor(_PARALLEL_SCHEMA_JOBS) as pool:
        fingerprints.update(
            zip(
                fallback_paths,
                pool.map(
                    lambda path: spark.read.parquet(escape_glob(path)).schema.json(),
                    fallback_paths,
                ),
            )
        )
    groups = defaultdict(list)
    for path, fingerprint in sorted(fingerprints.items()):
        groups[fingerprint].append(path)
    return list(groups.values())
