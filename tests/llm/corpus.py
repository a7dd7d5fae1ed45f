"""Builders for small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.llm.starters.prose import generate_sentences

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "  two  words ",
    "\x00",
    "😀 É ß İ ▁ 漢字 a b",
    "a" * 3000,
    "\\ \"'%",
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "spans size key row count fingerprint component_id identity document slot shard first a.b".split()


def prose(seed: int, lines: int = 6) -> str:
    rng = Random(seed)
    return "\n".join(generate_sentences(rng, 1, 4) for _ in range(lines))


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]
    return pa.Table.from_struct_array(pa.array(records, pa.struct(DOCUMENT_SCHEMA)))


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(
        document_table((doc_id, text, "web") for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def store(data_dir: Path, table_name: str, *parts: pa.Table) -> str:
    """Write a table as one Parquet file per part and return the path of ``data_dir``."""
    (data_dir / f"{table_name}.parquet").mkdir(parents=True)
    for index, part in enumerate(parts):
        pq.write_table(
            part, data_dir / f"{table_name}.parquet" / f"part-{index}.parquet"
        )
    return str(data_dir)


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]
