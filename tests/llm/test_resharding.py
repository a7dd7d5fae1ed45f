import itertools
import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fraudloom.llm import queries
from fraudloom.llm.resharding import ShardedTable
from fraudloom.llm.transfers import plan_transfers
from tests.compare import collect_by_key, records
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    document_table,
    prose,
    store,
)


def test_moves_only_data_exceeding_shard_capacity():
    rng = Random(0)
    for _ in range(50):
        sizes = {shard: rng.randint(0, 100) for shard in rng.sample(range(12), 6)}
        capacities = [rng.randint(0, 150) for _ in range(7)]
        capacities.append(max(sum(sizes.values()) - sum(capacities), 0))
        sent, received, moved = Counter(), Counter(), 0
        for src, dst, size in plan_transfers(sizes, capacities):
            sent[src] += size
            received[dst] += size
            moved += size * (src != dst)
        assert sent == Counter(sizes) and received <= Counter(
            dict(enumerate(capacities))
        )
        assert moved == (Counter(sizes) - Counter(dict(enumerate(capacities)))).total()


def test_transfer_plan_minimises_total_cost():
    rng = Random(1)
    for _ in range(30):
        costs = {
            pair: rng.randint(1, 9) * (pair[0] != pair[1])
            for pair in itertools.product(range(5), repeat=2)
        }
        src_shards, dst_shards = rng.choices(range(5), k=5), rng.choices(range(4), k=6)
        capacities = [dst_shards.count(shard) for shard in range(4)]
        plan = plan_transfers(
            Counter(src_shards),
            capacities,
            zone_of=int,
            price=lambda *pair: costs[pair] or 1,
        )
        min_cost = min(
            sum(map(costs.get, zip(src_shards, order)))
            for order in itertools.permutations(dst_shards, 5)
        )
        assert sum(size * costs[src, dst] for src, dst, size in plan) == min_cost


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers({0: 10}, [4, 5])


@pytest.mark.parametrize(("session", "files"), [("spark", 13), ("skewed_spark", 1)])
def test_each_document_gets_one_slot_and_shards_are_balanced_by_bytes(
    request, tmp_path, session, files
):
    texts = [*EDGE_CASE_TEXTS, *(prose(n % 400, 2) for n in range(600))]
    rows = [(n, text, None) for n, text in enumerate(texts)] + [
        (None, "no id", None),
        (3, "x", None),
    ]
    data_dir = store(
        tmp_path,
        "documents",
        *(document_table(rows[part::files]) for part in range(files)),
    )
    assignments = queries.document_shards(
        request.getfixturevalue(session), data_dir
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (n, len(data) + 1, zlib.crc32(data)) for n, data in encoded
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
    for shard in range(8):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(
                sum(row.size for row in shard_rows)
                - sum(row.size for row in assignments) / 8
            )
            <= 3001
        )


def test_only_files_that_lose_rows_are_rewritten(spark, tmp_path):
    id_ranges = [range(0, 100), range(100, 130), range(130, 150)]
    extra_cols = [*CONFLICTING_COLUMN_NAMES, "_metadata", "destination"]
    parts = [
        pa.table({"id": ids, **{name: ["mine"] * len(ids) for name in extra_cols}})
        for ids in id_ranges
    ]
    original = ShardedTable.of_files(
        spark, store(tmp_path / "a b%20c", "table", *parts) + "/table.parquet"
    )
    output_dir = str(tmp_path / "sharded")
    balanced = original.reshard(3, F.lit(1), output_dir)
    before, after = (
        collect_by_key(table.read(), "shard", "row.id")
        for table in (original, balanced)
    )
    assert Counter(after.values()) == {0: 50, 1: 50, 2: 50}
    assert sum(before[key] != after[key] for key in before) == 50
    assert set(balanced.files) & set(original.files) == set(original.files[1:])
    assert balanced.reshard(3, F.lit(1), output_dir).files == balanced.files

    expanded = ShardedTable.open(spark, output_dir).reshard(
        [50, 30, 20, 500], F.lit(1), output_dir
    )
    assert len(set(expanded.files) & set(balanced.files)) == 3
    assert sorted(records(expanded.read().select("row.*"))) == sorted(
        records(original.read().select("row.*"))
    )
    assert ShardedTable.open(spark, output_dir).files == expanded.files


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_documents_than_shards(spark, tmp_path, count):
    data_dir = store(
        tmp_path, "documents", document_table([(7, "long " * 200_000, None)] * count)
    )
    assert (
        records(queries.document_shards(spark, data_dir), "doc_id", "slot")
        == [(7, 0)] * count
    )


def test_partition_columns_are_preserved_in_rewritten_and_unchanged_files(
    spark, tmp_path
):
    rows = [
        (n, f"text {n}", ["web", "web", "web", "a b/c", None][n % 5]) for n in range(50)
    ]
    input_dir = str(tmp_path / "by source")
    output_dir = str(tmp_path / "sharded")
    spark.createDataFrame(document_table(rows)).coalesce(1).write.parquet(
        input_dir, partitionBy="source"
    )
    original = ShardedTable.of_files(spark, input_dir)
    original.reshard(3, F.lit(1), output_dir)
    resharded = ShardedTable.open(spark, output_dir)
    assert (
        0
        < len(
            {file.uri for file in original.files}
            & {file.uri for file in resharded.files}
        )
        < 3
    )
    assert (
        sorted(records(resharded.read(), "row.doc_id", "row.text", "row.source"))
        == rows
    )
