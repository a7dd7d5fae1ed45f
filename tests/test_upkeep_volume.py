"""Keyed table merges and compaction limit the shuffle by key to rows with duplicate keys."""

from fraudloom.scratch import Scratch
from fraudloom.sources.keyed import KeyedTable
from tests.compare import collect_by_key, records
from tests.shuffles import count_shuffled_rows


def test_rows_with_unique_keys_are_shuffled_only_to_compact_files(
    sifting_spark, tmp_path, writes
):
    def make_df(start: int, end: int, value_expr: str):
        return sifting_spark.range(start, end, numPartitions=2).selectExpr(
            "id AS key", f"{value_expr} AS value"
        )

    table = KeyedTable(sifting_spark, str(tmp_path), "key")
    with Scratch(sifting_spark) as scratch:
        table.merge(make_df(0, 200, "5"), ["value"], scratch)
        _, replaced_df = table.merge(
            make_df(198, 400, "IF(id = 198, 4, 6)"), ["value"], scratch
        )
        assert records(replaced_df, "key", "value") == [(198, 5)]
    table.upsert(make_df(0, 1, "1"), withdrawn=make_df(1, 2, "0"))
    table.rewrite()
    assert sum(count_shuffled_rows("key", write.shuffles) for write in writes) < 450
    expected = (
        {0: 1}
        | dict.fromkeys(range(2, 200), 5)
        | {198: 4}
        | dict.fromkeys(range(200, 400), 6)
    )
    with Scratch(sifting_spark) as scratch:
        assert (
            collect_by_key(table.read_whole(scratch), "value", "key")
            == collect_by_key(table.read(), "value", "key")
            == expected
        )
