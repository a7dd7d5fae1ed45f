import numpy as np
import pytest

from fraudloom.llm import tree_sums


@pytest.mark.parametrize(("rows", "partitions"), [(0, 1), (5, 1), (1000, 11)])
def test_tree_sum_adds_each_row_once_across_levels_and_blocks(
    spark, monkeypatch, rows, partitions
):
    monkeypatch.setattr(tree_sums, "FAN_IN", 3)
    monkeypatch.setattr(tree_sums, "BLOCK_CELLS", 4)

    def add_batch(totals, batch):
        ids = batch["id"].to_numpy()
        np.add.at(totals, (ids % 2, ids % 7), ids)

    expected = [
        [sum(n for n in range(rows) if (n % 2, n % 7) == (a, b)) for b in range(7)]
        for a in range(2)
    ]
    assert (
        tree_sums.tree_sum(
            spark.range(0, rows, 1, partitions), add_batch, (2, 7), np.int64
        ).tolist()
        == expected
    )
