"""Link all 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of -1 or more, so that the thresholds sum to
distance - m + 1. Two fingerprints within the distance then differ by at most the threshold in some partition (Qin et
al., "GPH: Similarity Search in Hamming Space", 2018). This holds for any such thresholds, so each fingerprint uses its
lowest-cost allocation, probes the buckets within those thresholds, and is verified against the resulting candidates.

Partitions, thresholds and slices affect only performance, never the resulting connected components.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.forests import UnionFind
from fraudloom.operators.joins import join_lookup
from fraudloom.scratch import Scratch

BITS = 64
MAX_SLICE_ROWS = 50_000

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 100
# Candidate counts are estimated from a histogram over at most this many bits of each partition.
_HISTOGRAM_BITS = 14
_FINGERPRINTS_PER_GROUP = 8192
_ROWS_PER_BATCH = 2**19


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Return fingerprint pairs that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` has a single column ``fingerprint`` of distinct values and is scanned several times. A bucket with
    more than ``max_slice_rows`` members or probes is split into slices that are verified in different tasks.
    """
    num_fingerprints, correlations = _bit_correlations(fingerprints)
    partitions = partition_bits(
        correlations, _choose_partition_count(num_fingerprints, max_distance)
    )
    histograms = _histograms(fingerprints, partitions)
    costs = [
        estimate_probe_costs(counts, len(bits), max_distance)
        for counts, bits in zip(histograms, partitions)
    ]
    entries = fingerprints.mapInArrow(
        partial(_entries, partitions, costs),
        "bucket long, fingerprint long, is_probe boolean",
    )
    num_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_key = F.pmod(
        "tile", F.lit(max(2 * num_tasks, num_fingerprints // _FINGERPRINTS_PER_GROUP))
    )

    def verify(tiles: pa.Table) -> pa.Table:
        return _verified_forest(tiles, max_distance)

    tiled_df = _assign_tiles(entries, max_slice_rows, scratch)
    return tiled_df.groupBy(group_key).applyInArrow(
        verify, "fingerprint long, other long"
    )


def partition_bits(correlations: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Split the bits into partitions of nearly equal width, greedily grouping the most correlated bits.

    This concentrates skew in a few partitions, which a fingerprint can skip by setting their threshold to -1.
    """
    affinity = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        width = len(unassigned) // remaining
        bits = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(affinity[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        partitions.append(bits)
    return partitions


def estimate_probe_costs(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Estimate the cost of probing and verifying candidates for each threshold from -1 and each histogram bin.

    Partition bits not covered by the histogram are assumed to be uniformly distributed.
    """
    histogram_bits = len(histogram).bit_length() - 1
    uniform_bits = width - histogram_bits
    counts_by_distance = np.zeros((max_distance + 1, len(histogram)))
    counts_by_distance[0] = histogram
    for bit in range(histogram_bits):
        counts_by_distance[1:] += counts_by_distance[
            :-1, np.arange(len(histogram)) ^ (1 << bit)
        ]
    costs = np.zeros((max_distance + 2, len(histogram)), np.float32)
    for threshold in range(max_distance + 1):
        weighted_counts = sum(
            counts_by_distance[distance]
            * _hamming_ball_size(uniform_bits, threshold - distance)
            for distance in range(threshold + 1)
        )
        costs[threshold + 1] = (
            _PROBE_COST * _hamming_ball_size(width, threshold)
            + weighted_counts / 2**uniform_bits
        )
    return costs


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost valid thresholds by partition and fingerprint, and each fingerprint's total cost.

    The input is indexed as ``costs[partition][threshold + 1, fingerprint]``. Starting from -1, the thresholds must use
    a budget of distance + 1 increments. Dynamic programming finds the best allocation of each budget over each prefix
    of the partitions.
    """
    num_budgets, num_fingerprints = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_budgets)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    remaining = np.full(num_fingerprints, num_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1, min_costs[-1]


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the cheapest partition count. Fewer, wider partitions need more probes but keep buckets small at scale."""

    def estimate_cost(num_partitions: int) -> float:
        uniform_costs = estimate_probe_costs(
            np.array([num_fingerprints]), BITS // num_partitions, max_distance
        )
        return allocate_thresholds([uniform_costs] * num_partitions)[1].item()

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""

    def compute_gram_matrix(values: np.ndarray) -> np.ndarray:
        bits = np.column_stack([to_bit_matrix(values), np.ones(len(values))])
        return bits.T @ bits

    sums = _sum_batch_counts(fingerprints, compute_gram_matrix, (BITS + 1, BITS + 1))
    count = int(sums[-1, -1])
    joint_probs = sums[:BITS, :BITS] / max(count, 1)
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(covariances.diagonal().clip(1e-12))
    return count, covariances / np.outer(std_devs, std_devs)


def _histograms(
    fingerprints: DataFrame, partitions: list[list[int]]
) -> list[np.ndarray]:
    leading_bits = [bits[:_HISTOGRAM_BITS] for bits in partitions]

    def count_bins(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(bins, minlength=2**_HISTOGRAM_BITS)
                for bins in _projections(values, leading_bits)
            ]
        )

    sums = _sum_batch_counts(
        fingerprints, count_bins, (len(partitions), 2**_HISTOGRAM_BITS)
    )
    return [histogram[: 2 ** len(bits)] for histogram, bits in zip(sums, leading_bits)]


def _sum_batch_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting fixed-shape count arrays."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(shape),
        ).ravel()
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals[cells]})

    cell_totals = (
        fingerprints.mapInArrow(sum_batches, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    sums = np.zeros(shape)
    sums.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return sums


def _projections(values: np.ndarray, partitions: list[list[int]]) -> list[np.ndarray]:
    matrix = to_bit_matrix(values)
    return [matrix[:, bits] @ (1 << np.arange(len(bits))) for bits in partitions]


def _entries(
    partitions: list[list[int]],
    costs: list[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint as a member of one bucket per partition and a probe of all buckets within threshold."""

    def emit_entries(
        partition_index: int,
        keys: np.ndarray,
        values: np.ndarray,
        radius: int,
        is_probe: bool,
    ) -> Iterator:
        bit_masks = [1 << bit for bit in range(len(partitions[partition_index]))]
        flip_masks = np.array(
            [
                sum(bits)
                for distance in range(radius + 1)
                for bits in combinations(bit_masks, distance)
            ]
        )
        for chunk in np.array_split(
            np.arange(len(keys)), len(keys) * len(flip_masks) // _ROWS_PER_BATCH + 1
        ):
            buckets = (keys[chunk, None] ^ flip_masks).ravel() * len(
                partitions
            ) + partition_index
            columns = [
                buckets,
                values[chunk].repeat(len(flip_masks)),
                np.full(len(buckets), is_probe),
            ]
            yield pa.record_batch(columns, names=["bucket", "fingerprint", "is_probe"])

    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        projections = _projections(values, partitions)
        thresholds, _ = allocate_thresholds(
            [cost[:, keys % cost.shape[1]] for cost, keys in zip(costs, projections)]
        )
        for partition_index, (keys, radii) in enumerate(zip(projections, thresholds)):
            yield from emit_entries(partition_index, keys, values, 0, is_probe=False)
            for radius in np.unique(radii[radii >= 0]):
                yield from emit_entries(
                    partition_index,
                    keys[radii == radius],
                    values[radii == radius],
                    radius,
                    is_probe=True,
                )


def _assign_tiles(
    entries: DataFrame, max_slice_rows: int, scratch: Scratch
) -> DataFrame:
    """Key entries by ``tile``, salting skewed buckets. A tile pairs a bucket's probe slice with a member slice."""
    is_probe = F.col("is_probe")
    sides = {"member": ~is_probe, "probe": is_probe}
    slice_counts = entries.groupBy("bucket").agg(
        *(
            F.ceil(F.count_if(is_side) / max_slice_rows).alias(side)
            for side, is_side in sides.items()
        )
    )
    skewed_buckets = scratch.keep(slice_counts.filter(F.greatest(*sides) > 1))
    salted_df = join_lookup(entries, skewed_buckets, "bucket", ["fingerprint"], "left")

    def explode_salts(side: str) -> Column:
        num_slices = F.greatest(side, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), num_slices))
        return F.explode(
            F.when(sides[side], salt).otherwise(F.sequence(F.lit(0), num_slices - 1))
        )

    for side in sides:
        salted_df = salted_df.withColumn(side, explode_salts(side))
    return salted_df.select(
        F.xxhash64("bucket", *sides).alias("tile"), "fingerprint", "is_probe"
    )


def _verified_forest(entries: pa.Table, max_distance: int) -> pa.Table:
    """Verify each probe against its tile's smaller members, and link matches to their component's minimum."""
    forest = UnionFind(entries["fingerprint"].to_numpy())
    values, nodes = forest.labels, forest.nodes
    tile_offsets = np.unique(entries["tile"].to_numpy(), return_inverse=True)[1] * len(
        values
    )
    is_probe = entries["is_probe"].to_numpy()
    members, probes = (
        np.sort((tile_offsets + nodes)[mask]) for mask in (~is_probe, is_probe)
    )
    starts = np.searchsorted(members, probes - probes % len(values))
    counts = np.searchsorted(members, probes) - starts
    members = members % len(values)
    probes = probes % len(values)
    bits = values.view(np.uint64)
    split_points = np.searchsorted(
        counts.cumsum(), np.arange(_ROWS_PER_BATCH, counts.sum(), _ROWS_PER_BATCH)
    )
    for chunk in np.split(np.arange(len(probes)), split_points):
        sizes = counts[chunk]
        src = probes[chunk].repeat(sizes)
        dst = members[
            np.arange(len(src)) + (starts[chunk] - sizes.cumsum() + sizes).repeat(sizes)
        ]
        is_match = np.bitwise_count(bits[src] ^ bits[dst]) <= max_distance
        forest.unite(src[is_match], dst[is_match])
    return forest.links("fingerprint", "other")
