"""Exact top-k inner product search over integer vectors, using pivot-based pruning.

Euclidean distances from each vector to a set of pivots are precomputed. By the triangle inequality, the largest
difference between two vectors' pivot distances is a lower bound on the distance between them. Combined with their
norms, this gives an upper bound on their inner product. A query evaluates candidates in descending bound order and
stops when no bound reaches its k-th best score (Micó, Oncina and Vidal, 1994). Pivot choice affects only performance.

Candidates are assigned to *cells* by nearest pivot. Each cell is hash-partitioned by id into blocks of bounded size, so
duplicate vectors do not cause skew. A query first searches one block of its own cell. The k-th score there becomes its
pruning threshold (``floor``), and it is then routed only to cells whose bound meets that threshold. Each task searches
one candidate block for one query block and emits at most k rows per query. On unclustered data, queries are routed to
every cell and the cost is O(queries * candidates).

Extra columns are ignored regardless of their names, and an empty DataFrame produces an empty result.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.llm.udfs import chunked_udf
from fraudloom.operators.relational import sample_by_hash, union_by_name
from fraudloom.scratch import keep

# Each task quantises pivot distances to 16 bits. The tolerances widen the bounds by more than any rounding error.
_DISTANCE_STEPS = 30_000
_TOLERANCE_STEPS = 2
_SCORE_TOLERANCE = 1e-9
_CELL_TOLERANCE = 1e-5
_ROWS_PER_STEP = 2048


class VectorBlock(NamedTuple):
    """A block of vectors stored as NumPy arrays. ``distances`` has one row per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_lengths: np.ndarray
    distances: np.ndarray


def quantise(vector: Column, scale: int = 64) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    is_valid = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    pivot_count: int = 32,
    pivot_sample_size: int = 4096,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; rows where either is null are dropped. Ties go to the
    smaller id, and a query never matches its own id. Shorter vectors are zero-padded. Duplicate candidates are ranked
    separately, and queries with the same id share one ranking. Scores must fit in 64 bits.
    Pivots are selected from a sample of ``pivot_sample_size`` candidates, but the search covers all candidates.
    """
    queries, candidates = (
        df.select("vec_id", "vector").dropna() for df in (queries, candidates)
    )
    sample = sample_by_hash(candidates, ["vec_id"], pivot_sample_size).toArrow()
    pivots = select_farthest_pivots(
        _to_padded_matrix(sample["vector"].combine_chunks()), pivot_count
    )
    queries, candidates = keep(_with_pivot_distances(queries.distinct(), pivots)), keep(
        _with_pivot_distances(candidates, pivots)
    )
    cells = max(min(candidates.count() // block_rows, len(pivots) - 1), 1)
    centre_distances = F.slice("distances", 2, cells)
    cell = F.zeroifnull(
        F.array_position(centre_distances, F.array_min(centre_distances)) - 1
    ).cast("int")
    candidates = candidates.withColumn("cell", cell)
    visits = queries.withColumns({"floor": F.lit(None).cast("double"), "cell": cell})
    if cells > 1:
        initial_kth_matches = _best(
            visits, candidates, k, block_rows, first_block_only=True
        ).filter(F.col("rank") == k)
        thresholds = initial_kth_matches.select(
            F.col("query_id").alias("vec_id"),
            F.col("score").cast("double").alias("floor"),
        )
        target_cells = _reachable_cells(candidates, cells, len(pivots))
        routed_queries = keep(
            queries.join(thresholds, "vec_id", "left").withColumn("cell", target_cells)
        )
        visits = routed_queries.withColumn("cell", F.explode("cell"))
    return _best(visits, candidates, k, block_rows)


def select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < min(count, len(sample)):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(np.float64))
    return np.array(pivots)


def top_k_in_block(
    queries: VectorBlock,
    candidates: VectorBlock,
    k: int,
    thresholds: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each query's top-k ids, scores and evaluation count, pruning candidates bounded below its threshold."""
    thresholds = (
        np.full(len(queries.ids), -math.inf) if thresholds is None else thresholds
    )
    step_size = (
        float(max(queries.distances.max(initial=1), candidates.distances.max()))
        / _DISTANCE_STEPS
    )
    candidate_distances, query_distances = (
        (block.distances / step_size).astype(np.int16)
        for block in (candidates, queries)
    )
    gaps = np.empty_like(candidate_distances)
    # No partial sum exceeds the product of the norms, and float32 represents integers up to 2**24 exactly.
    fits_float32 = (
        queries.squared_lengths.max(initial=0) * candidates.squared_lengths.max()
        < 2.0**47
    )
    vectors, query_vectors = (
        block.vectors.astype(np.float32 if fits_float32 else np.int64)
        for block in (candidates, queries)
    )
    query_rows = zip(
        queries.ids,
        query_vectors,
        queries.squared_lengths,
        query_distances.T,
        thresholds,
    )
    for query_id, vector, squared_length, pivot_distances, threshold in query_rows:
        np.abs(
            np.subtract(candidate_distances, pivot_distances[:, None], out=gaps),
            out=gaps,
        )
        min_distances = np.maximum(gaps.max(axis=0) - _TOLERANCE_STEPS, 0) * step_size
        bounds = (
            (squared_length + candidates.squared_lengths) * (1 + _SCORE_TOLERANCE)
            - min_distances**2
        ) / 2
        pending = _approx_argsort_descending(bounds)
        pending = pending[
            (candidates.ids[pending] != query_id) & (bounds[pending] >= threshold)
        ]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        evaluated_count = 0
        while len(pending):
            batch, pending = np.split(
                pending, [min(max(3 * evaluated_count, 8 * k), _ROWS_PER_STEP)]
            )
            evaluated_count += len(batch)
            batch_scores = (vectors.take(batch, axis=0) @ vector).astype(np.int64)
            eligible = batch_scores >= scores[-1] if len(scores) == k else slice(None)
            ids = np.append(ids, candidates.ids[batch[eligible]])
            scores = np.append(scores, batch_scores[eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(scores) == k and len(pending) and bounds[pending[-1]] < scores[-1]:
                pending = pending[bounds[pending] >= scores[-1]]
        yield ids, scores, evaluated_count


def _approx_argsort_descending(bounds: np.ndarray) -> np.ndarray:
    """Argsort descending at 16-bit precision so that NumPy uses radix sort. Pruning still uses full precision."""
    return np.argsort(
        ((bounds.max() - bounds) * (65_535 / (np.ptp(bounds) + 1))).astype(np.uint16),
        kind="stable",
    )


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(rows: pa.Array) -> pa.Array:
        matrix = _to_padded_matrix(rows, pivots.shape[1])
        padded_pivots = np.pad(pivots, ((0, 0), (0, matrix.shape[1] - pivots.shape[1])))
        table = np.column_stack(
            [np.linalg.norm(matrix - pivot, axis=1) for pivot in padded_pivots]
        ).astype(np.float32)
        return pa.ListArray.from_arrays(
            np.arange(0, table.size + 1, len(pivots), np.int32), table.ravel()
        )

    distances = chunked_udf(compute_distances, pa.list_(pa.float32()))("vector").alias(
        "distances"
    )
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), distances
    )


def _reachable_cells(candidates: DataFrame, cells: int, pivot_count: int) -> Column:
    """Return the cells whose scores could reach a query's ``floor``, based on each cell's pivot distance ranges."""
    ranges_df = (
        candidates.select("cell", F.posexplode("distances"))
        .groupBy("cell", "pos")
        .agg(F.min("col"), F.max("col"))
    )
    min_distances, max_distances = np.zeros((2, cells, pivot_count))
    for cell, pivot, *distance_range in ranges_df.collect():
        min_distances[cell, pivot], max_distances[cell, pivot] = distance_range

    def select_cells(distances: pa.Array, thresholds: pa.Array) -> pa.Array:
        query_distances = (
            distances.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, 1, pivot_count)
        )
        gaps = np.maximum(
            min_distances - query_distances, query_distances - max_distances
        ).max(axis=2, initial=0)
        # The first pivot is the origin, so distances to it are vector norms.
        tolerance = (
            _CELL_TOLERANCE * (query_distances.max(axis=2) + max_distances.max()) ** 2
        )
        bounds = (
            query_distances[:, :, 0] ** 2 + max_distances[:, 0] ** 2 - gaps**2
        ) / 2 + tolerance
        is_reachable = bounds >= thresholds.fill_null(-math.inf).to_numpy()[:, None]
        return pa.array(
            [np.flatnonzero(mask).astype(np.int32) for mask in is_reachable],
            pa.list_(pa.int32()),
        )

    return chunked_udf(select_cells, pa.list_(pa.int32()), chunk_bytes=2**18)(
        "distances", "floor"
    )


def _best(
    visits: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int,
    first_block_only: bool = False,
) -> DataFrame:
    """Return each query's ranked top ``k`` candidates across the cells it is routed to."""

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    tiles = _partition_into_tiles(
        visits, candidates, block_rows, first_block_only
    ).groupBy("tile")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(search, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _partition_into_tiles(
    visits: DataFrame, candidates: DataFrame, block_rows: int, first_block_only: bool
) -> DataFrame:
    """Replicate and union the inputs into one partition per ``tile``, a query and candidate block pair in a cell."""
    cell_counts = [
        dict(df.groupBy("cell").count().collect()) for df in (visits, candidates)
    ]
    cells = range(max([0, *cell_counts[0], *cell_counts[1]]) + 1)
    query_blocks, candidate_blocks = (
        np.array([[counts.get(cell, 0) for cell in cells] for counts in cell_counts])
        // block_rows
        + 1
    )
    searched_blocks = (
        np.ones_like(candidate_blocks) if first_block_only else candidate_blocks
    )
    parallelism = visits.sparkSession.sparkContext.defaultParallelism
    query_blocks = np.maximum(
        query_blocks, math.ceil(2 * parallelism / searched_blocks.sum())
    )
    tile_counts = query_blocks * searched_blocks
    tile_offset, query_block_count, candidate_block_count, searched_block_count = (
        F.lit(values.tolist())[F.col("cell")]
        for values in (
            tile_counts.cumsum() - tile_counts,
            query_blocks,
            candidate_blocks,
            searched_blocks,
        )
    )

    def replicate_blocks(
        df: DataFrame, block_count: Column, other_block_count: Column
    ) -> DataFrame:
        other_block_id = F.explode(F.sequence(F.lit(0), other_block_count - 1))
        return df.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), block_count).alias("own"),
            other_block_id.alias("other"),
        )

    block_id = F.col("own")
    other_block_id = F.col("other")
    replicated_dfs = (
        replicate_blocks(visits, query_block_count, searched_block_count).withColumns(
            {
                "tile": block_id * searched_block_count + other_block_id,
                "is_query": F.lit(True),
            }
        ),
        replicate_blocks(candidates, candidate_block_count, query_block_count)
        .filter(block_id < searched_block_count)
        .withColumn("tile", other_block_id * searched_block_count + block_id),
    )
    tiled_df = (
        union_by_name(replicated_dfs)
        .fillna({"is_query": False})
        .withColumn("tile", (tile_offset + F.col("tile")).cast("int"))
    )
    return tiled_df.drop("cell", "own", "other").repartitionById(
        int(tile_counts.sum()), "tile"
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_padded_matrix(tile["vector"].combine_chunks())
    distances = (
        tile["distances"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    squared_lengths = np.square(vectors, dtype=np.float64).sum(axis=1)
    queries, candidates = (
        VectorBlock(
            ids[mask], vectors[mask], squared_lengths[mask], distances[mask].T.copy()
        )
        for mask in (is_query, ~is_query)
    )
    results = [np.empty((3, 0), np.int64)]
    if len(candidates.ids):
        thresholds = tile["floor"].fill_null(-math.inf).to_numpy()[is_query]
        for query_id, (top_ids, scores, _) in zip(
            queries.ids, top_k_in_block(queries, candidates, k, thresholds)
        ):
            results.append(np.array([np.full_like(top_ids, query_id), top_ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_padded_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
