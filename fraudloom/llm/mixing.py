"""Build a training mix that samples sources by weight and interleaves them evenly.

Each source's documents are shuffled, concatenated for as many epochs as its target needs, and split into blocks with a
fixed word count. The mix is a sequence of slots of one block each. The n-th point of the van der Corput sequence
falls into one source's interval of the cumulative weights; that source gets the slot, and its k-th slot holds its k-th
block. This keeps every source within a few blocks of its share in every prefix of the mix.

Only built-in functions are used, and planning shuffles no text. Each source is hash-bucketed across many tasks, and
its slots are ranked arithmetically, so no source needs a global sort. Only the table with one row per source passes
through a single task.

A null source is treated as a regular source. Null or empty texts have no words and are never sampled. Duplicate rows
and rows with a null id count as separate documents, and an empty input produces an empty mix.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fraudloom.operators.sieve import build_key_filter
from fraudloom.scratch import keep

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BUCKETS_PER_SOURCE = 1024
_POINTS_PER_ROW = 4096
_DRAW = "draw"
_DRAW_TYPE = "struct<slot:bigint,position:bigint,epoch:int>"


class MixPlan(NamedTuple):
    """The result of ``plan_mix``.

    ``usage`` has one row per document: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, the words
    ``taken`` from it over all epochs, ``source``, and the ``first_slot`` it appears in. ``pieces`` has one row per
    document segment: starting at ``position``, the ``slot`` holds ``words`` words of ``doc_id`` from offset
    ``first_word``, in that ``epoch`` of its ``source``.
    """

    usage: DataFrame
    pieces: DataFrame


def cyclic_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources, sorted in code point order with null last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*(F.lit(float(weight)) for weight in weights))[
        source_index % len(weights)
    ]


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def plan_mix(
    documents: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count. Requires the columns ``doc_id``, ``source`` and ``text``.

    ``weight`` is an expression over ``source`` and ``source_size``. Each source is capped at ``max_epochs`` epochs, and
    any shortfall is redistributed to the others by weight. A source contributes exactly its target, rounded to a whole
    word, so its last block may be short and may end mid-document. The plan depends only on the rows and ``seed``.
    """
    doc_sizes = keep(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
            F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_BUCKETS_PER_SOURCE)).alias(
                "pile"
            ),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    buckets = keep(
        doc_sizes.groupBy("key", "source", "pile").agg(F.sum("size").alias("pile_size"))
    )
    source_sizes = buckets.groupBy("key", "source").agg(
        F.sum("pile_size").alias("source_size")
    )
    sources = keep(
        _with_targets(
            source_sizes.withColumn("weight", weight), share, max_epochs
        ).drop("source")
    )
    buckets = buckets.drop("source").join(sources, "key")
    blocks = _split_into_blocks(
        _with_word_offsets(doc_sizes, buckets, max_epochs, seed), block_words
    )
    # The schedule is exploded from a few rows, so Spark would underestimate its size and broadcast it.
    pieces = blocks.join(
        _schedule_blocks(sources, block_words).hint("merge"), ["key", "block"]
    )
    words_taken = pieces.groupBy("row").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
    )
    usage = (
        doc_sizes.join(buckets, ["key", "pile"])
        .join(words_taken, "row", "left")
        .fillna({"taken": 0})
    )
    return MixPlan(
        usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        ),
        pieces.select(
            "slot",
            "position",
            "source",
            "epoch",
            "doc_id",
            "first_word",
            "words",
            "mostly_taken",
        ),
    )


def sample_in_training_order(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Sort ``sample_documents`` output into training order and drop the draw column. This shuffles all texts again."""
    sampled_df = sample_documents(documents, plan)
    return sampled_df.orderBy(get_draw_column(sampled_df)).drop(sampled_df.columns[-1])


def get_draw_column(df: DataFrame) -> Column | None:
    """Return the draw column added by ``sample_documents``, or None if that is not the last column."""
    name, data_type = df.dtypes[-1]
    return (
        F.col(name) if name.rstrip("_") == _DRAW and data_type == _DRAW_TYPE else None
    )


def sample_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as whole documents with all their columns, one row per draw, unordered.

    An appended ``draw`` column holds the ``slot`` and ``position`` that define the training order, and the ``epoch``.
    Its name is suffixed with underscores as needed to avoid a collision.

    Each source's truncated final document is included if at least half of it is taken. Rows with the same id and
    source are assigned to their draws round-robin.

    Unsampled texts are filtered out at the scan. Unless there are duplicate keys, the rest are shuffled once and
    never sorted.
    """
    first_pieces = plan.pieces.filter(
        (F.col("first_word") == 0) & F.col("mostly_taken")
    )
    doc_key = F.struct("doc_id", "source").alias("identity")
    draws = keep(first_pieces.select(doc_key, "slot", "position", "epoch"))
    keyed_df = documents.select(doc_key, F.struct("*").alias("document"))
    duplicate_keys = keep(
        plan.usage.groupBy(doc_key).count().filter(F.col("count") > 1)
    )
    sampled_keys = draws.select(
        F.col("identity").try_cast(dict(keyed_df.dtypes)["identity"])
    )
    keyed_df = build_key_filter(sampled_keys, ["identity"]).passing(keyed_df)
    join_keys = ["identity"]
    if not duplicate_keys.isEmpty():
        key_window = Window.partitionBy("identity")
        duplicate_index = (
            F.row_number().over(key_window.orderBy("slot", "position")) - 1
        ) % F.coalesce("count", F.lit(1))
        draws = draws.join(duplicate_keys, "identity", "left").withColumn(
            "turn", duplicate_index
        )
        keyed_df = keyed_df.withColumn(
            "turn", F.row_number().over(key_window.orderBy(F.desc("document.text"))) - 1
        )
        join_keys.append("turn")
    draw_name = _DRAW
    while draw_name in map(str.lower, documents.columns):
        draw_name += "_"
    draw = F.struct("slot", "position", "epoch").cast(_DRAW_TYPE)
    # The draws grow with the corpus, so they are not broadcast, and a sort-merge join would sort and spill the texts.
    return keyed_df.join(draws.hint("shuffle_hash"), join_keys).select(
        "document.*", draw.alias(draw_name)
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count and its ``quota``, the target rounded to the nearest integer.

    Sources are exhausted in order of capacity per unit of weight. Assuming that all sources before a given one are
    exhausted yields a candidate rate, in words per unit of weight, for the rest. The true rate is the maximum of these.
    """
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    exhaustion_window = Window.orderBy(F.try_divide(capacity, weight), "key")
    full_window = exhaustion_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(
        full_window
    ) * share - _exclusive_running_sum(capacity, exhaustion_window)
    remaining_weight = F.sum(weight).over(full_window) - _exclusive_running_sum(
        weight, exhaustion_window
    )
    return (
        sources.withColumn("rate", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target",
            F.least(capacity.cast("double"), weight * F.max("rate").over(full_window)),
        )
        .withColumn("quota", F.round("target").cast("long"))
        .drop("weight", "rate")
    )


def _with_word_offsets(
    doc_sizes: DataFrame, buckets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Add each document's ``start`` word offset in its source, per epoch. Each epoch reshuffles buckets and rows."""
    bucket_window = Window.partitionBy("key").orderBy(
        "epoch", F.xxhash64(F.lit(seed), "epoch", "pile"), "pile"
    )
    used_buckets = (
        buckets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn(
            "pile_start", _exclusive_running_sum(F.col("pile_size"), bucket_window)
        )
        .filter(F.col("pile_start") < F.col("quota"))
    )
    sort_key = F.xxhash64(F.lit(seed), "epoch", "doc_id")
    row_window = Window.partitionBy("key", "pile", "epoch").orderBy(
        sort_key, "doc_id", "size", "row"
    )
    return (
        doc_sizes.filter(F.col("size") > 0)
        .join(used_buckets, ["key", "pile"])
        .withColumn(
            "start",
            F.col("pile_start") + _exclusive_running_sum(F.col("size"), row_window),
        )
        .filter(F.col("start") < F.col("quota"))
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split each document occurrence into one row per ``block`` of its source that it overlaps."""
    start = F.col("start")
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    return (
        doc_offsets.withColumn("stop", F.least(start + F.col("size"), "quota"))
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    f"sequence(start div {block_words}, (stop - 1) div {block_words})"
                )
            ),
        )
        .withColumn("position", piece_start - block_start)
        .withColumn("first_word", piece_start - start)
        .withColumn("words", F.least("stop", block_start + block_words) - piece_start)
        .withColumn("mostly_taken", 2 * (F.col("stop") - start) >= F.col("size"))
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Map each ``slot``, numbered consecutively from 0, to a source ``key`` and a ``block`` index in that source.

    Scaled to integers, the n-th van der Corput point is n with its bits reversed. Each source gets an interval with one
    integer per block, and points beyond the last source are skipped. Bit reversal is its own inverse, so the points in
    a source's interval determine their own positions in the sequence, which avoids a range join.
    """
    block_counts = sources.select(
        "key", F.expr(f"(quota + {block_words - 1}) div {block_words}").alias("blocks")
    )
    total_blocks = block_counts.agg(F.sum("blocks")).first()[0] or 0
    num_bits = max(total_blocks - 1, 1).bit_length()
    low = F.col("low")
    high = F.col("low") + F.col("blocks")
    first = F.col("first")
    points = (
        block_counts.filter(F.col("blocks") > 0)
        .withColumn(
            "low", _exclusive_running_sum(F.col("blocks"), Window.orderBy("key"))
        )
        .withColumn(
            "first", F.explode(F.sequence(low, high - 1, F.lit(_POINTS_PER_ROW)))
        )
        .repartition(
            int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "first"
        )
        .withColumn(
            "point",
            F.explode(F.sequence(first, F.least(first + _POINTS_PER_ROW, high) - 1)),
        )
    )
    rank = _count_earlier_points_below(high, num_bits) - _count_earlier_points_below(
        low, num_bits
    )
    return points.select(
        "key",
        rank.alias("block"),
        _count_earlier_points_below(F.lit(total_blocks), num_bits).alias("slot"),
    )


def _count_earlier_points_below(bound: Column, num_bits: int) -> Column:
    """Count the points below ``bound`` that precede ``point`` in the van der Corput sequence.

    An earlier point has a 0 at the lowest bit where the two differ. For each set bit of ``point``, the points with the
    same lower bits and a 0 there form an arithmetic progression, whose terms below the bound can be counted directly.
    """
    point = F.col("point")
    return sum(
        F.getbit(point, F.lit(bit))
        * F.shiftright(bound - point % 2**bit + (2 ** (bit + 1) - 1), bit + 1)
        for bit in range(num_bits)
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )
