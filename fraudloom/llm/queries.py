"""Entry points that run each corpus operator with production parameters, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.llm import (
    html_extraction,
    mixing,
    pii,
    pivot_search,
    quality,
    secret_scan,
    simhash,
    subwords,
    token_alignment,
    toxicity,
    whitening,
)
from fraudloom.llm.edit_classes import cluster_by_edit_distance
from fraudloom.llm.random_fields import ConditionalRandomField
from fraudloom.llm.resharding import ShardedTable
from fraudloom.llm.spans import build_span_report
from fraudloom.llm.starters.pages import generate_labelled_pages
from fraudloom.llm.starters.personal_data import generate_labelled_texts
from fraudloom.llm.tokenizer_pairs import load_tokenizers
from fraudloom.operators.joins import is_broadcastable
from fraudloom.scratch import keep, resolve_output_dir
from fraudloom.sources.inputs import input_path

SOURCE_WEIGHTS = (1, 2, 3)
WHITENED_COMPONENTS = 32
TOXICITY_THRESHOLD = 0.3

# Brute-force DuckDB reference query for ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(input_path(data_dir, table))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret spans per document: assignments, access keys, long hex strings and incompressible strings."""
    documents = read_table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        documents, secret_scan.build_identifier_dictionary(documents)
    )
    return build_span_report(findings, secret_scan.PATTERN_KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    document_stats = keep(
        compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    model = train_quality_model(document_stats, read_table(spark, data_dir, "labels"))
    score = model.score(F.col("statistics"))
    scored = document_stats.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def edit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by verified small edit distances, labelling each with its cluster's lowest id."""
    return cluster_by_edit_distance(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a corpus-sized mix samples from each document, along with its source's target."""
    return plan_corpus_mix(read_table(spark, data_dir, "documents")).usage


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantised inner product for each vector whose id is divisible by 20."""
    vector = pivot_search.quantise(F.col("embedding")).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return pivot_search.top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its connected component of near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(
    spark: SparkSession, data_dir: str, model: ConditionalRandomField | None = None
) -> DataFrame:
    """Extract each page's main text, removing boilerplate. The default model is trained on the starter pages."""
    text = html_extraction.main_text(
        F.col("html"), model or html_extraction.train(generate_labelled_pages(spark))
    )
    articles = read_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_findings(
    spark: SparkSession, data_dir: str, model: ConditionalRandomField | None = None
) -> DataFrame:
    """Report PII spans per document using patterns and a model. The default model is trained on the starter texts."""
    findings = pii.find_personal_data(
        read_table(spark, data_dir, "documents"),
        model or pii.train(generate_labelled_texts(spark)),
    )
    return build_span_report(findings, pii.PATTERN_KINDS)


def subword_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as subword ids with merge dropout, and check that they decode to the original text."""
    return encoded_documents(read_table(spark, data_dir, "documents"), model_file)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    num_shards: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Reshard ``documents`` into shards of nearly equal byte size and return each document's shard and slot.

    A document's size is the UTF-8 byte length of its text plus 1, with null text treated as empty. ``law`` records that
    shards are balanced by bytes. ``grown_shard`` is null because a row's shard after adding one depends on other rows.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    source_table = ShardedTable.of_files(spark, input_path(data_dir, "documents"))
    resharded = source_table.reshard(
        num_shards, size, resolve_output_dir(spark, output_dir)
    ).read()
    return resharded.select(
        "row.doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Summarise each document's byte-level to SentencePiece token alignment and how common its aligned pairs are."""
    documents = read_table(spark, data_dir, "documents")
    return token_alignment.summarise_alignments(
        documents, load_tokenizers(a_file, b_file)
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened coordinate and explained variance ratio for each vector and leading component.

    Elements are first quantised to ``floor(64 * x) + 1000000``; those too large to quantise are treated as infinite.
    For ``n`` vectors with sum S, ``deviation`` is the exact squared norm of ``n * vector - S``, or null on 64-bit
    overflow. ``identity_error`` measures how far the covariance of all whitened vectors is from the identity matrix.
    """

    def quantise(element: Column) -> Column:
        scaled = 64 * element.cast("double")
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled) + 1_000_000)

    embeddings = read_table(spark, data_dir, "embeddings")
    vector = F.col("vector")
    vectors = keep(
        embeddings.select("vec_id", F.transform("embedding", quantise).alias("vector"))
    )
    model = whitening.fit(vectors, vector, WHITENED_COMPONENTS)
    count = F.lit(model.count).cast("long")
    sums = F.array(*(F.lit(str(total)) for total in model.sums)).try_cast("array<long>")
    diffs = F.zip_with(
        vector,
        sums,
        lambda element, total: F.try_subtract(F.try_multiply(count, element), total),
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    valid_vectors = vectors.filter(model.accepts(vector)).select(
        "vec_id", deviation.alias("deviation"), "vector"
    )
    return valid_vectors.select(
        "vec_id",
        "deviation",
        F.posexplode(model.whiten(vector)).alias("index", "whitened"),
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "index").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(vectors, vector, model)).alias("identity_error"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, its predicted label and its holdout flag.

    A quarter of the documents are held out of training, selected by the CRC-32 of their id.
    """
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    scores = toxicity.train(read_table(spark, data_dir, "documents"), labels).scores
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def select_training_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the training documents for ``train_quality_model``, or all documents if filtering would shuffle them."""
    train_ids = labels.filter(~_is_held_out()).select("doc_id")
    return (
        documents.join(F.broadcast(train_ids), "doc_id", "left_semi")
        if is_broadcastable(train_ids)
        else documents
    )


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Compute the text ``statistics`` for each ``doc_id``."""
    return documents.select(
        "doc_id", quality.text_statistics(F.col("text")).alias("statistics")
    )


def train_quality_model(
    document_stats: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train the quality classifier, excluding the holdout set. Conflicting labels resolve to low quality."""
    train_labels = (
        labels.filter(~_is_held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    return quality.train(document_stats.join(train_labels, "doc_id"))


def plan_corpus_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 1, 2 and 3, and at most 3 epochs per source."""
    return mixing.plan_mix(documents, mixing.cyclic_weights(*SOURCE_WEIGHTS))


def encoded_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return ``token_ids``, ``n_tokens``, the decoded text's SHA-256 and a round-trip flag for each ``doc_id``.

    Documents sampled by a mix keep their ``slot``, ``position`` and ``epoch``, and each draw is tokenised separately.
    """
    draw = mixing.get_draw_column(documents)
    key, order_cols = (F.col("doc_id"), []) if draw is None else (draw, ["key.*"])
    round_trip = subwords.round_trip(
        F.col("text"), key, subwords.load_vocabulary(model_file)
    )
    encoded = documents.select(
        "doc_id", "text", key.alias("key"), round_trip.alias("both")
    ).select("*", "both.*")
    return encoded.select(
        "doc_id",
        "token_ids",
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
        *order_cols,
    )


def _is_held_out() -> Column:
    """Flag a third of the documents as the holdout set, by the CRC-32 of their id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
