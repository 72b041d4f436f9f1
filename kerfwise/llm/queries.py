"""Corpus queries with production settings. Each takes ``(spark, tables)`` and runs an operator over a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    expr,
    floor,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from kerfwise.llm.collocations import find_collocations
from kerfwise.llm.exact_dedup import find_exact_duplicates
from kerfwise.llm.expressions import nested_literal
from kerfwise.llm.language import fit_language_model
from kerfwise.llm.mixing import MixSettings, plan_mix
from kerfwise.llm.near_dedup import SimilaritySettings, find_near_duplicates
from kerfwise.llm.packing import PackingSettings, pack_documents
from kerfwise.llm.scoring import score_documents
from kerfwise.llm.tables import store
from kerfwise.llm.token_counts import count_tokens
from kerfwise.llm.toxicity import fit_toxicity_model
from kerfwise.llm.url_filter import classify_urls
from kerfwise.llm.vocabulary import read_tokenizer
from kerfwise.llm.whitening import fit_whitening, is_finite_vector

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
TOXICITY_THRESHOLD = 0.7
EMBEDDING_STEPS = 256
WHITENED_COMPONENTS = 4
COLLOCATIONS_PER_LANGUAGE = 2000
PACKING_SETTINGS = PackingSettings(window=4096, end_id=2)
MIX_SETTINGS = MixSettings(weights=(5, 2, 1), volume=1.5, max_epochs=2)
URL_RULES = """
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')
"""


def read_corpus_table(
    spark: SparkSession, tables: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _is_held_out(folds: int, fold: int = 2) -> Column:
    """Check whether a document is in ``fold``, using CRC32 so other tools can reproduce it. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept for that group."""
    return find_exact_duplicates(read_corpus_table(spark, tables))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    return classify_urls(
        read_corpus_table(spark, tables, "pages"),
        spark.sql(URL_RULES).toDF("action", "host", "path"),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word allocation in a weighted mix of the sources."""
    return plan_mix(read_corpus_table(spark, tables), MIX_SETTINGS)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, tables),
        read_tokenizer(spark, TOKENIZER_FILE),
        PACKING_SETTINGS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 0.85 Jaccard similarity, and whether the document is kept."""
    return find_near_duplicates(
        read_corpus_table(spark, tables), SimilaritySettings(threshold=0.85)
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    docs = read_corpus_table(spark, tables)
    held_out = _is_held_out(folds=4)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def trigram_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document under a trigram model, with a seventh of the documents held out from training."""
    return score_documents(
        read_corpus_table(spark, tables), learn_from=~_is_held_out(folds=7)
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_corpus_table(spark, tables), read_tokenizer(spark, TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity, with the labels of a third of the documents held out from training."""
    docs = read_corpus_table(spark, tables)
    held_out = _is_held_out(folds=3, fold=1)
    scores = fit_toxicity_model(
        docs, read_corpus_table(spark, tables, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per leading whitened component of each valid embedding, with fit quality metrics.

    Values are quantized to integer units of 1/256, rounding down. Vectors are deduplicated before fitting so that
    duplicates do not bias the components. ``deviation`` is exactly n^2 times a vector's squared distance from the mean
    of the distinct vectors, or null if that overflows 64 bits.
    """
    valid = read_corpus_table(spark, tables, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantized = transform(
        "embedding", lambda x: floor(x.cast("double") * EMBEDDING_STEPS)
    )
    vectors = valid.select("vec_id", quantized.alias("embedding"))
    n_dims = vectors.agg(F.max(size("embedding"))).first()[0] or 0
    vectors = vectors.withColumn(
        "embedding",
        expr(f"concat(embedding, array_repeat(0L, {n_dims} - size(embedding)))"),
    )
    distinct_vectors = store(vectors.select("embedding").distinct())
    model = fit_whitening(distinct_vectors).leading(WHITENED_COMPONENTS)
    whitened = model.whiten(
        vectors.withColumn(
            "deviation", _scaled_deviation(distinct_vectors, model.count)
        )
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("position", "whitened")
    ).select(
        "vec_id",
        (col("position") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        nested_literal(model.explained.tolist(), "array<double>")[
            col("position")
        ].alias("explained"),
        lit(model.identity_error(distinct_vectors)).alias("identity_error"),
    )


def _scaled_deviation(vectors: DataFrame, n: int) -> Column:
    """Sum (n x - S)^2 over the dimensions, where S is a dimension's total across ``vectors``.

    With S = n q + r, the difference is computed as n (x - q) - r, which is much less prone to overflow.
    """
    sums = (
        vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast("decimal(28)")))
    )
    sum_parts = [
        dict(zip("qr", divmod(int(total), n))) for _, total in sorted(sums.collect())
    ]

    def centre_and_scale(x: Column, total: Column) -> Column:
        return try_subtract(try_multiply(try_subtract(x, total.q), lit(n)), total.r)

    terms = zip_with(
        "embedding",
        nested_literal(sum_parts, "array<struct<q: bigint, r: bigint>>"),
        centre_and_scale,
    )
    return aggregate(
        terms,
        lit(0).cast("bigint"),
        lambda acc, term: try_add(acc, try_multiply(term, term)),
    )


def top_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most strongly associated bigrams and trigrams for each language."""
    return find_collocations(
        read_corpus_table(spark, tables), COLLOCATIONS_PER_LANGUAGE
    )
