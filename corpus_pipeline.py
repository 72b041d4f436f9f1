"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All stages but the last return the ``documents`` schema. Stage outputs are materialized as Parquet on
shared storage, so losing an executor only reruns tasks of the current stage. See each stage's operator for how nulls,
empty texts, duplicate rows and extra columns are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kerfwise.llm.exact_dedup import drop_exact_duplicates
from kerfwise.llm.language import fit_language_model
from kerfwise.llm.mixing import mix_documents
from kerfwise.llm.near_dedup import drop_near_duplicates
from kerfwise.llm.packing import pack_documents
from kerfwise.llm.queries import (
    PACKING_SETTINGS,
    MIX_SETTINGS,
    TOKENIZER_FILE,
    read_corpus_table,
)
from kerfwise.llm.tables import store
from kerfwise.llm.vocabulary import read_tokenizer


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier and drop texts with no letters or a top language probability below 0.5.

    If no document has a language label, there is no training data and all documents are kept.
    """
    return fit_language_model(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts that share 80% of their five-word shingles, and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Upsampled copies keep their id."""
    return mix_documents(docs, MIX_SETTINGS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into training sequence chunks, including token ids."""
    return pack_documents(docs, read_tokenizer(spark, TOKENIZER_FILE), PACKING_SETTINGS)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
