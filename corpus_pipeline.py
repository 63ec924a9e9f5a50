"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve
the input columns. See the operators' docstrings for edge case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from moundworks.cluster import materialize
from moundworks.llm import language, line_dedup, packing, quality_classifier, simhash
from moundworks.llm.columns import WORD_CHARACTER
from moundworks.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, trusted_documents
from moundworks.llm.tokenizing import vocabulary_path
from moundworks.sources.parquet import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labeled documents and drop documents that match no known language.

    Null texts and texts without letters are also dropped. A missing `lang` alone does not exclude a document.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fitted on the documents marked as trusted in `labels`.

    If the input has no trusted documents, every document with at least one word is kept.
    """
    features = quality_classifier.build_feature_table(docs)
    model = quality_classifier.fit_quality_model(
        features, trusted_documents(spark, sf_dir)
    )
    return quality_classifier.filter_by_quality(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines (keeping the first), recompute `n_chars`, and drop documents with no words left."""
    deduped_df = line_dedup.drop_repeated_runs(docs).filter(
        col("text").rlike(WORD_CHARACTER)
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2,048 tokens. Return one row per document segment."""
    return packing.pack_documents(
        docs, vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
