"""Predefined queries that each apply one text operator to a full table in a data directory."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, length, lit

from moundworks.cluster import materialize
from moundworks.llm import (
    language,
    line_dedup,
    packing,
    pieces,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    spot_signatures,
    url_filter,
)
from moundworks.llm.columns import as_hex, in_fold, text_or_empty
from moundworks.llm.tokenizing import vocabulary_path
from moundworks.sources.parquet import read_table

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
SHARDS = 8

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids marked as high quality in `labels`. Negative labels are never used."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One fifth is held out from training for evaluation."""
    held_out = in_fold(0, 5)
    features = materialize(
        quality_classifier.build_feature_table(
            read_table(spark, data_dir, "documents")
        ),
        "features",
    )
    model = quality_classifier.fit_quality_model(
        features.filter(~held_out), trusted_documents(spark, data_dir)
    )
    scored = quality_classifier.score_quality(features, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    encoded = pieces.encode_pieces(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(PIECE_MODEL),
        verify=True,
    )
    return encoded.select(
        "doc_id", array_size("ids").alias("n_tokens"), "ids", "round_trips"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Unmatched pages are allowed."""
    rules = url_filter.UrlRules(allow=ALLOWED_URLS, block=BLOCKED_URLS)
    evaluated = url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it fails a base rule and whether it passes all web rules."""
    docs = read_table(spark, data_dir, "documents")
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.apply_cascade(
        docs, quality_rules.plan_cascade(docs, report=report), report
    )
    base_failed = reduce(
        or_,
        (rule.rejects(*map(col, rule.measures)) for rule in quality_rules.BASE_RULES),
    )
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", as_hex(col("fingerprint")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return one row per segment, with a checksum instead of its ids."""
    docs = read_table(spark, data_dir, "documents")
    packed = packing.pack_documents(
        docs, vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. One quarter is held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spot fingerprint and the minimum id in its connected component at similarity >= 0.8."""
    return spot_signatures.find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one, with a size and checksum per document."""
    content = text_or_empty().cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    assigned = sharding.assign_shards(manifest, sharding.Ring(SHARDS))
    # With bounded loads, a row's shard in a larger ring cannot be derived from its key alone.
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        *manifest.columns, lit("rows").alias("law"), "shard", "slot", grown_shard
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document, and report their positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_runs(docs, runs_column="removed_runs")
