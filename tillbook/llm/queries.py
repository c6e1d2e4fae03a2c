"""Queries that run each corpus operator on a full table with production settings.

A corpus is a folder with the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    bpe,
    curriculum,
    host_rules,
    language_id,
    licenses,
    neighbours,
    quality_classifier,
    sharding,
    simhash,
    warc,
)
from tillbook.llm.columns import text_bytes
from tillbook.llm.tables import CorpusPath, in_fold, read_table
from tillbook.operators.sequences import explode_count
from tillbook.storage.folders import Folder, Output, create_scratch_folder

QUALITY_THRESHOLD = 0.3
# Weights at the start, middle and end of training. They average 1, 2 and 3, and always sum to 6.
SCHEDULES = ((1.6, 0.9, 0.6), (2.0, 2.0, 2.0), (2.4, 3.1, 3.4))
SHARD_DIMENSIONS = ("source", "lang", "n_chars")


def license_scan(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Return each document's best-matching ``license``, if any, and all matched ``licenses``."""
    docs = read_table(spark, corpus, "documents")
    best_match = F.max(F.struct("containment", "shared_shingles", "license")).alias(
        "best"
    )
    matches_df = (
        licenses.find_licenses(docs)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(best_match, F.sort_array(F.collect_list("license")).alias("licenses"))
    )
    matched_licenses = F.coalesce("licenses", F.array()).alias("licenses")
    joined_df = docs.select("doc_id").join(
        matches_df, F.equal_null("doc_id", "found_in"), "left"
    )
    return joined_df.select(
        "doc_id", "best.license", "best.containment", matched_licenses
    )


def nearest_neighbours(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, corpus, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=20)


def simhash_groups(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, corpus, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def curriculum_mix(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Sort the data mix into training order and report each document's frequency and positions."""
    docs = read_table(spark, corpus, "documents")
    return explode_count(
        curriculum.audit_curriculum(docs, plan_default_curriculum(docs)), "rows"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
        "sequences",
    )


def quality_scores(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Score each document's quality with a model trained without the 20% ``held_out`` split."""
    scored_df = fit_and_score_quality(read_table(spark, corpus, "documents"), corpus)
    score = F.col("quality_score")
    return scored_df.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenised_df = tokenise(read_table(spark, corpus, "documents"))
    return tokenised_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def language_predictions(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_table(spark, corpus, "documents")
    is_held_out = in_fold(2, 4)
    model = language_id.fit_language_model(docs.filter(~is_held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def hilbert_shards(
    spark: SparkSession, corpus: CorpusPath, output: Output = None
) -> DataFrame:
    """Write documents to 16 byte-balanced shards and read back each one's shard and position."""
    sharded_df = sharding.assign_shards(
        read_table(spark, corpus, "documents"), SHARD_DIMENSIONS, 16
    )
    return sharding.write_shards(
        sharded_df, _resolve_output_folder(spark, output, "shards")
    ).select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def archive_round_trip(
    spark: SparkSession, corpus: CorpusPath, output: Output = None
) -> DataFrame:
    """Write the pages as WARC files, read them back and return each record's metadata."""
    target = _resolve_output_folder(spark, output, "archives")
    warc.write_warc(read_table(spark, corpus, "pages"), target)
    headers = F.col("headers")
    return warc.read_warc(spark, target.path, strict=True, payloads=False).select(
        headers["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def host_rule_verdicts(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the filters."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "source", "text")
    evaluated_df = host_rules.apply_host_rules(
        host_rules.with_quality_metrics(docs).drop("text")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "source", "host_failure_rate"
    )


def fit_and_score_quality(docs: DataFrame, corpus: CorpusPath) -> DataFrame:
    """Fit a model using documents labelled high quality as positives, and add ``quality_score``.

    20% of the documents are held out from training for evaluation.
    """
    trusted_df = read_table(docs.sparkSession, corpus, "labels").filter(
        F.col("quality") == 1
    )
    model = quality_classifier.fit_quality_model(
        docs.filter(~in_fold(0, 5)), trusted_df
    )
    return quality_classifier.score_quality(docs, model)


def plan_default_curriculum(docs: DataFrame) -> DataFrame:
    """Plan a curriculum the size of ``docs``, assigning ``SCHEDULES`` to sources round-robin."""
    return curriculum.plan_curriculum(
        docs, curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    )


def tokenise(docs: DataFrame) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and the digests ``ids_sha256`` and ``decoded_sha256``."""
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(decimal_ids, 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    encoded_df = bpe.encode_texts(docs, bpe.Vocabulary.load(), round_trip=True)
    return encoded_df.withColumns(summary_cols).drop("decoded")


def _resolve_output_folder(spark: SparkSession, output: Output, name: str) -> Folder:
    """Return the ``output`` folder, defaulting to a scratch folder scoped to the application."""
    return (
        create_scratch_folder(spark) / name if output is None else Folder(spark, output)
    )
