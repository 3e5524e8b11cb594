"""Audit queries that run each operator on a full corpus with its production settings.

Each query returns one row per document. Instead of the texts and spans that the operators produce,
the queries return counts and hashes, which are small enough to store and compare between runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from spokehouse.llm import settings
from spokehouse.llm.columns import sanitize_text
from spokehouse.llm.corpus import read_corpus_table, read_documents
from spokehouse.llm.decontamination import find_contamination
from spokehouse.llm.language_id import fit_language_model, identify_language
from spokehouse.llm.mixing import plan_mix
from spokehouse.llm.quality import BASE_THRESHOLDS, evaluate_quality
from spokehouse.llm.secret_scan import SHAPE_RULES, find_secrets
from spokehouse.llm.sharding import assign_shards
from spokehouse.llm.simhash import find_near_duplicate_groups
from spokehouse.llm.substring_dedup import remove_repeated_passages
from spokehouse.llm.token_counts import count_tokens
from spokehouse.llm.toxicity import fit_toxicity, score_toxicity
from spokehouse.sources.work import materialize


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        settings.stored_size().alias("size"),
        crc32(sanitize_text("text")).alias("text_crc32"),
        sha2(sanitize_text("text"), 256).alias("content"),
    )
    # The operator scans its input twice, so materialize it to read the texts only once.
    docs = materialize(docs, "sizes")
    return assign_shards(
        docs, settings.SHARD_COUNT, size="size", group="content"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per text, and flag texts that exceed the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], settings.TOKENIZER_FILE
    )
    over_limit = col("n_tokens") > settings.CONTEXT_TOKENS
    return count_tokens(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's secret spans, with counts and a hash of the ``SHAPE_RULES`` findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    kinds = [rule.kind for rule in SHAPE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity with a model fitted on a bounded sample of the training split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~settings.held_out())
    model = fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)
    return score_toxicity(read_documents(spark, data_dir), model).select(
        "doc_id",
        settings.held_out(),
        col("toxicity").alias("score"),
        (col("toxicity") >= settings.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SimHash and the lowest document id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = find_near_duplicate_groups(
        docs, settings.SHINGLE_WORDS, settings.MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's words that overlap the benchmark, and summarize the matched items."""
    docs = read_documents(spark, data_dir)
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(docs, items, settings.BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's words in repeated passages, and hash the remaining text."""
    docs = read_documents(spark, data_dir)
    return remove_repeated_passages(docs, settings.REPEAT_WINDOW_WORDS).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's main metrics, whether it is too short or repetitive, and ``kept``."""
    base_rules = lit([rule.name for rule in BASE_THRESHOLDS])
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    weights = settings.assign_source_weights(
        read_corpus_table(spark, data_dir, "documents")
    )
    docs = read_documents(spark, data_dir)
    plan = plan_mix(
        docs, weights, settings.MIX_SHARE, settings.MAX_COPIES, keep=["doc_id"]
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each text's language with a model fitted on a bounded sample of the training split."""
    examples = read_corpus_table(spark, data_dir, "documents").filter(
        ~settings.held_out()
    )
    model = fit_language_model(examples)
    return identify_language(read_documents(spark, data_dir), model).select(
        "doc_id",
        settings.held_out(),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
    )
