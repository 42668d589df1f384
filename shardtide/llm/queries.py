"""Corpus jobs, each applying one operator to a full table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.llm.byte_bpe import read_ranks, round_trip
from shardtide.llm.documents import text_or_empty
from shardtide.llm.exact_copies import find_exact_duplicates
from shardtide.llm.fuzzy_lines import remove_similar_lines
from shardtide.llm.mixing import MixConfig, plan_mix, cyclic_weights
from shardtide.llm.near_copies import MinHashConfig, find_near_duplicates
from shardtide.llm.quality import BASE_RULES, cleanliness_score, evaluate_quality
from shardtide.llm.secret_scan import BASE_DETECTORS, scan_secrets
from shardtide.llm.substrings import remove_repeated_passages
from shardtide.llm.token_counts import count_tokens
from shardtide.llm.warc import describe_pages, read_warc, write_warc
from shardtide.scratch import new_intermediate_path

TRAINING_MIX = MixConfig(cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)
CONTEXT_TOKENS = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir), window=50)
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with revisits for duplicate payloads, then read and summarize them."""
    warc_dir = new_intermediate_path(spark)
    write_warc(
        spark.read.parquet(f"{data_dir}/pages.parquet"), warc_dir, min_revisit_bytes=100
    )
    return describe_pages(read_warc(spark, warc_dir))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one line from each group of exact or near-duplicate lines."""
    deduped_df = remove_similar_lines(read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document adds to the training mix, preferring clean text."""
    plan_df = plan_mix(
        read_documents(spark, data_dir),
        TRAINING_MIX,
        cleanliness_score(text_or_empty()),
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context length."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    counts_df = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    duplicates_df = find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates_df.withColumnRenamed("digest", "text_sha256")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and report the rules it fails."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    return encode_with_digests(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's packed token ids, their digest, and the digest of the decoded text."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return round_trip(docs, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHashConfig(shingle_words=2)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for credentials, treating each document as a repository and its source as the owner.

    `spans` covers full matches, such as `token = "...`, while `value_spans` covers only the secrets.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column, start_field: str = "start") -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f[start_field], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    scanned_df = scan_secrets(
        read_documents(spark, data_dir), repository="doc_id", owner="source"
    )
    return scanned_df.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        format_spans(F.col("findings"), "value_start").alias("value_spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )
