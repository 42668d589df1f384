"""Pipeline that turns raw documents into token ids for a training mix.

Each stage is materialized to Parquet and read back by the next, so losing an executor only
recomputes work from one stage. Every stage except the last preserves its input columns, including
any extra ones. See `shardtide.llm` for how nulls, duplicate rows, long texts and empty tables are
handled.
"""

from pyspark.sql import DataFrame, SparkSession

from shardtide.llm.documents import text_or_empty
from shardtide.llm.exact_copies import drop_exact_duplicates
from shardtide.llm.mixing import mix_sources
from shardtide.llm.near_copies import MinHashConfig, drop_near_duplicates
from shardtide.llm.quality import cleanliness_score, drop_low_quality
from shardtide.llm.queries import TRAINING_MIX, encode_with_digests, read_documents
from shardtide.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (first on ties)."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id per near-duplicate cluster. Empty texts are not clustered."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each non-empty document once per epoch in which the training mix selects it."""
    return mix_sources(docs, TRAINING_MIX, cleanliness_score(text_or_empty()))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row, with digests of its token ids and decoded text. Null is treated as empty."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
