"""Near-duplicate document detection with MinHash LSH.

A document's signature holds the minimum shingle hash under each of many universal hash functions.
Documents that share a band are candidates. They are screened on the full signature, then verified
on their shingle sets, so there are no false positives. Exact duplicates are collapsed first.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.llm.batches import (
    Batches,
    TokenizedTexts,
    as_bytes,
    is_run_start,
    byte_lengths,
    split_batches_by_size,
    map_batches,
    run_starts,
    splitmix64_mix,
)
from shardtide.llm.documents import (
    DOC_KEY_COLUMNS,
    restore_original_id,
    join_results,
    filter_documents_by_key,
    key_columns,
    text_or_empty,
)
from shardtide.llm.linking import SimilarityCriteria, cluster_similar_items
from shardtide.options import require_at_least
from shardtide.scratch import materialize

_SKETCH_SCHEMA = "id long, fingerprint long, n_bytes long, n_shingles long, digest binary, signature binary"
# Small enough for a chunk's hashes to stay in the CPU cache while each hash function is applied.
_CHUNK_BYTES = 2**18
# Maximum probability that the screen rejects a pair exactly at the similarity threshold.
_SCREEN_FALSE_NEGATIVE_RATE = Fraction(1, 10**9)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair of similarity s is missed with probability `(1 - s ** rows) ** bands`. With the defaults
    that is 3 in a million at 0.8, and 7 in a billion at 0.85. A lower threshold needs fewer rows or
    more bands.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        threshold: Minimum Jaccard similarity of two shingle sets for the documents to be linked.
        bands: Number of LSH bands.
        rows: Number of MinHash values per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5

    def __post_init__(self) -> None:
        for name in ("shingle_words", "bands", "rows"):
            require_at_least(name, getattr(self, name), 1)
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def _least_agreement(self) -> int:
        num_hashes = self.bands * self.rows
        threshold = self._ratio
        binomial_pmf = (
            comb(num_hashes, n) * threshold**n * (1 - threshold) ** (num_hashes - n)
            for n in range(num_hashes + 1)
        )
        return sum(
            cdf < _SCREEN_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf)
        )

    def signatures(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a signature of 16-bit MinHash values for each run of shingle hashes.

        The hash functions are `a * x + b` modulo 2**64, a universal family in the high bits.
        """
        num_hashes = self.bands * self.rows
        multipliers, offsets = splitmix64_mix(
            np.arange(1, 2 * num_hashes + 1, dtype=np.uint64)
        ).reshape(2, num_hashes)
        min_hashes = np.empty((len(starts), num_hashes), np.uint64)
        values = np.empty_like(hashes)
        for i in range(num_hashes):
            np.multiply(hashes, multipliers[i] | 1, out=values)
            values += offsets[i]
            min_hashes[:, i] = np.minimum.reduceat(values, starts)
        return splitmix64_mix(min_hashes).astype("<u2")

    def screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of signature pairs with enough matching values to be worth verifying."""
        match_counts = np.count_nonzero(left.view("<u2") == right.view("<u2"), axis=1)
        return match_counts >= self._least_agreement

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the shingle set of a text, which must contain at least one word."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[start:] for start in range(width)))))

    def confirm(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold, using exact arithmetic."""
        intersection_size = len(left & right)
        return intersection_size >= self._ratio * (
            len(left) + len(right) - intersection_size
        )


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents transitively, ignoring ASCII case.

    Documents without words have no shingles and are never linked, even to each other.
    Null text has zero words, null IDs sort last, and duplicate rows get the same result. Texts may
    have any length, the input may be empty, and other columns are ignored.

    Returns:
        One row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest ID in the
        cluster) and `kept` (true for the document with that ID).
    """
    return _assign_cluster_leaders(docs, minhash).select(
        restore_original_id(F.col("id")).alias("doc_id"),
        "n_shingles",
        restore_original_id(F.col("leader.id")).alias("component_id"),
        (F.struct(*DOC_KEY_COLUMNS) == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` cluster, preserving all columns."""
    leaders = _assign_cluster_leaders(docs, minhash).filter(
        F.struct(*DOC_KEY_COLUMNS) == F.col("leader")
    )
    return filter_documents_by_key(docs, leaders.select(*DOC_KEY_COLUMNS))


def _assign_cluster_leaders(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return each row's `DOC_KEY_COLUMNS`, `n_shingles` and `leader`, its cluster's smallest key."""
    texts = docs.select(*key_columns(), text_or_empty().alias("content"))
    sketches = materialize(
        map_batches(
            texts, lambda batches: _sketch_documents(batches, minhash), _SKETCH_SCHEMA
        )
    )
    distinct_sketches = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(F.struct(*DOC_KEY_COLUMNS, "n_bytes", "signature")).alias("first"))
        .select("digest", "first.*")
    )
    criteria = SimilarityCriteria(
        minhash.bands,
        2 * minhash.rows,
        minhash.screen,
        minhash.shingles,
        minhash.confirm,
    )
    clusters = cluster_similar_items(
        distinct_sketches,
        lambda candidates: join_results(
            texts.dropDuplicates(DOC_KEY_COLUMNS), candidates
        ),
        criteria,
    )
    leaders = materialize(
        clusters.groupBy("component").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("leader")
        )
    )
    leaders_by_digest = materialize(
        clusters.join(leaders, "component").select("digest", "leader")
    )
    return sketches.join(leaders_by_digest, "digest", "left").select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        F.coalesce("leader", F.struct(*DOC_KEY_COLUMNS)).alias("leader")
    )


def _sketch_documents(batches: Batches, minhash: MinHashConfig) -> Batches:
    width = minhash.shingle_words
    for batch in split_batches_by_size(batches, "content", _CHUNK_BYTES):
        tokenized = TokenizedTexts(pc.ascii_lower(batch["content"]))
        starts = np.flatnonzero(
            (tokenized.remaining() >= width) | is_run_start(tokenized.owners)
        )
        doc_indices = tokenized.owners[starts]
        shingles = np.sort(doc_indices << 32 | tokenized.window_ranks(width)[starts])
        distinct_shingles = shingles[is_run_start(shingles)]

        signatures = np.zeros((len(batch), minhash.bands * minhash.rows), "<u2")
        hashes = tokenized.window_hashes(width)[starts]
        signatures[tokenized.counts > 0] = minhash.signatures(
            hashes, run_starts(doc_indices)
        )
        sketches = {
            **{name: batch[name] for name in DOC_KEY_COLUMNS},
            "n_bytes": byte_lengths(batch["content"]),
            "n_shingles": np.bincount(distinct_shingles >> 32, minlength=len(batch)),
            "digest": [
                hashlib.sha256(words).digest() for words in as_bytes(tokenized.joined())
            ],
            "signature": [signature.tobytes() for signature in signatures],
        }
        yield pa.record_batch(sketches)
