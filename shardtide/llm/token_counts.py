"""Token counting without materializing token sequences.

A tokenizer splits text into pre-tokens, then splits each pre-token into subword pieces. The second
step is the expensive one and depends only on the pre-token, so piece counts are computed once per
distinct pre-token and joined to the per-document pre-token frequencies.

The join has two paths. A bounded set of the most frequent pre-tokens is broadcast and looked up
map-side to avoid shuffling hot keys. The remaining pre-tokens use a shuffle join.
"""

from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.llm.batches import (
    Batches,
    TokenizedTexts,
    as_bytes,
    byte_lengths,
    split_batches_by_size,
    map_batches,
)
from shardtide.llm.documents import sample_texts, text_or_empty
from shardtide.llm.pre_tokens import load_tokenizer
from shardtide.scratch import materialize

_SAMPLED_TEXTS = 20_000
# Keeps the broadcast part of the vocabulary under 20 MB.
_MAX_FREQUENT, _MAX_FREQUENT_BYTES = 2**18, 64
_CHUNK_BYTES = 2**22
_CACHED_WORDS, _CACHED_WORD_BYTES = 2**18, 64

# Each text has one row with a null `pre_token`, where `amount` is the token count of its frequent
# pre-tokens, plus one row per remaining pre-token, where `amount` is that pre-token's frequency.
_FREQUENCY_SCHEMA = (
    "text long, doc_id long, n_bytes long, pre_token string, amount long"
)
_PIECE_COUNT_SCHEMA = "pre_token string, pieces long"


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count tokens per document using a `tokenizers` .json or SentencePiece .model file.

    No tokens are added, and no padding or truncation is applied. Special tokens in the text are
    counted as in the tokenizer's own library. Null or empty text has zero tokens. Each row is
    counted independently, even if its id is null or duplicated. Text of any length and empty input
    are supported. Other columns are ignored.

    Returns:
        `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row.
    """
    sc = docs.sparkSession.sparkContext
    definition = Path(tokenizer_file).suffix, Path(tokenizer_file).read_bytes()
    _load_cached_tokenizer(*definition)
    tokenizer = sc.broadcast(definition)
    count_pieces = partial(_count_pieces, tokenizer=tokenizer)

    frequent_lookup = map_batches(
        _find_frequent_pre_tokens(docs, tokenizer), count_pieces, _PIECE_COUNT_SCHEMA
    ).toArrow()
    count_pre_tokens = partial(
        _count_pre_tokens, tokenizer=tokenizer, frequent=sc.broadcast(frequent_lookup)
    )
    texts_df = docs.select(
        F.monotonically_increasing_id().alias("number"),
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
    )
    frequencies_df = materialize(
        map_batches(texts_df, count_pre_tokens, _FREQUENCY_SCHEMA)
    )

    rare_df = frequencies_df.filter(F.col("pre_token").isNotNull())
    piece_counts_df = materialize(
        map_batches(
            rare_df.select("pre_token").distinct(), count_pieces, _PIECE_COUNT_SCHEMA
        )
    )
    rare_tokens = F.sum(F.col("amount") * F.col("pieces")).alias("rare_tokens")
    rare_totals_df = (
        rare_df.join(piece_counts_df, "pre_token").groupBy("text").agg(rare_tokens)
    )
    total_tokens = F.col("amount") + F.coalesce("rare_tokens", F.lit(0))
    per_text_df = frequencies_df.filter(F.col("pre_token").isNull()).join(
        rare_totals_df, "text", "left"
    )
    return per_text_df.select("doc_id", "n_bytes", total_tokens.alias("n_tokens"))


class _CachingTokenizer:
    """A tokenizer wrapper that pre-tokenizes whole batches and caches the result for each word."""

    def __init__(self, suffix: str, definition: bytes) -> None:
        tokenizer = load_tokenizer(suffix, definition)
        self._split = tokenizer.split
        self.pieces = tokenizer.pieces
        self._split_cached = lru_cache(_CACHED_WORDS)(self._split)
        # If the tokenizer drops whitespace, each distinct word can be split once, independently.
        probe = b" a  b\t.\n\x0b1\x0c\r's a\x0bb\x0cc "
        split_by_word = tuple(
            pre_token for word in probe.split() for pre_token in self._split(word)
        )
        self._drops_white_space = self._split(probe) == split_by_word

    def frequencies(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
        """Count pre-tokens per text, returning parallel arrays of row index, pre-token and count."""
        if self._drops_white_space:
            tokenized = TokenizedTexts(texts)
            units, codes, row_indices = (
                tokenized.vocabulary,
                tokenized.codes,
                tokenized.owners,
            )
        else:
            units, codes, row_indices = (
                texts,
                np.arange(len(texts)),
                np.arange(len(texts)),
            )
        split_units = [
            (
                self._split_cached(unit)
                if len(unit) <= _CACHED_WORD_BYTES
                else self._split(unit)
            )
            for unit in as_bytes(units)
        ]
        pre_token_lists = pa.array(split_units, pa.list_(pa.string()))
        encoded = pre_token_lists.flatten().dictionary_encode()
        occurrences = pa.ListArray.from_arrays(
            pre_token_lists.offsets, encoded.indices
        ).take(codes)
        row_indices = row_indices[pc.list_parent_indices(occurrences).to_numpy()]
        packed_keys, counts = np.unique(
            row_indices << 32 | occurrences.flatten().to_numpy(), return_counts=True
        )
        row_indices, codes = np.divmod(packed_keys, 2**32)
        return (
            row_indices,
            pa.DictionaryArray.from_arrays(codes, encoded.dictionary),
            counts,
        )


@lru_cache(maxsize=1)
def _load_cached_tokenizer(suffix: str, definition: bytes) -> _CachingTokenizer:
    """Load the tokenizer once per worker, reusing it and its word cache across tasks."""
    return _CachingTokenizer(suffix, definition)


def _find_frequent_pre_tokens(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    def compute_doc_frequencies(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _CHUNK_BYTES):
            _, pre_tokens, _ = _load_cached_tokenizer(*tokenizer.value).frequencies(
                batch["text"]
            )
            doc_frequencies = np.bincount(pre_tokens.indices.to_numpy())
            yield pa.record_batch(
                {"pre_token": pre_tokens.dictionary, "texts": doc_frequencies}
            )

    sample_df = sample_texts(docs, _SAMPLED_TEXTS)
    return (
        map_batches(sample_df, compute_doc_frequencies, "pre_token string, texts long")
        .filter(F.octet_length("pre_token") <= _MAX_FREQUENT_BYTES)
        .groupBy("pre_token")
        .agg(F.sum("texts").alias("texts"))
        .filter(F.col("texts") > 1)
        .orderBy(F.desc("texts"), "pre_token")
        .limit(_MAX_FREQUENT)
    )


def _count_pieces(batches: Batches, tokenizer: Broadcast) -> Batches:
    for batch in batches:
        piece_counts = map(
            _load_cached_tokenizer(*tokenizer.value).pieces,
            batch["pre_token"].to_pylist(),
        )
        counts_array = pa.array(piece_counts, pa.int64())
        yield pa.record_batch({"pre_token": batch["pre_token"], "pieces": counts_array})


def _count_pre_tokens(
    batches: Batches, tokenizer: Broadcast, frequent: Broadcast
) -> Batches:
    for batch in split_batches_by_size(batches, "text", _CHUNK_BYTES):
        row_indices, pre_tokens, counts = _load_cached_tokenizer(
            *tokenizer.value
        ).frequencies(batch["text"])
        lookup_indices = pc.index_in(pre_tokens.dictionary, frequent.value["pre_token"])
        piece_counts = (
            frequent.value["pieces"].take(lookup_indices).fill_null(-1).to_numpy()
        )
        piece_counts = piece_counts[pre_tokens.indices.to_numpy()]
        rare_indices = np.flatnonzero(piece_counts < 0)
        totals = np.zeros(len(batch), np.int64)
        np.add.at(totals, row_indices, counts * piece_counts.clip(0))
        yield pa.record_batch(
            {
                "text": batch["number"],
                "doc_id": batch["doc_id"],
                "n_bytes": byte_lengths(batch["text"]),
                "pre_token": pa.nulls(len(batch), pa.string()),
                "amount": totals,
            }
        )
        yield pa.record_batch(
            {
                "text": batch["number"].take(row_indices[rare_indices]),
                "doc_id": pa.nulls(len(rare_indices), pa.int64()),
                "n_bytes": pa.nulls(len(rare_indices), pa.int64()),
                "pre_token": pre_tokens.take(rare_indices).dictionary_decode(),
                "amount": counts[rare_indices],
            }
        )
