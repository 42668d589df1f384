"""Byte-level BPE encoding and decoding, run as DuckDB queries within each partition.

Text is pre-tokenized into words with a regex. Words missing from the task's cache are expanded
into rows of tokens and positions. A recursive query joins these to the merge table and merges each
word's leftmost lowest-ranked pair until no merges remain. Decoding is an ordered aggregation.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers, the
format that training jobs memory-map.
"""

import base64
import heapq
from collections.abc import Callable, Mapping
from contextlib import closing
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.llm.batches import (
    Batches,
    as_bytes,
    byte_lengths,
    split_batches_by_size,
    map_batches,
)
from shardtide.llm.documents import text_or_empty

# Standard byte-level pre-tokenization: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, the version tiktoken uses for splitting.
_NEWER_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_UNASSIGNED = "\uffff"

# Each row holds a token and the next one, so finding pairs needs no window function. The selected
# pair's right row becomes the merged token, and the row before the pair updates its `follower`.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, pos, token, follower, done) AS (
    SELECT word, pos, token, follower, false FROM single_bytes
    UNION ALL
    SELECT word,
           CASE WHEN pos > chosen THEN pos - 1 ELSE pos END,
           CASE WHEN pos = chosen + 1 THEN merged ELSE token END,
           CASE WHEN pos = chosen - 1 THEN merged ELSE follower END,
           chosen IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS chosen
        FROM (
            SELECT word, min(rank * 4294967296 + pos) AS best
            FROM tokens JOIN merges ON pair = token * 4294967296 + follower
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT done AND pos IS DISTINCT FROM chosen
)
SELECT word, token FROM tokens WHERE done ORDER BY word, pos
"""

BPE_DECODE_SQL = """
SELECT text, list(piece ORDER BY pos) AS pieces
FROM ids LEFT JOIN pieces USING (token)
GROUP BY text
"""

# The query applies one merge per iteration, so its cost is quadratic in word length.
_MAX_SQL_WORD_LENGTH = 256
# Size limit for the per-task cache of words and token ids.
_CACHE_BYTES = 2**25
_CHUNK_BYTES = 2**20
_DUCKDB_CONFIG = {"threads": 1, "temp_directory": ""}


def read_ranks(path: str) -> dict[bytes, int]:
    """Load token ranks from a file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode each text without special tokens. Null or empty text produces no token ids.

    Rows are encoded independently, even if `doc_id` is null or duplicated. Invalid UTF-8 is
    replaced with U+FFFD, and letters newer than Unicode 16 split like symbols, as in tiktoken.
    Texts of any length and empty input are supported. Other columns are ignored.

    Returns:
        One row per input row with `doc_id`, `n_tokens` and the packed `token_ids`.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    encoded_df = _apply_steps(texts_df, ranks, pattern, token_ids=_Codec.encode)
    return encoded_df.select("doc_id", _token_count(), "token_ids")


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode packed `token_ids` into bytes. Null is treated as an empty sequence.

    Returns:
        One row per input row with `doc_id` and `decoded`, which is null if any token id is
        unknown or truncated.
    """
    ids_df = encoded_df.select(
        "doc_id", F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    )
    return _apply_steps(ids_df, ranks, SPLIT_PATTERN, decoded=_Codec.decode)


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in a single pass, returning the `encode` columns plus `decoded`."""
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    result_df = _apply_steps(
        texts_df, ranks, pattern, token_ids=_Codec.encode, decoded=_Codec.decode
    )
    return result_df.select("doc_id", _token_count(), "token_ids", "decoded")


def _token_count() -> Column:
    return (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")


def _apply_steps(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str,
    **steps: Callable[["_Codec", pa.Array], pa.Array],
) -> DataFrame:
    """Chain `steps` over the column after `doc_id`, naming each output column by its keyword."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    vocabulary = df.sparkSession.sparkContext.broadcast(
        (dict(ranks), _build_merge_table(ranks))
    )
    _, input_column = df.columns

    def process_partition(batches: Batches) -> Batches:
        with closing(_Codec(*vocabulary.value, pattern)) as codec:
            for batch in split_batches_by_size(batches, input_column, _CHUNK_BYTES):
                columns, values = {"doc_id": batch["doc_id"]}, batch[input_column]
                for name, step in steps.items():
                    columns[name] = values = step(codec, values)
                yield pa.record_batch(columns)

    schema = ", ".join(["doc_id long", *(f"{name} binary" for name in steps)])
    return map_batches(
        df.withColumn("doc_id", F.col("doc_id").cast("long")), process_partition, schema
    )


def _build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of every mergeable token `pair` and the `rank` of the merged token."""
    merges = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    columns = {"pair": merges.keys(), "rank": merges.values()}
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)


class _Codec:
    """Per-task BPE codec with a DuckDB connection and a cache of recently encoded words."""

    def __init__(
        self, ranks: Mapping[bytes, int], merges: pa.Table, pattern: str
    ) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._spellings = pa.array(ranks.keys(), pa.binary())
        self._tokens = pa.array(ranks.values(), pa.int32())
        self._database = duckdb.connect(config=_DUCKDB_CONFIG)
        self._database.from_arrow(merges).create("merges")
        pieces_table = pa.table({"token": self._tokens, "piece": self._spellings})
        self._database.from_arrow(pieces_table).create("pieces")
        self._forget_words()

    def close(self) -> None:
        self._database.close()

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(sql).to_arrow_table()

    def _forget_words(self) -> None:
        """Reset the word cache to the vocabulary, since single-token words need no merging."""
        self._words = self._spellings
        self._ids = pa.ListArray.from_arrays(
            _offsets(np.ones(len(self._tokens))), self._tokens
        )

    def _split(self, text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(_NEWER_CHARACTERS, _UNASSIGNED, text)
        return [
            text[word.start() : word.end()] for word in self._pattern.finditer(masked)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        strings = (text.decode(errors="replace") for text in as_bytes(texts))
        has_newer_chars = pc.match_substring_regex(texts, _NEWER_CHARACTERS).to_pylist()
        word_lists = list(map(self._split, strings, has_newer_chars))
        words = pa.array(
            list(chain.from_iterable(word_lists)), pa.binary()
        ).dictionary_encode()
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget_words()
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        new_words = words.dictionary.filter(is_cache_miss)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._merge(new_words)])

        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        ends = ids.offsets.to_numpy()[
            np.cumsum([len(word_list) for word_list in word_lists])
        ]
        packed = np.split(ids.flatten().to_numpy().astype("<u4"), ends[:-1])
        return pa.array([part.tobytes() for part in packed], pa.binary())

    def _merge(self, words: pa.Array) -> pa.ListArray:
        is_long = byte_lengths(words) > _MAX_SQL_WORD_LENGTH
        short_word_ids = self._merge_in_sql(words.filter(~is_long))
        long_word_ids = [
            _merge_with_heap(word, self._ranks)
            for word in as_bytes(words.filter(is_long))
        ]
        merged = pa.concat_arrays(
            [short_word_ids, pa.array(long_word_ids, short_word_ids.type)]
        )
        return merged.take(np.argsort(np.argsort(is_long, kind="stable")))

    def _merge_in_sql(self, words: pa.Array) -> pa.ListArray:
        lengths = byte_lengths(words)
        tokens = self._byte_tokens[np.frombuffer(b"".join(as_bytes(words)), np.uint8)]
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        pos = np.arange(len(tokens), dtype=np.int32) - _offsets(lengths)[word_idx]
        next_tokens = pa.array(np.roll(tokens, -1), mask=pos == lengths[word_idx] - 1)
        rows = pa.table(
            {"word": word_idx, "pos": pos, "token": tokens, "follower": next_tokens}
        )
        merged = self._query(BPE_MERGE_SQL, single_bytes=rows)
        counts = np.bincount(merged["word"].to_numpy(), minlength=len(words))
        return pa.ListArray.from_arrays(
            _offsets(counts), merged["token"].combine_chunks()
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        buffers = as_bytes(packed)
        aligned = [ids if len(ids) % 4 == 0 else b"" for ids in buffers]
        tokens = np.frombuffer(b"".join(aligned), "<i4")
        text_idx = np.repeat(
            np.arange(len(aligned), dtype=np.int32), [len(ids) // 4 for ids in aligned]
        )
        pos = np.arange(len(tokens), dtype=np.int32)
        joined = self._query(
            BPE_DECODE_SQL,
            ids=pa.table({"text": text_idx, "pos": pos, "token": tokens}),
        )
        decoded = [None if ids else b"" for ids in buffers]
        text_bytes = pc.binary_join(joined["pieces"], b"")
        for index, value in zip(joined["text"].to_pylist(), text_bytes.to_pylist()):
            decoded[index] = value
        return pa.array(decoded, pa.binary())


def _merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as `BPE_MERGE_SQL` to one very long word in O(n log n) time."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), end)
            push_candidate(start, end_by_start.get(end))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
