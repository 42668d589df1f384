"""Helpers for the steps that run on Arrow batches inside a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shardtide.scratch import ship_package

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2**20
_BYTES_PER_ROW = 64


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `step` over the batches of each partition."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(step, schema)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The size of each string or binary value; 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def as_bytes(values: pa.Array) -> list[bytes]:
    """Strings as their bytes, which need not be valid UTF-8."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def concat_bytes(values: pa.Array) -> np.ndarray:
    """The bytes of one or more binary values, none of them null, without a copy."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(content, np.uint8)[start:end]


def byte_matrix(values: pa.Array) -> np.ndarray:
    """One or more binary values of equal size, each as a row of bytes."""
    return concat_bytes(values).reshape(len(values), -1)


def split_batches_by_size(
    batches: Batches, column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold one row and at most `size` more bytes of `column`."""
    for batch in batches:
        filled = np.cumsum(byte_lengths(batch[column]) + _BYTES_PER_ROW)
        for start, end in pairwise([*run_starts(filled // size), len(batch)]):
            yield batch.slice(start, end - start)


def align_batches_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by `key`, in batches that never part equal keys."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = run_starts(keys)[-1]
        if last_group or (waiting and waiting[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*waiting, batch.slice(0, last_group)])
            waiting = []
        waiting.append(batch.slice(last_group))
    if waiting:
        yield pa.concat_batches(waiting)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any column."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return begins


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which `begins_run` holds."""
    return np.flatnonzero(is_run_start(*columns))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """The words of some texts, in one sequence.

    Attributes:
        vocabulary: The distinct words.
        codes: For each word of the sequence, its place in `vocabulary`.
        owners: For each word of the sequence, the number of its text.
        counts: The number of words of each text.
        offsets: Where each text begins in the sequence, and where the last one ends.
    """

    def __init__(self, texts: pa.Array) -> None:
        pieces = pc.ascii_split_whitespace(texts)
        is_word = byte_lengths(pieces.flatten()) > 0
        self._sequence = pieces.flatten().filter(is_word)
        encoded = self._sequence.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = pc.list_parent_indices(pieces).to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        hashes = map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def remaining(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return self.offsets[1:][self.owners] - np.arange(len(self.codes))

    def window_hashes(self, width: int) -> np.ndarray:
        """A hash of the `width` words from each position, or of as many as its text has left."""
        single = self.vocabulary_hashes()[self.codes]
        remaining = self.remaining()
        hashes = single
        for ahead in range(1, width):
            hashes = np.where(
                remaining > ahead,
                splitmix64_mix(hashes) + np.roll(single, -ahead),
                hashes,
            )
        return splitmix64_mix(hashes)

    def window_ranks(self, width: int) -> np.ndarray:
        """Numbers that two windows of `width` words share only if all their words are equal.

        Each sort ranks pairs of shorter windows, which doubles the width. The number means nothing
        for a window that runs over the end of its text.
        """
        ranks, covered = self.codes.astype(np.int64), 1
        while covered < width:
            step = min(covered, width - covered)
            _, ranks = np.unique(
                ranks << 32 | np.roll(ranks, -step), return_inverse=True
            )
            covered += step
        return ranks

    def joined(self) -> pa.Array:
        """Each text as its words with one space between them."""
        return self._join(self._sequence, self.offsets)

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """These stretches of the sequence, each with one space between its words."""
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        return self._join(self._sequence.take(positions), offsets)

    @staticmethod
    def _join(words: pa.Array, offsets: np.ndarray) -> pa.Array:
        lists = pa.LargeListArray.from_arrays(offsets, words)
        return pc.binary_join(lists, pa.scalar(" ", words.type))
