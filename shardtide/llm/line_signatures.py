"""Locality-sensitive signatures for finding lines within a small edit distance.

A signature consists of hash blocks followed by the line's length and character histogram. Lines
that share a block are candidate pairs. Each block hashes two short windows of the line. A window
starts at an anchor, the trigram with the minimum hash in one hash bucket, so edits elsewhere rarely
move it. Short lines use narrow windows, since a single edit would affect most wide ones.

Similar lines are likely but not guaranteed to share a block. Recall is lowest when isolated edits
are spread across the line. The length and histogram filter, in contrast, has no false negatives.
"""

import string
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa

from shardtide.llm.batches import as_bytes, splitmix64_mix

BLOCKS, BLOCK_BYTES = 32, 4
_NUM_ANCHORS = 2 * BLOCKS
_NARROWEST, _WIDEST = 2, 10
_NUM_COUNTERS = 32
_HISTOGRAM_DTYPE = np.dtype([("length", "<i4"), ("counts", "u1", _NUM_COUNTERS)])
_SIGNATURE_DTYPE = np.dtype([("blocks", "<u4", BLOCKS), *_HISTOGRAM_DTYPE.descr])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
_UNSET = np.uint64(2**64 - 1)
# The printable ASCII characters left after normalisation. Their trigram hashes are precomputed.
_LOOKUP_CHARS = np.frombuffer(f" 0{string.ascii_lowercase}".encode(), np.uint8)
_UNKNOWN_CHAR_CODE = len(_LOOKUP_CHARS)


def line_signatures(lines: pa.Array) -> pa.BinaryArray:
    """Compute the signature of each normalised line."""
    texts = [line.decode(errors="replace") for line in as_bytes(lines)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    # Treat each line as circular, joined by a space, so windows wrap around instead of truncating.
    circular_text = "".join(f"{text} {text[:_WIDEST]:{_WIDEST}}" for text in texts)
    code_points = np.frombuffer(circular_text.encode("utf-32-le"), "<u4")
    padded_lengths = lengths + 1 + _WIDEST
    line_offsets = (np.cumsum(padded_lengths) - padded_lengths)[:, None]
    widths = _window_widths(lengths)
    min_hashes, counts = _min_hashes_and_counts(code_points, lengths)
    starts = (
        _separate_overlapping_windows(
            _anchor_positions(min_hashes) - line_offsets, widths, lengths[:, None] + 1
        )
        + line_offsets
    )
    window_hashes = _hash_windows(code_points, starts, np.tile(widths, 2))

    signatures = np.empty(len(texts), _SIGNATURE_DTYPE)
    signatures["blocks"] = (
        splitmix64_mix(
            splitmix64_mix(window_hashes[:, :BLOCKS]) + window_hashes[:, BLOCKS:]
        )
        >> 32
    )
    signatures["length"] = lengths
    signatures["counts"] = counts.clip(max=255)
    buffers = [None, pa.py_buffer(signatures.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(_SIGNATURE_DTYPE.itemsize), len(texts), buffers
    ).cast(pa.binary())


def may_be_similar(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the pairs not ruled out by their lengths and character histograms.

    Each signature is a row of bytes. The blocks may be omitted.
    """
    left, right = (
        rows[:, -_HISTOGRAM_DTYPE.itemsize :].view(_HISTOGRAM_DTYPE)[:, 0]
        for rows in (left, right)
    )
    max_length = np.maximum(left["length"], right["length"])
    length_diff = np.abs(left["length"] - right["length"])
    left_counts = np.ascontiguousarray(left["counts"])
    right_counts = np.ascontiguousarray(right["counts"])
    count_diffs = np.maximum(left_counts, right_counts) - np.minimum(
        left_counts, right_counts
    )
    l1_distance = np.einsum("pc->p", count_diffs.astype(np.int16))
    # An edit changes two counts, or one count and the length. The 0.5 margin absorbs rounding error.
    min_edits = np.maximum(length_diff, (l1_distance + length_diff) // 2)
    return min_edits <= float(1 - threshold) * max_length + 0.5


def _min_hashes_and_counts(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's minimum hash per bucket (position in the low bits) and character counts."""
    num_lines = len(lengths)
    # Wraparound padding is assigned to a dummy line, which is dropped from the result.
    line_indices = np.column_stack(
        [np.arange(num_lines), np.full(num_lines, num_lines)]
    ).ravel()
    run_lengths = np.column_stack([lengths + 1, np.full(num_lines, _WIDEST)]).ravel()
    buckets = np.repeat(line_indices * _NUM_COUNTERS, run_lengths)
    buckets += code_points & (_NUM_COUNTERS - 1)
    counts = np.bincount(buckets, minlength=(num_lines + 1) * _NUM_COUNTERS)

    hashes = _anchor_hashes(code_points)
    buckets = np.repeat(line_indices * _NUM_ANCHORS, run_lengths)[: len(hashes)]
    buckets += hashes.astype(np.uint16) // (2**16 // _NUM_ANCHORS)
    hashes.view("<u4")[::2] = np.arange(len(hashes), dtype=np.uint32)
    min_hashes = np.full((num_lines + 1) * _NUM_ANCHORS, _UNSET)
    np.minimum.at(min_hashes, buckets, hashes)
    return (
        min_hashes.reshape(-1, _NUM_ANCHORS)[:num_lines],
        counts.reshape(-1, _NUM_COUNTERS)[:num_lines],
    )


def _anchor_hashes(code_points: np.ndarray) -> np.ndarray:
    """Hash the trigram starting at each position."""
    char_to_code, trigram_table = _anchor_table()
    codes = char_to_code.take(code_points, mode="clip")
    hashes = trigram_table.take(
        (codes[:-2] * _UNKNOWN_CHAR_CODE + codes[1:-1]) * _UNKNOWN_CHAR_CODE
        + codes[2:],
        mode="clip",
    )
    is_unknown = codes == _UNKNOWN_CHAR_CODE
    lookup_misses = np.flatnonzero(is_unknown[:-2] | is_unknown[1:-1] | is_unknown[2:])
    hashes[lookup_misses] = _hash_trigram(
        *(code_points[offset:].take(lookup_misses) for offset in range(3))
    )
    return hashes


def _hash_trigram(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return splitmix64_mix((first.astype(np.uint64) << 21 | second) << 21 | third)


@cache
def _anchor_table() -> tuple[np.ndarray, np.ndarray]:
    """Build the lookup tables for ASCII character codes and trigram hashes."""
    char_to_code = np.full(128, _UNKNOWN_CHAR_CODE, np.uint16)
    char_to_code[_LOOKUP_CHARS] = np.arange(len(_LOOKUP_CHARS))
    return (
        char_to_code,
        _hash_trigram(*np.ix_(_LOOKUP_CHARS, _LOOKUP_CHARS, _LOOKUP_CHARS)).ravel(),
    )


def _anchor_positions(min_hashes: np.ndarray) -> np.ndarray:
    """Return, per line, the start of every block's first window, then of every second window."""
    # Densify: fill each empty bucket from the next non-empty one.
    non_empty_buckets = np.where(
        np.tile(min_hashes != _UNSET, 2),
        np.arange(2 * _NUM_ANCHORS, dtype=np.int16),
        2**14,
    )
    source_buckets = np.minimum.accumulate(non_empty_buckets[:, ::-1], axis=1)[:, ::-1]
    # Pair buckets pseudo-randomly, since adjacent buckets often share an anchor.
    permutation = np.argsort(splitmix64_mix(np.arange(_NUM_ANCHORS, dtype=np.uint64)))
    row_offsets = np.arange(len(min_hashes))[:, None] * _NUM_ANCHORS
    anchor_hashes = min_hashes.take(
        row_offsets + (source_buckets.take(permutation, axis=1) & (_NUM_ANCHORS - 1))
    )
    return (anchor_hashes & 0xFFFFFFFF).astype(np.int64)


def _window_widths(lengths: np.ndarray) -> np.ndarray:
    """Return the window width per line and block.

    Each block widens at different line lengths, so lines of similar length share most widths.
    """
    widths = 1.5 * np.log2(lengths + 1)[:, None] - 2.5 + np.arange(BLOCKS) / BLOCKS
    return widths.astype(np.int64).clip(_NARROWEST, _WIDEST)


def _separate_overlapping_windows(
    anchors: np.ndarray, widths: np.ndarray, circular_lengths: np.ndarray
) -> np.ndarray:
    """Move a block's second window after its first if they overlap, as overlap adds little information."""
    first_starts, second_starts = np.hsplit(anchors, 2)
    gap = np.abs(first_starts - second_starts)
    first_ends = first_starts + widths
    overlaps = np.minimum(gap, circular_lengths - gap) < widths
    first_ends -= circular_lengths * (first_ends >= circular_lengths)
    return np.hstack([first_starts, np.where(overlaps, first_ends, second_starts)])


def _hash_windows(
    code_points: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each window."""
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.multiply(
        code_points, _powers(_HASH_MULTIPLIER, len(code_points)), out=prefix_sums[1:]
    )
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = _powers(_HASH_MULTIPLIER_INVERSE, len(code_points))
    return (
        prefix_sums.take(starts + widths) - prefix_sums.take(starts)
    ) * inverse_powers.take(starts)


def _powers(base: np.uint64, size: int) -> np.ndarray:
    cached_powers = _precomputed_powers(base)
    return (
        cached_powers[:size]
        if size <= len(cached_powers)
        else np.cumprod(np.broadcast_to(base, size))
    )


@cache
def _precomputed_powers(base: np.uint64) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, 2**18))
