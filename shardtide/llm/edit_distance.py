"""Line similarity checks based on normalised Levenshtein distance."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import compress, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shardtide.llm.batches import splitmix64_mix

_ANCHOR_LENGTH = 12
_NGRAM_SIZE = 5
_NGRAM_WEIGHTS = 1021 ** np.arange(_NGRAM_SIZE, dtype=np.int64)
_WORD_BITS = 64
# Below this many pairs, comparing them individually is faster than vectorising.
_MIN_BATCH_PAIRS = 16
# For lines at least this long, it is worth checking cheap distance bounds first.
_LONG_LINE_THRESHOLD = 1024
# Size limits per batch: input characters, and 64-bit words in the match bitmask table.
_BATCH_CHARS = 2**19
_TABLE_WORDS = 2**22
# A segment's characters, each truncated to one byte, pack into a 32-bit integer.
_SEGMENT_LENGTH = 4
_SEGMENT_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Line length limit and batch size for the segment filter, both in characters.
_MAX_SEARCH_LENGTH = 2**12
_SEARCH_BATCH_CHARS = 2**17
# Greedy alignment compares `_STRIDE` characters at a time. After a mismatch, it searches the next
# `_AHEAD` positions for `_FOOTHOLD` matching characters and resumes from there.
_STRIDE, _FOOTHOLD, _AHEAD = 96, 6, 32
_GREEDY_BATCH_CHARS = 2**21

# (pair index, longer line, shorter line, maximum allowed edits)
_Pair = tuple[int, str, str, int]


def edit_similar(one: str, other: str, threshold: Fraction) -> bool:
    """Return whether 1 - Levenshtein distance / length of the longer line is at least `threshold`."""
    allowed = int((1 - threshold) * max(len(one), len(other)))
    if abs(len(one) - len(other)) > allowed:
        return False
    return _pair_within(one, other, allowed)


def _pair_within(one: str, other: str, allowed: int) -> bool:
    if _edit_distance_upper_bound(one, other) <= allowed:
        return True
    return (
        _passes_ngram_filter(one, other, allowed) and levenshtein(one, other) <= allowed
    )


def edit_similar_pairs(
    pairs: Sequence[tuple[str, str]], threshold: Fraction
) -> np.ndarray:
    """Evaluate `edit_similar` for each pair, batching pairs of similar length."""
    numerator, denominator = (1 - threshold).as_integer_ratio()
    candidates = []
    for index, (long, short) in enumerate(pairs):
        if len(long) < len(short):
            long, short = short, long
        allowed = len(long) * numerator // denominator
        if len(long) - len(short) <= allowed:
            candidates.append((index, long, short, allowed))

    candidates = _filter_pairs(candidates, _passes_segment_filter, _SEARCH_BATCH_CHARS)
    is_similar, undecided = np.zeros(len(pairs), bool), []
    is_similar[_find_greedy_matches(candidates)] = True
    for index, long, short, allowed in candidates:
        if is_similar[index]:
            continue
        if (
            long[:_ANCHOR_LENGTH] == short[:_ANCHOR_LENGTH]
            or long[-_ANCHOR_LENGTH:] == short[-_ANCHOR_LENGTH:]
        ):
            long, short = _strip_common_affixes(long, short)
        if (
            len(long)
            if len(long) < _LONG_LINE_THRESHOLD
            else _edit_distance_upper_bound(long, short)
        ) <= allowed:
            is_similar[index] = True
        elif len(long) < _LONG_LINE_THRESHOLD or _passes_ngram_filter(
            long, short, allowed
        ):
            undecided.append((index, long, short, allowed))
    prefixes = [_truncate_pair(*pair) for pair in undecided]
    prefix_matches = {
        pair[0] for pair in _filter_pairs(prefixes, _within, _BATCH_CHARS)
    }
    undecided = [pair for pair in undecided if pair[0] in prefix_matches]
    is_similar[
        [pair[0] for pair in _filter_pairs(undecided, _within, _BATCH_CHARS)]
    ] = True
    return is_similar


def _truncate_pair(number: int, long: str, short: str, allowed: int) -> _Pair:
    """Truncate a pair to prefixes long enough for unrelated lines to exceed `allowed` edits.

    Removing the same number of trailing characters from both lines never increases their distance.
    """
    prefix_length = 7 * allowed // 4 + _SEGMENT_LENGTH
    return (
        number,
        long[: prefix_length + len(long) - len(short)],
        short[:prefix_length],
        allowed,
    )


def _filter_pairs(
    pairs: list[_Pair], predicate: Callable[..., np.ndarray], batch_chars: int
) -> list[_Pair]:
    """Filter pairs by `predicate`, in length-bucketed batches of about `batch_chars` characters."""
    length_buckets, matches = defaultdict(list), []
    for pair in sorted(pairs, key=lambda pair: len(pair[1])):
        length_buckets[len(pair[1]).bit_length()].append(pair)
    for length_bits, bucket in length_buckets.items():
        batch_size = max(batch_chars >> length_bits, 1)
        for start in range(0, len(bucket), batch_size):
            batch = bucket[start : start + batch_size]
            _, longs, shorts, allowed = zip(*batch)
            matches += compress(
                batch, predicate(longs, shorts, np.array(allowed)).tolist()
            )
    return matches


def _passes_segment_filter(
    longs: Sequence[str], shorts: Sequence[str], allowed: np.ndarray
) -> np.ndarray:
    """Check a distance lower bound, returning False only for pairs that exceed `allowed` edits.

    The longer line is split into segments. Each costs at least one edit unless it also occurs in
    the shorter line, within the maximum shift that the allowed edits can cause.
    """
    lengths = np.fromiter(map(len, longs), np.int64, len(longs))
    if lengths.max() >= _MAX_SEARCH_LENGTH:
        return np.ones(len(longs), bool)
    length_diff = lengths - np.fromiter(map(len, shorts), np.int64, len(shorts))
    max_left = int((allowed + length_diff).max()) // 2
    max_right = int((allowed - length_diff).max()) // 2
    num_segments = int(lengths.max()) // _SEGMENT_LENGTH + 1
    segment_hashes = _hash_segments(
        _to_padded_bytes(longs, num_segments * _SEGMENT_LENGTH)
    )
    search_buffer = (
        bytes(max_left)
        + _to_padded_bytes(shorts, num_segments * _SEGMENT_LENGTH)
        + bytes(max_right + _SEGMENT_LENGTH)
    )
    hashes_by_offset = [
        _hash_segments(search_buffer[offset:]) for offset in range(_SEGMENT_LENGTH)
    ]

    is_missing = (
        np.arange(num_segments) < (lengths // _SEGMENT_LENGTH)[:, None]
    ).ravel()
    for shift in range(max_left + max_right + 1):
        is_missing &= (
            segment_hashes
            != hashes_by_offset[shift % _SEGMENT_LENGTH][shift // _SEGMENT_LENGTH :][
                : len(segment_hashes)
            ]
        )
    return np.count_nonzero(is_missing.reshape(-1, num_segments), axis=1) <= allowed


def _to_padded_bytes(lines: Sequence[str], width: int) -> bytes:
    """Pad lines to `width` and truncate each character to one byte. Equal characters stay equal."""
    return _to_padded_code_points(lines, width).astype(np.uint8).tobytes()


def _hash_segments(buffer: bytes) -> np.ndarray:
    segments = np.frombuffer(buffer, "<u4", len(buffer) // _SEGMENT_LENGTH)
    return (segments * _SEGMENT_HASH_MULTIPLIER >> 16).astype(np.uint16)


def _find_greedy_matches(pairs: list[_Pair]) -> list[int]:
    """Return the indices of pairs that greedy alignment proves similar (most near-duplicates)."""
    cumulative_chars = np.cumsum([len(pair[1]) + _STRIDE for pair in pairs])
    _, batch_starts = np.unique(
        cumulative_chars // _GREEDY_BATCH_CHARS, return_index=True
    )
    matches = []
    for start, end in pairwise([*batch_starts, len(pairs)]):
        indices, longs, shorts, allowed = zip(*pairs[start:end])
        matches += compress(
            indices,
            _is_within_greedy_distance(longs, shorts, np.array(allowed)).tolist(),
        )
    return matches


def _is_within_greedy_distance(
    longs: Sequence[str], shorts: Sequence[str], allowed: np.ndarray
) -> np.ndarray:
    """Check a greedy distance upper bound, returning True only for pairs within `allowed` edits.

    Matching runs cost nothing, and each gap between them counts as a full replacement.
    """
    lines = [*longs, *shorts]
    code_points = np.frombuffer(
        "".join([*lines, " " * _STRIDE]).encode("utf-32-le"), "<u4"
    )
    windows = sliding_window_view(code_points, _STRIDE)
    packed_ngrams = sliding_window_view(code_points.astype(np.uint8), 8).view("<u8")[
        :, 0
    ]
    lookahead = sliding_window_view(packed_ngrams, _AHEAD)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines)).reshape(2, -1)
    ends = np.cumsum(lengths).reshape(2, -1)
    positions, pair_indices, is_within = (
        ends - lengths,
        np.arange(len(longs)),
        np.zeros(len(longs), bool),
    )
    while len(pair_indices):
        mismatches = np.not_equal(*windows[positions])
        has_mismatch = mismatches.any(axis=1)
        match_lengths = np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE)
        positions += np.minimum(match_lengths, (ends - positions).min(axis=0))
        is_done = (ends - positions).max(axis=0) <= allowed
        is_within[pair_indices[is_done]] = True

        offsets = np.zeros_like(positions)
        offsets[:, has_mismatch] = _find_resync_offsets(
            lookahead[positions[:, has_mismatch]]
        )
        positions, allowed = positions + offsets, allowed - offsets.max(axis=0)
        active = np.flatnonzero(
            ~is_done & (allowed >= 0) & (positions < ends).all(axis=0)
        )
        positions, ends, pair_indices, allowed = (
            array[..., active] for array in (positions, ends, pair_indices, allowed)
        )
    return is_within


def _find_resync_offsets(lookahead: np.ndarray) -> np.ndarray:
    """Return the offsets that realign each pair, given a packed 8-gram per upcoming position."""
    long_hashes, short_hashes = (
        splitmix64_mix(lookahead << 8 * (8 - _FOOTHOLD)) >> 32
    ).astype(np.uint32)
    matches = (long_hashes[:, :, None] == short_hashes[:, None, :]).reshape(
        -1, _AHEAD**2
    )
    matches[:, 0], matches[:, -1] = False, True
    return np.array(np.divmod(matches.argmax(axis=1), _AHEAD))


def _within(
    longs: Sequence[str], shorts: Sequence[str], allowed: np.ndarray
) -> np.ndarray:
    """Return whether each pair is within `allowed` edits. Assumes length difference <= `allowed`."""
    if len(longs) < _MIN_BATCH_PAIRS:
        pairs = zip(longs, shorts, allowed.tolist())
        return np.array([_pair_within(*pair) for pair in pairs], bool)
    length_diff = np.array(
        [len(long) - len(short) for long, short in zip(longs, shorts)]
    )
    # Both lines of a pair get identical padding, so their distance is unchanged.
    width = max(map(len, shorts))
    num_words = -(-(width + int(length_diff.max())) // _WORD_BITS)
    rows = _to_padded_code_points(longs, num_words * _WORD_BITS)
    columns = _to_padded_code_points(shorts, width)
    is_used = np.zeros(max(rows.max(), columns.max()) + 1, bool)
    is_used[columns] = True
    codes = np.cumsum(is_used) * is_used
    alphabet_size = np.count_nonzero(is_used) + 1
    if num_words * len(longs) * alphabet_size > _TABLE_WORDS:
        halves = slice(len(longs) // 2), slice(len(longs) // 2, None)
        return np.concatenate(
            [_within(longs[h], shorts[h], allowed[h]) for h in halves]
        )
    band = (
        int((allowed + length_diff).max()) // 2 + 1,
        int((allowed - length_diff).max()) // 2 + 1,
    )
    vertical_pos, vertical_neg = _compute_last_column_deltas(
        codes.take(rows.T), codes.take(columns.T), alphabet_size, *band
    )
    used_bits = (width + length_diff - _WORD_BITS * np.arange(num_words)[:, None]).clip(
        0, _WORD_BITS
    )
    masks = np.array([2**bits - 1 for bits in range(_WORD_BITS + 1)], np.uint64)[
        used_bits
    ]
    deltas = np.bitwise_count(vertical_pos & masks).astype(np.int64) - np.bitwise_count(
        vertical_neg & masks
    )
    return width + deltas.sum(axis=0) <= allowed


def _to_padded_code_points(lines: Sequence[str], width: int) -> np.ndarray:
    return np.array(lines, f"<U{width}").view("<u4").reshape(len(lines), width)


def _compute_last_column_deltas(
    rows: np.ndarray,
    columns: np.ndarray,
    alphabet_size: int,
    band_below: int,
    band_above: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the final vertical delta bit vectors of `levenshtein`, per 64-row word and pair.

    Each word lags one column behind the previous word, whose carry it consumes, so all words
    advance in a single step. Only a band around the diagonal is computed, so a distance is
    overestimated only if all of its optimal alignments leave the band.
    """
    num_words = len(rows) // _WORD_BITS
    num_pairs = rows.shape[1]
    table_offsets = (
        np.arange(num_words * num_pairs).reshape(num_words, num_pairs) * alphabet_size
    )
    match_masks = np.zeros(num_words * num_pairs * alphabet_size, np.uint64)
    for bit in range(_WORD_BITS):
        match_masks[table_offsets + rows[bit::_WORD_BITS]] |= np.uint64(1 << bit)

    word_indices = np.arange(num_words)
    steps = np.arange(len(columns) + num_words - 1)
    start_steps = np.maximum(word_indices * _WORD_BITS - band_below, 0) + word_indices
    end_steps = (
        np.minimum((word_indices + 1) * _WORD_BITS + band_above, len(columns))
        + word_indices
    )
    active_ranges = zip(
        *(
            bounds.searchsorted(steps, "right").tolist()
            for bounds in (end_steps, start_steps)
        )
    )
    vertical_pos = np.full(table_offsets.shape, 2**_WORD_BITS - 1, np.uint64)
    vertical_neg = np.zeros(table_offsets.shape, np.uint64)
    carry_pos = np.ones((num_words + 1, num_pairs), np.uint64)
    carry_neg = np.zeros((num_words + 1, num_pairs), np.uint64)
    one = np.array(1, np.uint64)
    top_bit = np.array(_WORD_BITS - 1, np.uint64)
    for step, (start, stop) in enumerate(active_ranges):
        active = slice(start, stop)
        active_pos = vertical_pos[active]
        active_neg = vertical_neg[active]
        matches = match_masks.take(
            table_offsets[active] + columns[step - stop + 1 : step - start + 1][::-1]
        )
        matches |= carry_neg[active]
        diagonal_zero = (
            ((matches & active_pos) + active_pos) ^ active_pos | matches | active_neg
        )
        horizontal_pos = active_neg | ~(diagonal_zero | active_pos)
        horizontal_neg = diagonal_zero & active_pos
        shifted_pos = horizontal_pos << one | carry_pos[active]
        shifted_neg = horizontal_neg << one | carry_neg[active]
        np.right_shift(horizontal_pos, top_bit, out=carry_pos[start + 1 : stop + 1])
        np.right_shift(horizontal_neg, top_bit, out=carry_neg[start + 1 : stop + 1])
        carry_pos[start], carry_neg[start] = 1, 0
        np.bitwise_or(shifted_neg, ~(diagonal_zero | shifted_pos), out=active_pos)
        np.bitwise_and(diagonal_zero, shifted_pos, out=active_neg)
    return vertical_pos, vertical_neg


def levenshtein(one: str, other: str) -> int:
    """Compute the edit distance using the bit-parallel algorithm of Myers (1999)."""
    one, other = _strip_common_affixes(one, other)
    match_masks: dict[str, int] = {}
    for position, character in enumerate(one):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(one)) - 1
    vertical_pos, vertical_neg = full_mask, 0
    for character in other:
        matches = match_masks.get(character, 0)
        diagonal_zero = (
            ((matches & vertical_pos) + vertical_pos) ^ vertical_pos
            | matches
            | vertical_neg
        )
        horizontal_pos = (
            vertical_neg | full_mask ^ (diagonal_zero | vertical_pos)
        ) << 1 | 1
        horizontal_neg = (diagonal_zero & vertical_pos) << 1
        vertical_pos = (
            horizontal_neg | full_mask ^ (diagonal_zero | horizontal_pos)
        ) & full_mask
        vertical_neg = diagonal_zero & horizontal_pos & full_mask
    return len(other) + vertical_pos.bit_count() - vertical_neg.bit_count()


def _passes_ngram_filter(one: str, other: str, allowed: int) -> bool:
    """Count shared n-grams, returning False only if the distance exceeds `allowed`.

    The bound holds because each edit changes at most `_NGRAM_SIZE` n-grams.
    """
    min_shared = max(len(one), len(other)) + 1 - _NGRAM_SIZE * (allowed + 1)
    if min_shared <= 0:
        return True
    hashes = _sorted_ngram_hashes(one)
    other_hashes = _sorted_ngram_hashes(other)
    duplicate_ranks = np.arange(len(hashes)) - hashes.searchsorted(hashes)
    aligned_hashes = other_hashes.take(
        other_hashes.searchsorted(hashes) + duplicate_ranks, mode="clip"
    )
    return int(np.count_nonzero(aligned_hashes == hashes)) >= min_shared


def _sorted_ngram_hashes(line: str) -> np.ndarray:
    return np.sort(
        np.correlate(np.frombuffer(line.encode("utf-32-le"), "<u4"), _NGRAM_WEIGHTS)
    )


def _edit_distance_upper_bound(one: str, other: str) -> int:
    """Return a heuristic alignment's cost, so most similar lines skip the quadratic exact algorithm."""
    one, other = _strip_common_affixes(one, other)
    search_radius = abs(len(one) - len(other)) + 4 * _ANCHOR_LENGTH
    for split_index in (len(one) // 2, len(one) // 3, 2 * len(one) // 3):
        anchor = one[split_index : split_index + _ANCHOR_LENGTH]
        match_index = other.find(
            anchor, max(split_index - search_radius, 0), split_index + search_radius
        )
        if len(anchor) == _ANCHOR_LENGTH and match_index >= 0:
            return _edit_distance_upper_bound(
                one[:split_index], other[:match_index]
            ) + _edit_distance_upper_bound(one[split_index:], other[match_index:])
    return max(len(one), len(other))


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    for _ in ("start", "end"):
        low, high = 0, min(len(one), len(other))
        while low < high:
            middle = (low + high + 1) // 2
            if one.startswith(other[low:middle], low):
                low = middle
            else:
                high = middle - 1
        one, other = one[low:][::-1], other[low:][::-1]
    return one, other
