"""Find items that share an LSH band without exploding to one row per item and band.

Most buckets have a single member. Entries are therefore grouped by band and value range into
*parts* and shuffled as packed arrays, and only buckets with multiple members become rows.
"""

from functools import partial
from itertools import islice, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardtide.llm.batches import (
    Batches,
    byte_lengths,
    byte_matrix,
    concat_bytes,
    map_batches,
    run_starts,
    align_batches_by_key,
)
from shardtide.llm.documents import shuffle_partitions

PACKED_BAND_BYTES = 4
# A large bucket is split across tasks, with at least this many members in each split.
MIN_BUCKET_SPLIT_SIZE = 16

# Viewed as a uint64, an entry sorts by its value. Node IDs in one array share their high bits.
_ENTRY_DTYPE = np.dtype([("weight", "<u2"), ("low", "<u2"), ("value", "<u4")])
_LOW_BITS = 16
_MAX_WEIGHT = 2**16 - 1
_ENTRIES_PER_PART = 2**19
# Smaller parts would be shuffled as arrays of only a few entries, which are no cheaper than rows.
_MIN_PART_SIZE = 2**17
_PARTS_PER_PARTITION = 8
_BATCHES_PACKED_TOGETHER = 8


def find_shared_buckets(items: DataFrame, bands: int) -> DataFrame:
    """Return the `band`, `value`, `nodes` and `weights` of each bucket with multiple members.

    `items` must have a `node`, a `weight` and a `signature` that starts with the bands. In each
    output row, `nodes` is sorted ascending and `total` is the sum of `weights`. A row with fewer
    than `MIN_BUCKET_SPLIT_SIZE` nodes is always a complete bucket.
    """
    num_items = items.count()
    ranges_for_balance = ceil(shuffle_partitions(items) * _PARTS_PER_PARTITION / bands)
    ranges = max(
        ceil(num_items / _ENTRIES_PER_PART),
        min(ranges_for_balance, num_items // _MIN_PART_SIZE),
        1,
    )
    pack = partial(_pack_batches, bands=bands, ranges=ranges)
    parts = map_batches(items, pack, "part long, high long, entries binary")
    return map_batches(
        parts.repartition("part").sortWithinPartitions("part"),
        partial(_find_shared_in_batches, bands=bands),
        "band int, value long, nodes array<long>, weights array<int>, total long",
    )


def _pack_batches(batches: Batches, bands: int, ranges: int) -> Batches:
    batches = iter(batches)
    while batch_group := list(islice(batches, _BATCHES_PACKED_TOGETHER)):
        items = pa.concat_batches(batch_group)
        starts = run_starts(items["node"].to_numpy() >> _LOW_BITS)
        for start, end in pairwise([*starts, len(items)]):
            yield from _pack_node_range(items[start:end], bands, ranges)


def _pack_node_range(items: pa.RecordBatch, bands: int, ranges: int) -> Batches:
    values = byte_matrix(items["signature"]).view("<u4")
    nodes = items["node"].to_numpy()
    entries = np.empty(len(items), _ENTRY_DTYPE)
    entries["low"], entries["weight"] = nodes, items["weight"].to_numpy().clip(
        max=_MAX_WEIGHT
    )
    overflow_range_id = ranges + int(nodes[0]) % (2**31 - 1)
    for band in range(bands):
        entries["value"] = values[:, band]
        sorted_entries = np.sort(entries.view("<u8"))
        sorted_values = (sorted_entries >> 32).view(np.int64)
        range_ids = sorted_values * ranges >> 32
        range_ids[_is_in_large_bucket(sorted_values)] = overflow_range_id
        order = np.argsort(range_ids, kind="stable")
        starts = run_starts(range_ids[order])
        yield pa.record_batch(
            {
                "part": range_ids[order[starts]] * bands + band,
                "high": np.full(len(starts), nodes[0] >> _LOW_BITS),
                "entries": [
                    part.tobytes()
                    for part in np.split(sorted_entries.take(order), starts[1:])
                ],
            }
        )


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted values and their original indices. A packed sort is faster than `argsort`."""
    packed = np.empty((len(values), 2), "<u4")
    packed[:, 0], packed[:, 1] = np.arange(len(values), dtype=np.uint32), values
    packed.view("<u8").ravel().sort()
    return packed[:, 1], packed[:, 0]


def _is_in_large_bucket(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the overflow entries in runs of equal values large enough to split."""
    starts = run_starts(sorted_values)
    sizes = np.diff(starts, append=len(sorted_values))
    is_large = sizes >= 2 * MIN_BUCKET_SPLIT_SIZE
    is_overflow = np.zeros(len(sorted_values), bool)
    for start, size in zip(starts[is_large], sizes[is_large]):
        is_overflow[start + MIN_BUCKET_SPLIT_SIZE : start + size] = True
    return is_overflow


def _find_shared_in_batches(batches: Batches, bands: int) -> Batches:
    for batch in align_batches_by_key(batches, "part"):
        parts = batch["part"].to_numpy()
        starts = run_starts(parts)
        for start, end in zip(starts, [*starts[1:], len(parts)]):
            yield _find_shared_in_part(batch[start:end], parts[start] % bands)


def _find_shared_in_part(part: pa.RecordBatch, band: int) -> pa.RecordBatch:
    entries = concat_bytes(part["entries"]).view(_ENTRY_DTYPE)
    ends = np.cumsum(byte_lengths(part["entries"])) // _ENTRY_DTYPE.itemsize
    values, order = _sort_with_indices(entries["value"])
    is_duplicate = np.concatenate([[False], values[1:] == values[:-1], [False]])
    shared_indices = order[is_duplicate[:-1] | is_duplicate[1:]]
    members = entries.take(shared_indices)
    high_bits = part["high"].to_numpy()[ends.searchsorted(shared_indices, "right")]
    nodes = high_bits << _LOW_BITS | members["low"]
    order = np.lexsort([nodes, members["value"]])
    members = members.take(order)
    nodes = nodes.take(order)
    starts = run_starts(members["value"])
    offsets = np.append(starts, len(members)).astype(np.int32)
    return pa.record_batch(
        {
            "band": np.full(len(starts), band, np.int32),
            "value": members["value"][starts].astype(np.int64),
            "nodes": pa.ListArray.from_arrays(offsets, nodes),
            "weights": pa.ListArray.from_arrays(
                offsets, members["weight"].astype(np.int32)
            ),
            "total": np.add.reduceat(members["weight"].astype(np.int64), starts),
        }
    )
