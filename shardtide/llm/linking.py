"""Cluster similar items using LSH banding followed by exact verification of their contents.

The clusters match those of an all-pairs comparison within each bucket, but candidate pairs are
never materialized as rows. Bucket members are compared in *tiles*, blocks of bounded size. The
first pass screens signatures. The second loads the contents of the remaining candidates, verifies
them, and emits only the links that merge two components.

A bucket too large for one tile is split into overlapping slices, which connects a large cluster of
near duplicates in linear time. Only if the bucket still has multiple components are the members
outside its largest component compared with all other members, again tile by tile.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.llm.batches import (
    Batches,
    as_bytes,
    byte_matrix,
    split_batches_by_size,
    map_batches,
    align_batches_by_key,
)
from shardtide.llm.components import connected_components
from shardtide.llm.packed_buckets import (
    MIN_BUCKET_SPLIT_SIZE,
    PACKED_BAND_BYTES,
    find_shared_buckets,
)
from shardtide.operators.skew import join_skewed
from shardtide.scratch import materialize

SLICE_SETTING = "spark.shardtide.itemsPerSlice"
_ITEMS_PER_SLICE = 256
# An item gains one unit of weight per this many bytes, which bounds the memory used by a tile.
_BYTES_PER_ITEM = 8192
# One in this many members is also assigned to a second slice.
_OVERLAP = 8
# The low bits of a bucket ID hold its band index.
MAX_BANDS = 256
# Target batch sizes, in bytes and in pairs, for batched comparisons.
_BATCH_BYTES = 2**23
_BATCH_PAIRS = 2**16

_TILE_ASSIGNMENT_COLUMNS = ["tile", "band", "side", "node", "component"]

ContentLoader = Callable[[DataFrame], DataFrame]
Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SimilarityCriteria:
    """Criteria for linking two items: they must share a band and pass `screen` and `confirm`.

    Attributes:
        bands: Number of equal-width bands at the start of a signature.
        band_bytes: Band width in bytes. Extra segments of this width may follow, for `screen` only.
        screen: Takes two byte matrices, one signature per row, and returns a mask of likely matches.
        prepare: Converts an item's content into the input for `confirm`.
        confirm: Exact similarity test on two prepared contents.
        screen_reads_bands: If False, `screen` receives only the bytes after the bands.
        confirm_many: Optional batched `confirm`, for when that is faster than testing each pair.
    """

    bands: int
    band_bytes: int
    screen: Callable[[np.ndarray, np.ndarray], np.ndarray]
    prepare: Callable[[bytes], Any]
    confirm: Callable[[Any, Any], bool]
    screen_reads_bands: bool = True
    confirm_many: Callable[[list[tuple[Any, Any]]], np.ndarray] | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.bands <= MAX_BANDS or self.band_bytes < 1:
            raise ValueError(
                f"there must be 1 to {MAX_BANDS} bands, and none may be empty"
            )


def cluster_similar_items(
    items: DataFrame, load_contents: ContentLoader, likeness: SimilarityCriteria
) -> DataFrame:
    """Add a `component` column identifying each item's connected component.

    Also adds `is_linked`, which is true if the item is linked to at least one other item.

    Args:
        items: Distinct items with a `signature` and their content size in `n_bytes`.
        load_contents: Takes a subset of `items` with `node` IDs and returns `node` and `content`.
        likeness: Criteria for linking two items.
    """
    items = materialise_with_node_ids(items)
    linked = find_linked_nodes(items, load_contents, likeness).select(
        "node", "component"
    )
    return _with_components(items, linked).drop("node")


def materialise_with_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique `node` ID to each row and materialize the result to keep the IDs stable."""
    return materialize(df.withColumn("node", F.monotonically_increasing_id()))


def find_linked_nodes(
    items: DataFrame, load_contents: ContentLoader, likeness: SimilarityCriteria
) -> DataFrame:
    """Cluster the output of `materialise_with_node_ids`; return linked rows without signatures."""
    capacity = int(items.sparkSession.conf.get(SLICE_SETTING, str(_ITEMS_PER_SLICE)))
    find_members = (
        _packed_members if likeness.band_bytes == PACKED_BAND_BYTES else _hashed_members
    )
    members = _attach_signatures(
        find_members(items, likeness, capacity), items, likeness
    )
    screened = _screen_candidates(_assign_intra_slice_tiles(members), likeness)
    sliced_members = screened.filter(F.isnotnull("bucket")).select(
        "bucket", "node", "weight", "signature"
    )

    # Loading contents scans all texts, so load once and reuse for both rounds of comparison.
    candidates = materialize(
        items.drop("signature").join(screened, "node", "left_semi")
    )
    contents = materialize(load_contents(candidates).select("node", "content"))
    components = connected_components(_find_links(screened, contents, likeness))

    sliced_members = _with_components(sliced_members, components)
    unresolved_buckets = materialize(
        _find_multi_component_buckets(sliced_members, capacity)
    )
    if not unresolved_buckets.isEmpty():
        screened = _screen_candidates(
            _assign_cross_slice_tiles(sliced_members, unresolved_buckets), likeness
        )
        components = _merge_components(
            components, connected_components(_find_links(screened, contents, likeness))
        )
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    return materialize(candidates.join(components.union(roots), "node"))


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply `merges`, whose nodes are existing component IDs or previously unlinked nodes."""
    relabeled = join_skewed(
        components, merges.toDF("component", "merged"), ["component"], "left"
    )
    relabeled = relabeled.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return materialize(relabeled.union(merges))


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumns(
        {
            "is_linked": F.col("component").isNotNull(),
            "component": F.coalesce("component", "node"),
        }
    )


def _attach_signatures(
    members: DataFrame, items: DataFrame, likeness: SimilarityCriteria
) -> DataFrame:
    """Add each member's `signature`, zeroing bands its tile does not read to save disk space."""
    with_signatures = members.join(items.select("node", "signature"), "node")
    if likeness.screen_reads_bands:
        return with_signatures
    unused_start = (_band_index() + 1) * likeness.band_bytes + 1
    zero_bytes = F.substr(
        F.lit(bytes(likeness.bands * likeness.band_bytes)), unused_start
    )
    return with_signatures.withColumn(
        "signature", F.overlay("signature", zero_bytes, unused_start)
    )


def _band_index() -> Column:
    return F.pmod("bucket", F.lit(MAX_BANDS)).cast("int")


def _weight(capacity: int) -> Column:
    weight = F.least(F.floor(F.col("n_bytes") / _BYTES_PER_ITEM) + 1, F.lit(capacity))
    return weight.cast("int").alias("weight")


def _packed_members(
    items: DataFrame, likeness: SimilarityCriteria, capacity: int
) -> DataFrame:
    """Like `_hashed_members`, for bands narrow enough to use directly as bucket keys.

    Near duplicates collide in many bands. Small buckets with identical members are deduplicated to
    the lowest band, since a pair is only compared in its first matching band.
    """
    buckets = find_shared_buckets(
        items.select("node", _weight(capacity), "signature"), likeness.bands
    )
    buckets = materialize(
        buckets.select(
            (F.col("value") * MAX_BANDS + F.col("band")).alias("bucket"),
            "nodes",
            # Store weights only if some member has a weight above 1, which is rare.
            F.when(F.col("total") > F.size("nodes"), F.col("weights")).alias("weights"),
            "total",
            (
                (F.size("nodes") < MIN_BUCKET_SPLIT_SIZE) & (F.col("total") <= capacity)
            ).alias("is_small"),
        )
    )
    small = buckets.filter("is_small").groupBy("nodes", "weights")
    small = small.agg(
        F.min_by("bucket", _band_index()).alias("bucket"), F.lit(1).alias("slices")
    )
    large = buckets.filter(~F.col("is_small")).drop("is_small")
    slice_counts = large.groupBy("bucket").agg(
        F.ceil(F.sum("total") / capacity).alias("slices")
    )
    combined = small.unionByName(
        join_skewed(large.drop("total"), slice_counts, ["bucket"])
    )
    members = combined.select("*", F.posexplode("nodes").alias("place", "node"))
    weight = F.coalesce(F.get("weights", "place"), F.lit(1))
    return members.select("bucket", "node", weight.alias("weight"), "slices")


def _hashed_members(
    items: DataFrame, likeness: SimilarityCriteria, capacity: int
) -> DataFrame:
    """Return `bucket`, `node`, `weight` and `slices` for each member of a multi-member bucket."""
    width = likeness.band_bytes
    banded = items.withColumn("band", F.explode(F.lit(list(range(likeness.bands)))))
    band_hash = F.xxhash64(
        F.col("signature").substr(F.col("band") * width + 1, F.lit(width))
    )
    bucket = band_hash.bitwiseAND(-MAX_BANDS) + F.col("band")
    members = banded.select(bucket.alias("bucket"), "node", _weight(capacity))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.ceil(F.sum("weight") / capacity).alias("slices"),
        )
        .filter(F.col("members") > 1)
        .drop("members")
    )
    return materialize(
        members.join(materialize(shared_buckets).hint("shuffle_hash"), "bucket")
    )


def _slice(num_slices: Column | str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("bucket", "node", F.lit(seed)), num_slices)


def _tile_assignment_columns(
    row: Column, column: Column, side: Column, component: str
) -> list[Column]:
    """Build a tile assignment. Members are compared with the opposite `side`, or all if it is 0."""
    values = [
        F.xxhash64("bucket", row, column),
        _band_index(),
        side,
        F.col("node"),
        F.col(component),
    ]
    return [
        *(value.alias(name) for name, value in zip(_TILE_ASSIGNMENT_COLUMNS, values)),
        F.col("signature"),
    ]


def _assign_intra_slice_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per slice. Only primary assignments in multi-slice buckets keep `bucket`."""
    primary, secondary = F.col("own"), F.col("second")
    assigned = (
        members.withColumn("own", _slice("slices"))
        .withColumn(
            "second", F.when(_slice(F.lit(_OVERLAP), 1) == 0, _slice("slices", 2))
        )
        .withColumn(
            "both",
            F.when(primary != secondary, F.array(primary, secondary)).otherwise(
                F.array(primary)
            ),
        )
        .withColumn("slice", F.explode("both"))
    )
    return assigned.select(
        *_tile_assignment_columns(
            F.col("slice"), F.col("slice"), F.lit(0), component="node"
        ),
        F.when(
            (F.col("slices") > 1) & (F.col("slice") == primary), F.col("bucket")
        ).alias("bucket"),
        "weight",
    )


def _find_multi_component_buckets(members: DataFrame, capacity: int) -> DataFrame:
    """Return multi-component buckets with slice counts outside and inside the largest component."""
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max_by("component", "weight").alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / capacity).alias("outside"),
        F.ceil(F.max("weight") / capacity).alias("inside"),
    )
    return buckets.filter(F.col("outside") > 0)


def _assign_cross_slice_tiles(
    members: DataFrame, unresolved_buckets: DataFrame
) -> DataFrame:
    """Assign a tile to each pair of a bucket's slices, unless both are in its largest component."""
    in_largest = F.col("component") == F.col("largest")
    outside_slices = F.col("outside")
    num_paired_slices = F.when(in_largest, outside_slices).otherwise(
        outside_slices + F.col("inside")
    )
    assigned = join_skewed(members, unresolved_buckets, ["bucket"]).select(
        "*",
        F.when(in_largest, outside_slices + _slice("inside"))
        .otherwise(_slice("outside"))
        .alias("own"),
        F.explode(F.sequence(F.lit(0), num_paired_slices - 1)).alias("other"),
    )
    side = F.sign(F.col("own") - F.col("other")).cast("int")
    row = F.least("own", "other")
    column = F.greatest("own", "other")
    return assigned.select(
        *_tile_assignment_columns(row, column, side, component="component")
    )


def _screen_candidates(
    assignments: DataFrame, likeness: SimilarityCriteria
) -> DataFrame:
    """Set `is_suspect` on members whose signature has a candidate match in the same tile.

    Other rows are kept only if `bucket` is set, since the cross-slice round may still need them.
    """
    schema = f"{assignments.schema.toDDL()}, is_suspect boolean"
    return materialize(
        _map_tiles(assignments, partial(_screen_batches, likeness=likeness), schema)
    )


def _find_links(
    screened: DataFrame, contents: DataFrame, likeness: SimilarityCriteria
) -> DataFrame:
    """Return enough links to connect the components of every verified pair in each tile."""
    candidates = (
        screened.filter("is_suspect")
        .select(*_TILE_ASSIGNMENT_COLUMNS, "signature")
        .join(contents, "node")
    )
    return _map_tiles(
        candidates, partial(_confirm_batches, likeness=likeness), "one long, other long"
    )


def _map_tiles(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    return map_batches(
        df.repartition("tile").sortWithinPartitions("tile"), func, schema
    )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch,
    likeness: SimilarityCriteria,
    should_compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Pairs:
    """Yield row index pairs within each tile that pass `should_compare` and the signature screen.

    A pair is only emitted for its first matching band.
    """
    tile, band, side, _, component = (
        tiles[name].to_numpy() for name in _TILE_ASSIGNMENT_COLUMNS
    )
    signatures = byte_matrix(tiles["signature"])
    width = likeness.band_bytes
    bands = signatures.view(f"u{width}" if width in (1, 2, 4, 8) else f"S{width}")
    screen_offset = 0 if likeness.screen_reads_bands else likeness.bands * width
    screen_bytes = np.ascontiguousarray(signatures[:, screen_offset:])

    def is_first_matching_band(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (bands.take(left, axis=0) == bands.take(right, axis=0)).argmax(
            axis=1
        ) == band[left]

    def passes_screen(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return likeness.screen(
            screen_bytes.take(left, axis=0), screen_bytes.take(right, axis=0)
        )

    predicates_by_cost = (
        (is_first_matching_band, passes_screen)
        if likeness.screen_reads_bands
        else (passes_screen, is_first_matching_band)
    )
    _, first_band = np.unique(bands[:, 0], return_inverse=True)
    remaining_in_tile = tile.searchsorted(tile, "right") - np.arange(len(tiles))
    left = np.arange(len(tiles))
    for offset in count(1):
        left = left[remaining_in_tile[left] > offset]
        if not len(left):
            return
        candidates = left[
            (first_band[left] == first_band[left + offset]) == (band[left] == 0)
        ]
        right = candidates + offset
        is_comparable = (side[candidates] == 0) | (side[candidates] != side[right])
        candidates = candidates[
            is_comparable
            & (component[candidates] != component[right])
            & should_compare(candidates, right)
        ]
        for predicate in predicates_by_cost:
            if len(candidates):
                candidates = candidates[predicate(candidates, candidates + offset)]
        if len(candidates):
            yield candidates, candidates + offset


def _screen_batches(batches: Batches, likeness: SimilarityCriteria) -> Batches:
    for tiles in _coalesce_batches(
        align_batches_by_key(split_batches_by_size(batches, "signature"), "tile")
    ):
        keep_mask = is_candidate = _has_candidate_match(tiles, likeness)
        if "bucket" in tiles.schema.names:
            keep_mask = is_candidate | np.asarray(tiles["bucket"].is_valid())
        yield tiles.append_column("is_suspect", pa.array(is_candidate)).filter(
            keep_mask
        )


def _has_candidate_match(
    tiles: pa.RecordBatch, likeness: SimilarityCriteria
) -> np.ndarray:
    has_match = np.zeros(len(tiles), bool)
    for left, right in _generate_candidate_pairs(
        tiles, likeness, lambda a, b: ~(has_match[a] & has_match[b])
    ):
        has_match[left] = has_match[right] = True
    return has_match


def _confirm_batches(batches: Batches, likeness: SimilarityCriteria) -> Batches:
    aligned_batches = align_batches_by_key(
        split_batches_by_size(batches, "content"), "tile"
    )
    for tiles in (
        _coalesce_batches(aligned_batches) if likeness.confirm_many else aligned_batches
    ):
        yield _confirm_links(tiles, likeness)


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches so that more pairs can be compared at once."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


class _DisjointSets:
    """Union-find over the components of a batch's rows, merged as links are confirmed."""

    def __init__(self, components: np.ndarray) -> None:
        self._components, self._of_row = np.unique(components, return_inverse=True)
        self._parents = np.arange(len(self._components))

    def roots(self, rows: np.ndarray) -> np.ndarray:
        """Return the root of each row's set."""
        while not np.array_equal(
            grandparents := self._parents[self._parents], self._parents
        ):
            self._parents = grandparents
        return self._parents[self._of_row[rows]]

    def may_differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask that is False only for row pairs known to be in the same set."""
        return self._parents[self._of_row[left]] != self._parents[self._of_row[right]]

    def root(self, row: int) -> int:
        """Return the root of a single row's set."""
        current = self._of_row[row]
        parents = self._parents
        while (parent := parents[current]) != current:
            parents[current] = parents[parent]
            current = parents[parent]
        return current

    def join(self, one: int, other: int) -> None:
        """Merge the sets containing the two rows."""
        roots = self.root(one), self.root(other)
        self._parents[max(roots)] = min(roots)

    def links(self) -> pa.RecordBatch:
        """Return a link from each non-root component to the smallest component ID in its set."""
        root_ids = np.empty_like(self._components)
        root_ids[self._of_row] = self._components[
            self.roots(np.arange(len(self._of_row)))
        ]
        is_merged = root_ids != self._components
        return pa.record_batch(
            {"one": self._components[is_merged], "other": root_ids[is_merged]}
        )


def _confirm_links(
    tiles: pa.RecordBatch, likeness: SimilarityCriteria
) -> pa.RecordBatch:
    contents = as_bytes(tiles["content"])
    union_find = _DisjointSets(tiles["component"].to_numpy())
    prepare_row = cache(lambda row: likeness.prepare(contents[row]))
    candidate_pairs = _generate_candidate_pairs(tiles, likeness, union_find.may_differ)
    if likeness.confirm_many:
        for left, right in _schedule_unlinked_pairs(candidate_pairs, union_find):
            pairs = list(
                zip(map(prepare_row, left.tolist()), map(prepare_row, right.tolist()))
            )
            is_match = likeness.confirm_many(pairs)
            for left_row, right_row in zip(
                left[is_match].tolist(), right[is_match].tolist()
            ):
                union_find.join(left_row, right_row)
        return union_find.links()
    for left, right in candidate_pairs:
        for left_row, right_row in zip(left.tolist(), right.tolist()):
            is_unlinked = union_find.root(left_row) != union_find.root(right_row)
            if is_unlinked and likeness.confirm(
                prepare_row(left_row), prepare_row(right_row)
            ):
                union_find.join(left_row, right_row)
    return union_find.links()


def _schedule_unlinked_pairs(pairs: Pairs, union_find: _DisjointSets) -> Pairs:
    """Yield pairs in rounds, skipping those already connected by earlier rounds.

    The quota per set starts at one pair and grows each round, so large clusters need few checks.
    """
    for left, right in _coalesce_pairs(pairs):
        quota = 1
        while len(left):
            left_roots, right_roots = union_find.roots(left), union_find.roots(right)
            left, right, left_roots, right_roots = (
                indices[left_roots != right_roots]
                for indices in (left, right, left_roots, right_roots)
            )
            degrees = np.bincount(np.concatenate([left_roots, right_roots]))
            owners = np.where(
                degrees[left_roots] <= degrees[right_roots], left_roots, right_roots
            )
            order = np.argsort(owners, kind="stable")
            within_quota = (
                np.arange(len(order)) - owners[order].searchsorted(owners[order])
                < quota
            )
            yield left[order[within_quota]], right[order[within_quota]]
            left, right, quota = (
                left[order[~within_quota]],
                right[order[~within_quota]],
                16 * quota,
            )


def _coalesce_pairs(pairs: Pairs) -> Pairs:
    buffer, buffered_pairs = [], 0
    for pair_batch in pairs:
        buffer.append(pair_batch)
        buffered_pairs += len(pair_batch[0])
        if buffered_pairs >= _BATCH_PAIRS:
            yield tuple(np.hstack(buffer))
            buffer, buffered_pairs = [], 0
    if buffer:
        yield tuple(np.hstack(buffer))
