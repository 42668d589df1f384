"""Corpus-wide removal of duplicate and near-duplicate lines.

Each distinct normalised line gets a signature of blocks (see `line_signatures`), and lines that
share a block become candidate pairs. Candidates are verified by edit similarity, and one
occurrence is kept per connected component.
"""

import hashlib
import string
from fractions import Fraction
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardtide.llm.batches import Batches, as_bytes, split_batches_by_size, map_batches
from shardtide.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITE_SPACE,
    join_results,
    key_columns,
    pack_keyed_rows,
    unpack_rows,
    text_or_empty,
)
from shardtide.llm.edit_distance import edit_similar, edit_similar_pairs
from shardtide.llm.line_signatures import (
    BLOCK_BYTES,
    BLOCKS,
    line_signatures,
    may_be_similar,
)
from shardtide.llm.linking import (
    SimilarityCriteria,
    find_linked_nodes,
    materialise_with_node_ids,
)
from shardtide.operators.skew import with_group_totals
from shardtide.scratch import materialize

_CHUNK_BYTES = 2**16
# Approximate size of the per-task line cache. Later occurrences of a cached line get no signature.
_MAX_CACHED_LINES = 2**17

_INLINE_WHITE_SPACE = WHITE_SPACE.replace("\n", "")
_NORMALISATION_TABLE = bytes.maketrans(
    (string.digits + _INLINE_WHITE_SPACE).encode(),
    b"0" * len(string.digits) + b" " * len(_INLINE_WHITE_SPACE),
)
_PUNCTUATION = string.punctuation.encode()

_LINE_SCHEMA = (
    "id long, fingerprint long, line int, digest binary, n_bytes long, signature binary"
)
_OCCURRENCE_KEY = [*DOC_KEY_COLUMNS, "line"]

_Occurrence = tuple[int, int, int]


def remove_similar_lines(docs: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence in the document with the smallest id.

    Texts are split on line feeds. Lines are normalised by lowercasing, removing ASCII punctuation,
    replacing digits with 0 and collapsing whitespace. Candidates are linked if their edit similarity
    is at least `threshold`. Lines that normalise to empty, such as blank lines, are always kept.

    Null texts stay null, null ids sort last, and duplicate rows get the same result. Texts of any
    length and empty inputs are supported. Other columns are passed through unless an output column
    has the same name.

    Returns:
        Each input row, with `text` holding the kept lines unchanged, `n_lines` before the removal
        (0 for an empty text), `n_removed`, and the zero-based line numbers in `removed_lines`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    duplicates = _find_duplicate_lines(
        docs.select(*key_columns(), text_or_empty().alias("text")), threshold
    )
    removed_by_doc = duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("line")).alias("removed")
    )
    joined = join_results(pack_keyed_rows(docs), materialize(removed_by_doc), "left")
    joined = joined.select(
        "row",
        _split_lines("row.text").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return unpack_rows(
        joined,
        text=F.when(F.size("removed") > 0, deduplicated_text).otherwise(
            F.col("row.text").cast("string")
        ),
        n_lines=F.when(text_or_empty("row.text") != "", F.size("lines"))
        .otherwise(0)
        .cast("long"),
        n_removed=F.size("removed").cast("long"),
        removed_lines=F.col("removed"),
    )


def _split_lines(text_column: str) -> Column:
    return F.split(text_or_empty(text_column), "\n")


def _find_duplicate_lines(texts: DataFrame, threshold: float) -> DataFrame:
    """Return every line occurrence except the first in each group of similar lines."""

    def fetch_contents(nodes: DataFrame) -> DataFrame:
        nodes_by_doc = nodes.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_list(F.struct("node", "line")).alias("wanted")
        )
        joined = join_results(texts, nodes_by_doc).select("text", "wanted")
        return map_batches(
            joined, _extract_requested_lines, "node long, content string"
        )

    screen, confirm, confirm_many = (
        partial(predicate, threshold=Fraction(str(threshold)))
        for predicate in (may_be_similar, edit_similar, edit_similar_pairs)
    )
    decode_text = partial(bytes.decode, errors="replace")
    criteria = SimilarityCriteria(
        BLOCKS,
        BLOCK_BYTES,
        screen,
        decode_text,
        confirm,
        screen_reads_bands=False,
        confirm_many=confirm_many,
    )
    lines = materialise_with_node_ids(
        _deduplicate_signatures(map_batches(texts, _sketch_lines, _LINE_SCHEMA))
    )
    distinct_lines = lines.filter(~F.col("is_copy"))
    exact_duplicates = lines.filter("is_copy")
    occurrence = F.struct(*_OCCURRENCE_KEY)
    linked = find_linked_nodes(distinct_lines.drop("is_copy"), fetch_contents, criteria)
    linked = with_group_totals(linked, ["component"], first=F.min(occurrence))
    near_duplicates = linked.filter(occurrence != F.col("first"))
    return exact_duplicates.select(*_OCCURRENCE_KEY).union(
        near_duplicates.select(*_OCCURRENCE_KEY)
    )


def _deduplicate_signatures(lines: DataFrame) -> DataFrame:
    """Keep the signature on each line's first occurrence and flag later ones as `is_copy`.

    Rows without a signature are known duplicates, so they are salted to avoid skew on common lines.
    """
    has_no_signature = F.col("signature").isNull()
    lines = lines.withColumn("spread", F.when(has_no_signature, F.spark_partition_id()))
    window = Window.partitionBy("digest", "spread").orderBy(*_OCCURRENCE_KEY)
    is_duplicate = F.rank().over(window) > 1
    row_number = F.row_number().over(window)
    # Duplicate input rows yield identical occurrences, which must not count as copies of each other.
    return (
        lines.withColumns(
            {"is_copy": has_no_signature | is_duplicate, "number": row_number}
        )
        .filter(F.col("is_copy") | (F.col("number") == 1))
        .withColumn("signature", F.when(~F.col("is_copy"), F.col("signature")))
        .drop("digest", "spread", "number")
    )


def _normalise_lines(texts: list[bytes]) -> list[bytes]:
    """Return the normalised lines of all texts as a flat list."""
    lowercased = (
        (
            text.lower()
            if text.isascii()
            else text.decode(errors="replace").lower().encode()
        )
        for text in texts
    )
    translated = b"\n".join([b"", *lowercased, b""]).translate(
        _NORMALISATION_TABLE, _PUNCTUATION
    )
    codes = np.frombuffer(translated, np.uint8)
    space = ord(" ")
    line_feed = ord("\n")
    follows_whitespace = (codes[:-1] == space) | (codes[:-1] == line_feed)
    codes = codes[1:][~((codes[1:] == space) & follows_whitespace)]
    codes = codes[:-1][~((codes[:-1] == space) & (codes[1:] == line_feed))]
    return codes.tobytes().split(b"\n")


def _sketch_lines(batches: Batches) -> Batches:
    """Yield each non-empty line occurrence, with a signature unless this task cached an earlier one."""
    first_occurrences: dict[bytes, _Occurrence] = {}
    for batch in split_batches_by_size(batches, "text"):
        batch = batch.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS])
        texts = as_bytes(batch["text"])
        lines = _normalise_lines(texts)
        line_counts = np.array([text.count(b"\n") + 1 for text in texts])
        line_sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        non_empty_indices = np.flatnonzero(line_sizes)
        doc_indices = np.repeat(np.arange(len(texts)), line_counts)[non_empty_indices]
        lines = list(filter(None, lines))
        digests = [hashlib.sha256(line).digest()[:16] for line in lines]
        occurrence_columns = {
            name: batch[name].to_numpy()[doc_indices] for name in DOC_KEY_COLUMNS
        }
        occurrence_columns["line"] = (
            non_empty_indices - (np.cumsum(line_counts) - line_counts)[doc_indices]
        ).astype(np.int32)
        occurrences = list(
            zip(*(column.tolist() for column in occurrence_columns.values()))
        )
        is_first, is_duplicate = _track_first_occurrences(
            digests, occurrences, first_occurrences
        )
        signatures = _compute_signatures(list(compress(lines, is_first.tolist())))
        yield pa.record_batch(
            {
                **occurrence_columns,
                "digest": pa.array(digests, pa.binary()),
                "n_bytes": line_sizes[non_empty_indices],
                "signature": signatures.take(
                    pa.array(np.cumsum(is_first) - 1, mask=~is_first)
                ),
            }
        ).filter(is_first | is_duplicate)


def _track_first_occurrences(
    digests: list[bytes],
    occurrences: list[_Occurrence],
    first_occurrences: dict[bytes, _Occurrence],
) -> tuple[np.ndarray, np.ndarray]:
    """Update the `first_occurrences` cache, clearing it when full.

    Returns two masks: occurrences added to the cache, and those that sort after a cached one.
    """
    if len(first_occurrences) > _MAX_CACHED_LINES:
        first_occurrences.clear()
    is_first = np.ones(len(digests), bool)
    is_duplicate = np.zeros(len(digests), bool)
    for index, (digest, occurrence) in enumerate(zip(digests, occurrences)):
        first = first_occurrences.get(digest)
        if first is None or occurrence < first:
            first_occurrences[digest] = occurrence
        else:
            is_first[index], is_duplicate[index] = False, occurrence != first
    return is_first, is_duplicate


def _compute_signatures(lines: list[bytes]) -> pa.Array:
    batch = pa.record_batch({"line": pa.array(lines, pa.binary())})
    signature_chunks = [
        line_signatures(chunk["line"])
        for chunk in split_batches_by_size([batch], "line", _CHUNK_BYTES)
    ]
    return pa.chunked_array(signature_chunks, pa.binary()).combine_chunks()


def _extract_requested_lines(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        lines = pc.split_pattern(batch["text"].cast(pa.large_binary()), "\n")
        requested = batch["wanted"].flatten()
        doc_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
        line_indices = (
            lines.offsets.to_numpy()[doc_indices] + requested.field("line").to_numpy()
        )
        normalised = _normalise_lines(as_bytes(lines.flatten().take(line_indices)))
        content = pa.array(normalised, pa.binary()).view(pa.string())
        yield pa.record_batch({"node": requested.field("node"), "content": content})
