"""Cross-document substring deduplication using super-k-mer partitioning.

A window's minimizer is the smallest hash of its phrases (short word n-grams), so identical windows
have the same minimizer. Consecutive windows usually share a minimizer, and each such run is
shuffled to that minimizer's bucket as one string. Each word is therefore shuffled about three times
instead of once per window. Within a bucket, windows are sorted by their actual words, so hash
collisions cannot affect what is removed.

Two optimizations limit bucket skew: a frequent phrase is used as a minimizer only when the window
has no alternative, and identical runs are deduplicated before the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardtide.llm.batches import (
    Batches,
    TokenizedTexts,
    is_run_start,
    split_batches_by_size,
    map_batches,
    run_starts,
)
from shardtide.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    key_columns,
    pack_keyed_rows,
    sample_texts,
    shuffle_partitions,
    unpack_rows,
    text_or_empty,
    split_words,
)
from shardtide.options import require_at_least
from shardtide.scratch import materialize

_PHRASE_WORDS = 5
_SAMPLED_TEXTS_PER_PARTITION = 20
_MIN_SAMPLE_FREQUENCY = 4
# Caps the broadcast list of frequent phrases at 8 MB.
_MAX_FREQUENT_PHRASES = 2**20

# `start` and `end` are word offsets. A null `passage` marks a run as a known duplicate.
_RUN_SCHEMA = (
    "bucket long, id long, fingerprint long, start long, end long, passage string"
)
_SPAN_SCHEMA = "id long, fingerprint long, start long, end long"
_SPAN_COLUMNS = [*DOC_KEY_COLUMNS, "start", "end"]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Windows are compared on the original input. Passages repeated only within one document are kept,
    as is text shorter than the window. Null text has no words and stays null. Rows with the same id
    are not deduplicated against each other, and null ids sort last. Text of any length and empty
    input are supported. Other columns are preserved unless an output column has the same name.

    Returns:
        Each input row, with `text` as the remaining words joined by single spaces, `n_words` before
        removal, `n_removed`, and `removed_spans` as zero-based, end-exclusive word offsets.
    """
    require_at_least("window", window, 1)
    spans_df = materialize(_merge_spans(_find_repeated_spans(docs, window)))
    joined_df = join_results(pack_keyed_rows(docs), spans_df, "left")
    joined_df = joined_df.select(
        "row",
        split_words(text_or_empty("row.text")).alias("words"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    deduped_text = F.array_join(_exclude_spans(F.col("words"), F.col("spans")), " ")
    zero = F.lit(0).cast("long")
    return unpack_rows(
        joined_df,
        text=F.when(F.col("row.text").isNotNull(), deduped_text),
        n_words=F.size("words").cast("long"),
        n_removed=F.aggregate(
            "spans", zero, lambda acc, span: acc + span.end - span.start
        ),
        removed_spans=F.col("spans"),
    )


def _exclude_spans(items: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(items).cast("long"))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
        )
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    phrase_words = min(_PHRASE_WORDS, window)
    frequent_phrases = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_phrases(docs, phrase_words)
    )
    texts_df = docs.select(*key_columns(), text_or_empty().alias("text"))
    split_into_runs = partial(
        _split_into_runs, window=window, phrase=phrase_words, frequent=frequent_phrases
    )
    bucketed_df = (
        map_batches(texts_df, split_into_runs, _RUN_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return map_batches(
        bucketed_df, partial(_find_repeats_in_buckets, window=window), _SPAN_SCHEMA
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per document."""
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.distinct()
        .withColumn("is_apart", F.col("start") > previous_max_end)
        .withColumn("stretch", F.count_if("is_apart").over(window_spec))
        .groupBy(*DOC_KEY_COLUMNS, "stretch")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _find_frequent_phrases(docs: DataFrame, phrase: int) -> np.ndarray:
    """Return hashes of phrases that appear in enough documents to cause bucket skew."""

    def extract_distinct_phrases(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            tokenized = TokenizedTexts(batch["text"])
            phrases = {
                "text": tokenized.owners,
                "phrase": tokenized.window_hashes(phrase).view(np.int64),
            }
            distinct = (
                pa.table(phrases)
                .group_by(list(phrases), use_threads=False)
                .aggregate([])
            )
            yield from distinct.select(["phrase"]).to_batches()

    sample_df = sample_texts(
        docs, _SAMPLED_TEXTS_PER_PARTITION * shuffle_partitions(docs)
    )
    counts_df = (
        map_batches(sample_df, extract_distinct_phrases, "phrase long")
        .groupBy("phrase")
        .count()
    )
    frequent_df = counts_df.filter(F.col("count") >= _MIN_SAMPLE_FREQUENCY)
    top_df = frequent_df.orderBy(F.desc("count"), "phrase").limit(_MAX_FREQUENT_PHRASES)
    return top_df.toArrow()["phrase"].to_numpy().view(np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values, np.roll(values, -step))
        current_width += step
    return values


def _split_into_runs(
    batches: Batches, window: int, phrase: int, frequent: Broadcast
) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        tokenized = TokenizedTexts(batch["text"])
        hashes = tokenized.window_hashes(phrase)
        is_frequent = pc.is_in(hashes, pa.array(frequent.value)).to_numpy(
            zero_copy_only=False
        )
        sort_keys = hashes >> 1 | is_frequent.astype(np.uint64) << 63
        window_starts = np.flatnonzero(tokenized.remaining() >= window)
        minimizers = _sliding_minimum(sort_keys, window - phrase + 1)[window_starts]

        run_offsets = run_starts(minimizers, tokenized.owners[window_starts])
        lengths = np.diff(run_offsets, append=len(window_starts)) + window - 1
        positions = window_starts[run_offsets]
        row_indices = tokenized.owners[positions]
        starts = positions - tokenized.offsets[row_indices]
        runs = {
            "bucket": minimizers[run_offsets].view(np.int64),
            "id": batch["id"].take(row_indices),
            "fingerprint": batch["fingerprint"].take(row_indices),
            "start": starts,
            "end": starts + lengths,
            "passage": tokenized.passages(positions, lengths),
        }
        candidates, duplicates = _deduplicate_runs(pa.record_batch(runs))
        yield candidates
        # Known duplicates need no text or minimizer bucket, so partition them by document id.
        spans = {name: duplicates[name] for name in _SPAN_COLUMNS}
        null_passages = pa.nulls(len(duplicates), duplicates["passage"].type)
        yield pa.record_batch(
            {"bucket": duplicates["id"], **spans, "passage": null_passages}
        )


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each row's group."""
    minimums = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums[group_ids]


def _deduplicate_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split the distinct runs into (candidates, duplicates), preserving order.

    A run is a duplicate if an earlier document in the batch has the same passage.
    """
    passage_codes = runs["passage"].dictionary_encode().indices.to_numpy()
    span_keys = [runs[name].to_numpy() for name in _SPAN_COLUMNS]
    sort_order = np.lexsort(span_keys)
    distinct_indices = np.sort(
        sort_order[is_run_start(*(column[sort_order] for column in span_keys))]
    )
    ids = runs["id"].to_numpy()
    is_duplicate = (ids > _min_per_group(passage_codes, ids))[distinct_indices]
    return runs.take(distinct_indices[~is_duplicate]), runs.take(
        distinct_indices[is_duplicate]
    )


def _find_repeats_in_buckets(batches: Batches, window: int) -> Batches:
    """Yield duplicate spans from runs sorted by bucket, buffering only distinct runs."""
    buffered: list[pa.RecordBatch] = []
    for batch in split_batches_by_size(batches, "passage"):
        yield batch.filter(batch["passage"].is_null()).select(_SPAN_COLUMNS)
        runs, duplicates = _deduplicate_runs(
            pa.concat_batches([*buffered, batch.drop_null()])
        )
        yield duplicates.select(_SPAN_COLUMNS)
        last_bucket_start = run_starts(runs["bucket"].to_numpy()).max(initial=0)
        yield from _find_repeated_windows(runs.slice(0, last_bucket_start), window)
        buffered = [runs.slice(last_bucket_start)]
    for runs in buffered:
        yield from _find_repeated_windows(runs, window)


def _find_repeated_windows(
    runs: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Sort the windows of complete buckets and yield spans that appear in an earlier document."""
    bucket_ids = np.cumsum(is_run_start(runs["bucket"].to_numpy()))
    runs = runs.filter(np.bincount(bucket_ids)[bucket_ids] > 1)
    if not len(runs):
        return
    tokenized = TokenizedTexts(runs["passage"])
    window_starts = np.flatnonzero(tokenized.remaining() >= window)
    ids = runs["id"].to_numpy()[tokenized.owners[window_starts]]
    duplicate_starts = window_starts[
        ids > _min_per_group(tokenized.window_ranks(window)[window_starts], ids)
    ]

    span_offsets = run_starts(
        duplicate_starts - np.arange(len(duplicate_starts)),
        tokenized.owners[duplicate_starts],
    )
    row_indices = tokenized.owners[duplicate_starts[span_offsets]]
    starts = (
        runs["start"].to_numpy()[row_indices]
        + duplicate_starts[span_offsets]
        - tokenized.offsets[row_indices]
    )
    ends = starts + np.diff(span_offsets, append=len(duplicate_starts)) + window - 1
    keys = {name: runs[name].take(row_indices) for name in DOC_KEY_COLUMNS}
    yield pa.record_batch({**keys, "start": starts, "end": ends})
