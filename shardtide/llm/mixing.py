"""Mix sources to target weights by Efraimidis-Spirakis sampling, using only built-in functions.

Each source first contributes as many full epochs as fit in its target. The remainder is a weighted
sample without replacement: each document gets an exponentially distributed key divided by its
quality, and documents are selected in key order until the target is reached.

The prefix sums reduce to one cutoff row per source, holding the last selected key. Each document
is then compared with its cutoff map-side, which avoids shuffling the texts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardtide.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    restore_original_id,
    key_columns,
    shuffle_partitions,
    text_or_empty,
)
from shardtide.operators.skew import join_groups
from shardtide.scratch import materialize

# Maps the source name column of a table with one row per source to a weight column.
SourceWeights = Callable[[Column], Column]

_LEAST_QUALITY, _GREATEST_QUALITY = 1e-12, 1e12


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeights:
    """Assign weights by source name. The key None matches documents with a null source."""

    def get_weight(source: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> SourceWeights:
    """Assign weights round-robin to the sources, sorted by name with nulls last."""

    def get_weight(source: Column) -> Column:
        index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[index % len(weights)]

    return get_weight


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: Relative source weights. Sources without a positive weight are excluded.
        budget: Output size as a multiple of the total input size.
        max_epochs: Caps each source's target at this multiple of its size. The excess is
            redistributed to the other sources by weight.
        seed: Random seed. The same seed gives the same mix regardless of input partitioning.
    """

    weights: SourceWeights
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    quality: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document from each `source` to include in the mix.

    `size` defaults to the word count and `quality` to 1. Documents with null, NaN or non-positive
    quality are sampled last. Documents with a null source are treated as a separate source.
    Documents are never split, so a source misses its target by at most half a document. Zero-size
    documents are never selected. Duplicate rows all count and are selected or skipped together.
    Null text has zero words, null IDs stay null, and empty input returns no rows. Other columns
    affect the result only through `quality` and `size`.

    Returns:
        One row per input row with `doc_id`, `source`, `size`, `source_size`, the source's `target`,
        the number of `copies`, and their combined size as `taken`.
    """
    keyed_docs = materialize(
        _compute_sampling_keys(docs, config.seed, quality, size).drop("row")
    )
    return _with_copy_counts(keyed_docs, _compute_cutoffs(keyed_docs, config)).select(
        restore_original_id(F.col("id")).alias("doc_id"),
        F.col("origin.source").alias("source"),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    quality: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Return the input rows unchanged, each repeated according to its `plan_mix` copy count.

    The input is read twice, so `quality` and `size` must be deterministic.
    """
    keyed_docs = _compute_sampling_keys(docs, config.seed, quality, size)
    planned = _with_copy_counts(
        keyed_docs, _compute_cutoffs(materialize(keyed_docs.drop("row")), config)
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return planned.select("row", repeats).select("row.*")


def _source_join_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_column).cast("string").alias("source"))


def _sampling_order() -> Column:
    """Return the sort key for sampling within a source. Duplicate rows share the same key."""
    return F.struct("log_key", *DOC_KEY_COLUMNS)


def _compute_cutoffs(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full `epochs` and its sampling cutoff (`last_slice`, `last_place`).

    Prefix sums over a source's slices locate the slice where the target is reached. Only that
    slice's documents are sorted, after aggregating duplicate rows.
    """
    slices = materialize(
        keyed_docs.groupBy("origin", "slice").agg(F.sum("size").alias("slice_size"))
    )
    sources = slices.groupBy("origin").agg(F.sum("slice_size").alias("source_size"))
    epochs = F.floor(F.try_divide("target", "source_size"))
    targets = materialize(
        _allocate_budget(sources, config).withColumn("epochs", epochs)
    )

    cumulative_slice_size = F.sum("slice_size").over(
        Window.partitionBy("origin").orderBy("slice")
    )
    size_before_slice = (
        F.col("epochs") * F.col("source_size")
        + cumulative_slice_size
        - F.col("slice_size")
    )
    cutoff_slices = materialize(
        slices.join(targets, "origin")
        .withColumn("lacking", F.col("target") - size_before_slice)
        .filter((F.col("lacking") >= 0) & (F.col("lacking") < F.col("slice_size")))
        .select("origin", "slice", "lacking")
    )

    cumulative_doc_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy("place")
    )
    cutoff_keys = (
        join_groups(keyed_docs, cutoff_slices, ["origin", "slice"])
        .groupBy("origin", "slice", "lacking", _sampling_order().alias("place"))
        .agg(F.sum("size").alias("size"))
        .withColumn("fits", cumulative_doc_size - F.col("size") / 2 < F.col("lacking"))
        .groupBy("origin", F.col("slice").alias("last_slice"))
        .agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("last_place"))
    )
    return targets.join(cutoff_keys, "origin", "left")


def _with_copy_counts(keyed_docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    is_sampled = (F.col("slice") < F.col("last_slice")) | (
        _sampling_order() <= F.col("last_place")
    )
    copies = F.col("epochs") + F.when(is_sampled, 1).otherwise(0)
    planned = join_groups(keyed_docs, cutoffs, ["origin"], "left")
    return planned.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))


def _compute_sampling_keys(
    docs: DataFrame, seed: int, quality: Column | None, size: Column | None
) -> DataFrame:
    """Return each `row` with its `size`, the log of its sampling key, and that key's `slice`.

    The density of the log key is at most 1/e for any quality distribution. Equal-width slices
    therefore each hold less than one task's share of the data, even if there is only one source.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) if size is None else size
    )
    quality = (
        F.lit(1.0) if quality is None else F.nanvl(quality.cast("double"), F.lit(0.0))
    )
    clamped_quality = F.least(
        F.greatest(quality, F.lit(_LEAST_QUALITY)), F.lit(_GREATEST_QUALITY)
    )
    scored_docs = docs.select(
        *key_columns(),
        _source_join_key("source").alias("origin"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        clamped_quality.alias("quality"),
        F.struct("*").alias("row"),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOC_KEY_COLUMNS), 12) + 0.5
    ) / 2**52
    keyed_docs = scored_docs.withColumn(
        "log_key", F.log(-F.log(uniform) / F.col("quality"))
    )
    return keyed_docs.withColumn(
        "slice", F.floor(F.col("log_key") * shuffle_partitions(docs))
    )


def _allocate_budget(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget to sources by weight, subject to per-source caps (water-filling).

    Sources reach their caps in order of cap / weight. For each source, assume only the preceding
    ones are capped and divide the remaining budget by the remaining weight. The maximum of these
    levels is the one that iteratively redistributing the excess would converge to.
    """
    weight, cap = F.col("weight"), F.col("cap")
    weighted_sources = sources.withColumn(
        "weight", F.greatest(config.weights(F.col("origin.source")), F.lit(0.0))
    ).withColumn(
        "cap", F.when(weight > 0, F.col("source_size") * float(config.max_epochs))
    )
    global_window = Window.partitionBy()
    preceding_window = Window.orderBy(F.try_divide(cap, weight), "origin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    budget = F.sum("source_size").over(global_window) * float(config.budget)
    level = F.try_divide(
        budget - F.coalesce(F.sum(cap).over(preceding_window), F.lit(0.0)),
        F.sum(weight).over(global_window)
        - F.coalesce(F.sum(weight).over(preceding_window), F.lit(0.0)),
    )
    target = F.when(
        weight > 0, F.least(cap, weight * F.max("level").over(global_window))
    )
    return weighted_sources.withColumn("level", level).select(
        "origin", "source_size", target.otherwise(0.0).alias("target")
    )
