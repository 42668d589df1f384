"""Credential scanning that uses corpus-wide frequency to separate real secrets from examples.

A key from documentation appears under many owners. A leaked key appears under a single owner,
possibly in several repositories. The scan uses only built-in functions, and a candidate's value
never leaves the task that found it: only its hash is shuffled, stored or returned.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardtide.llm.documents import (
    DOC_KEY_COLUMNS,
    restore_original_id,
    key_columns,
    text_or_empty,
)
from shardtide.operators.skew import join_skewed
from shardtide.options import require_at_least
from shardtide.scratch import materialize


class SecretDetector(NamedTuple):
    """A regex detector for one kind of secret. Its matches are leftmost and non-overlapping.

    Attributes:
        kind: The detector name reported in findings.
        pattern: A Java regular expression that must not match the empty string.
        value_group: The capture group containing the secret. It must end where the match ends.
        min_length: The minimum value length. Matches with a shorter value are dropped.
        always: Whether to report every match, rather than only those classified as `live`.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    always: bool = False


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_DETECTORS = (
    SecretDetector("assign", _ASSIGNMENT, value_group=2, min_length=6, always=True),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}", always=True),
    SecretDetector("hex", r"[0-9a-f]{24,}", always=True),
)
DEFAULT_DETECTORS = (
    *BASE_DETECTORS,
    # The published prefixes of some widely used API tokens.
    SecretDetector(
        "vendor", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}"
    ),
    SecretDetector(
        "url_password", r"://[^\s/:@]+:([^\s/:@]+)(?=@)", value_group=1, min_length=6
    ),
    SecretDetector("opaque", r"[A-Za-z0-9+_-]{32,}"),
)

_PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx|123456"
)
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    example_owners: int = 3,
    example_repositories: int = 100,
    detectors: Sequence[SecretDetector] = DEFAULT_DETECTORS,
) -> DataFrame:
    """Find candidate secrets and classify them using corpus-wide counts.

    `repository` and `owner` are column names; null counts as a distinct value. The verdicts are:

    - `example`: the value appears under at least `example_owners` owners, or under multiple owners
      in at least `example_repositories` repositories.
    - `placeholder`: the value does not look generated.
    - `shared`: the value looks generated and appears under a few owners, e.g. after a fork.
    - `live`: the value looks generated and appears under only one owner.

    Null or empty text has no findings. Duplicate rows count once and get the same findings, and
    null ids are preserved. Text of any length and empty input are supported. Other columns are
    ignored.

    Returns:
        `doc_id` and `findings` for each input row, with findings sorted by start, then by detector
        order. Each has `kind`, the offsets `start`, `value_start` and `end` (zero-based code
        points, end exclusive), `value_sha256`, `n_repositories`, `n_owners` and `verdict`.
    """
    require_at_least("example_owners", example_owners, 2)
    texts_df = docs.select(
        *key_columns(),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        text_or_empty().alias("text"),
    )
    candidates_df = materialize(_find_candidates(texts_df, detectors))
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        F.when(n_owners >= example_owners, "example")
        .when((n_owners > 1) & (n_repositories >= example_repositories), "example")
        .when(~F.col("looks_generated"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    classified_df = join_skewed(
        candidates_df, _count_repositories_and_owners(candidates_df), ["value_sha256"]
    ).withColumns({"verdict": verdict, "kind": _get_detector_field(detectors, "kind")})
    detail_columns = [
        "value_start",
        "end",
        "value_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    ]
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", "detector", "kind", *detail_columns))
    )
    findings_df = (
        classified_df.filter(
            _get_detector_field(detectors, "always") | (F.col("verdict") == "live")
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.transform(
                sorted_findings, lambda finding: finding.dropFields("detector")
            ).alias("findings")
        )
    )
    return texts_df.join(findings_df, DOC_KEY_COLUMNS, "left").select(
        restore_original_id(F.col("id")).alias("doc_id"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def _get_detector_field(detectors: Sequence[SecretDetector], field: str) -> Column:
    return F.lit([getattr(detector, field) for detector in detectors])[
        F.col("detector")
    ]


def _extract_matches(
    text: Column, detector_index: int, detector: SecretDetector
) -> Column:
    """Extract a detector's matches, each with its end offset from the previous match's end."""
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.value_group).alias("value"),
    )

    def build_match(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(detector_index).alias("detector"),
            index.alias("place"),
            (F.length(segment["before"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match"]).alias("length"),
            F.length(segment["value"]).alias("value_length"),
            F.sha2(segment["value"], 256).alias("value_sha256"),
            _looks_generated(segment["value"]).alias("looks_generated"),
        )

    matches = F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()), build_match
    )
    return F.when(text.rlike(detector.pattern), matches).otherwise(F.array())


def _looks_generated(value: Column) -> Column:
    has_varied_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER)
        & has_varied_chars
    )


def _find_candidates(
    texts_df: DataFrame, detectors: Sequence[SecretDetector]
) -> DataFrame:
    """Return matches with their offsets.

    A match with the same value span as an earlier detector's is dropped unless `always` is set.
    """
    all_matches = F.concat(
        *(_extract_matches(F.col("text"), *indexed) for indexed in enumerate(detectors))
    )
    doc_columns = [*DOC_KEY_COLUMNS, "repository", "owner"]
    matches_df = (
        texts_df.select(*doc_columns, F.inline(all_matches))
        .distinct()
        .repartition(*doc_columns)
    )
    end = F.sum("advance").over(
        Window.partitionBy(*doc_columns, "detector").orderBy("place")
    )
    spans_df = (
        matches_df.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("value_start", F.col("end") - F.col("value_length"))
        .filter(F.col("value_length") >= _get_detector_field(detectors, "min_length"))
    )
    first_detector = F.min("detector").over(
        Window.partitionBy(*doc_columns, "value_start", "end")
    )
    return (
        spans_df.withColumn("is_new", F.col("detector") == first_detector)
        .filter(F.col("is_new") | _get_detector_field(detectors, "always"))
        .drop("place", "advance", "length", "value_length", "is_new")
    )


def _count_repositories_and_owners(candidates_df: DataFrame) -> DataFrame:
    """Count repositories and owners per value, with partial aggregation before each shuffle."""
    occurrences_df = candidates_df.select(
        "value_sha256", "owner", "repository"
    ).distinct()
    per_owner_df = occurrences_df.groupBy("value_sha256", "owner").count()
    return per_owner_df.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
