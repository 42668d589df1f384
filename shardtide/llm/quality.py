"""Rule-based quality filtering, with threshold rules compiled into a single projection.

All metrics are row-level built-in expressions, so the filter needs no shuffle or Python UDF.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.llm.documents import (
    WORD_PATTERN,
    unpack_rows,
    text_or_empty,
    split_words,
)


class QualityRule(NamedTuple):
    """A threshold rule: `count`, divided by `per` if given, must be within the bounds.

    `count` and `per` are keys of `METRIC_DESCRIPTIONS`. Bounds are inclusive, and a ratio with a
    zero denominator always passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


METRIC_DESCRIPTIONS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_digits": "ASCII digits",
    "n_stop_words": "words that are stop words, in either case",
    "n_repeat_words": "words in a window of three that occurs more than once",
    "n_lines": "lines that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("digits", "n_digits", "word_chars", at_most=0.3),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par pas sur au avec
    de la que el en y los del se las por un para con no una su al es lo
    """.split())

_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"\A\s*[-*•‣◦▪]\s"
_ELLIPSIS_AT_LINE_END = r"[.…](?<=\.\.\.|…)[\x20\t\r]*(?:\n|\z)"


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Null or blank text scores zero on every metric and fails the default rules as too short. For
    languages that `STOP_WORDS` does not cover, pass their stop words in lowercase.

    Each row is evaluated independently on its full text, so ids and duplicates have no effect.
    Empty input is supported. Other columns are preserved unless an output column has the same name.

    Returns:
        Each input row with all metrics in `METRIC_DESCRIPTIONS`, the names of its `failed_rules`
        in rule order, and `kept`, which is true if no rule failed.
    """
    failures = F.array(*(F.when(_violates_rule(rule), rule.name) for rule in rules))
    failed_rules = F.array_compact(failures.cast("array<string>")).alias("failed_rules")
    metrics_df = _count(docs.select(F.struct("*").alias("row")), stop_words)
    # The generator blocks predicate pushdown. Otherwise, a filter on the result would inline the
    # text split into the loops over its words and re-evaluate it for every word.
    evaluated_df = metrics_df.select(
        "row", F.inline_outer(F.array(F.struct(*METRIC_DESCRIPTIONS, failed_rules)))
    )
    result_columns = {
        name: F.col(name) for name in [*METRIC_DESCRIPTIONS, "failed_rules"]
    }
    return unpack_rows(evaluated_df, **result_columns, kept=F.size("failed_rules") == 0)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    evaluated_df = evaluate_quality(
        docs.select("text", F.struct("*").alias("given")), rules, stop_words
    )
    return evaluated_df.filter("kept").select("given.*")


def cleanliness_score(text: Column) -> Column:
    """Compute a cheap quality weight: 1 with no symbols, 0.5 at one symbol per 100 characters."""
    return 1 / (1 + 100.0 * F.regexp_count(text, F.lit(_SYMBOL)) / (F.length(text) + 1))


def _violates_rule(rule: QualityRule) -> Column:
    unknown = {rule.count, rule.per or rule.count} - METRIC_DESCRIPTIONS.keys()
    if unknown:
        raise ValueError(f"rule {rule.name} uses unknown counts: {sorted(unknown)}")
    value = F.try_divide(rule.count, rule.per) if rule.per else F.col(rule.count)
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def _count(df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    text = text_or_empty("row.text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = df.select(
        "row",
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("windows", _sorted_trigrams(words))
    sorted_stop_words = sorted(stop_words)
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(sorted_stop_words))
        ),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("windows")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
        ),
        "n_ellipsis_lines": F.regexp_count(text, F.lit(_ELLIPSIS_AT_LINE_END)),
    }
    return tokenized_df.select(
        "row", *(metrics[name].cast("long").alias(name) for name in METRIC_DESCRIPTIONS)
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams as (`phrase`, `start`) structs, sorted so duplicates are adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    last_start = F.size(words) - 3
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    return F.sort_array(F.transform(starts, build_trigram))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        previous = F.get(trigrams, index - 1)
        following = F.get(trigrams, index + 1)
        return (trigram.phrase == previous.phrase) | (
            trigram.phrase == following.phrase
        )

    positions = F.transform(
        F.filter(trigrams, is_repeated), lambda t: F.sequence(t.start, t.start + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))
