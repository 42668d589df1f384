import pytest

from shardtide.options import ConsumerOptions, resolve_subscriptions
from shardtide.sources.client import FetchOptions
from tests.helpers import create_df, rows


def test_defaults():
    consumer_options = ConsumerOptions()
    fetch_options = FetchOptions()
    assert (consumer_options.initial_position, consumer_options.retry_limit) == (
        "LATEST",
        3,
    )
    assert consumer_options.checkpoint_interval_ms == 60_000
    assert (fetch_options.max_records, fetch_options.idle_backoff_ms) == (10_000, 500)


@pytest.mark.parametrize(
    ("options", "name", "value"),
    [
        (ConsumerOptions, "initial_position", "latest"),
        (ConsumerOptions, "initial_position", None),
        (ConsumerOptions, "retry_limit", -1),
        (ConsumerOptions, "retry_limit", 1.5),
        (ConsumerOptions, "checkpoint_interval_ms", 0),
        (ConsumerOptions, "task_count", 0),
        (ConsumerOptions, "max_batch_bytes", -1),
        (FetchOptions, "max_records", 0),
        (FetchOptions, "error_backoff_ms", -1),
    ],
)
def test_invalid_option_raises_error_with_option_name(options, name, value):
    with pytest.raises(ValueError, match=name):
        options(**{name: value})


def test_resolve_subscriptions_applies_defaults_and_reports_all_errors(spark):
    subscriptions = [
        ("a", "s"),
        ("b", "s", "TRIM_HORIZON", 0, 1, 1, 1),
        ("c", "s", "x", -1),
    ]
    expected_errors = "initial_position must be LATEST or TRIM_HORIZON; retry_limit must be at least 0"
    assert rows(
        resolve_subscriptions(create_df(spark, "subscriptions", subscriptions))
    ) == [
        ("a", "s", "LATEST", 3, 10_000, 60_000, 2, None),
        ("b", "s", "TRIM_HORIZON", 0, 1, 1, 1, None),
        ("c", "s", "LATEST", 3, 10_000, 60_000, 2, expected_errors),
    ]
