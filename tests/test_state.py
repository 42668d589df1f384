import json
import re
from datetime import timedelta
from pathlib import Path

import pytest

from shardtide.operators import legacy_state
from shardtide.plans import auditing, checkpointing, resharding
from shardtide.sources.state import CheckpointStore, ShardListStore
from tests.helpers import (
    NOON,
    create_df,
    append_to_table,
    run_duckdb_query,
    record,
    rows,
    parse_delivery_trace,
    values,
)

CHECKPOINTS_SCHEMA = (
    "consumer string, stream_name string, shard_id string, checkpoint_seq string"
)


def checkpoints(spark, consumer, **seq_by_shard):
    return create_df(
        spark,
        CHECKPOINTS_SCHEMA,
        [(consumer, "s", *shard_seq) for shard_seq in seq_by_shard.items()],
    )


def read_report(spark, folder, name):
    return spark.read.parquet(f"{folder}/reports/{name}")


def test_consumers_share_a_store_and_only_changes_are_written(spark, folder):
    store = CheckpointStore(spark, folder)
    assert store.checkpoints().isEmpty()
    assert store.commit(checkpoints(spark, "a", x="1", y="1", z=None)) == 1
    assert store.commit(checkpoints(spark, "b", x="7")) == 2
    assert store.commit(checkpoints(spark, "a", x="2", y="1")) == 3
    assert store.commit(checkpoints(spark, "a", x="2", y="1")) is None
    assert rows(
        store.history(), "commit_id", "consumer", "shard_id", "checkpoint_seq"
    ) == [
        (1, "a", "x", "1"),
        (1, "a", "y", "1"),
        (2, "b", "x", "7"),
        (3, "a", "x", "2"),
    ]


def test_commit_can_rewind_but_advance_ignores_backward_and_stale_updates(
    spark, folder
):
    store = CheckpointStore(spark, folder)
    store.commit(checkpoints(spark, "a", x="10", y="10"))
    assert store.advance(checkpoints(spark, "a", x="9", y=None), started_at=1) is None
    store.commit(checkpoints(spark, "a", x="9", y=None))
    assert store.advance(checkpoints(spark, "a", x="11", y="11"), started_at=1) is None
    assert rows(store.checkpoints(), "shard_id", "checkpoint_seq") == [
        ("x", "9"),
        ("y", None),
    ]


def test_missing_state_is_empty_but_unreadable_state_is_an_error(spark, folder):
    assert checkpointing.read_checkpoints(spark, folder).isEmpty()
    store = CheckpointStore(spark, folder)
    store.commit(checkpoints(spark, "a", x="1"))
    append_to_table(folder, "checkpoint_commits", [])
    for file in Path(folder).rglob("part*.parquet"):
        file.write_bytes(b"damaged on purpose by the test")
    for corrupt_df in (
        store.checkpoints(),
        checkpointing.read_checkpoints(spark, folder),
    ):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            corrupt_df.collect()


def test_commit_checkpoints_is_idempotent(spark, folder):
    append_to_table(folder, "deliveries", parse_delivery_trace("e1 e2 e3 a1 a3"))
    append_to_table(
        folder, "checkpoint_commits", [("other", "s", "shard-1", "5", 41, NOON)]
    )
    for _ in range(2):
        latest_df = checkpointing.commit_checkpoints(spark, folder, folder)
        expected = [("c", "1", 42), ("other", "5", 41)]
        assert rows(latest_df, "consumer", "checkpoint_seq", "commit_id") == expected
    assert CheckpointStore(spark, folder).history().count() == 2


def test_late_signals_commit_only_advanced_frontiers(spark, folder):
    append_to_table(
        folder,
        "deliveries",
        parse_delivery_trace("e1 e2 a2")
        + parse_delivery_trace("e1 a1", shard="shard-2"),
    )
    append_to_table(
        folder,
        "late_signals",
        [(1, "c", "s", "shard-1:1", "ack"), (2, "c", "s", None, "ack")],
    )
    checkpointing.commit_late_signals(spark, folder, folder)
    assert rows(CheckpointStore(spark, folder).checkpoints()) == [
        ("c", "s", "shard-1", "2")
    ]
    assert rows(
        read_report(spark, folder, "unusable_signals"), "signal_id", "reason"
    ) == [(2, "malformed")]


def test_rewind_appends_commit_and_reports_cleared_checkpoints(spark, folder):
    earlier = NOON - timedelta(microseconds=1)
    append_to_table(
        folder,
        "log_records",
        [record(1, arrival=earlier), record(2), record(1, shard="shard-2")],
    )
    append_to_table(
        folder,
        "checkpoint_commits",
        [("c", "s", f"shard-{n}", "5", 7, NOON) for n in (1, 2, 3)],
    )
    checkpointing.rewind_to_time(spark, folder, folder, moment=NOON)
    history = rows(
        CheckpointStore(spark, folder).history(), "commit_id", "checkpoint_seq"
    )
    assert history == [(7, "5"), (7, "5"), (7, "5"), (8, None), (8, "1")]
    assert values(read_report(spark, folder, "cleared_checkpoints"), "shard_id") == [
        "shard-2"
    ]


def test_landing_gaps_in_listed_shards_get_refetch_positions(spark, folder):
    append_to_table(folder, "log_records", [record(2), record(10)])
    append_to_table(
        folder,
        "deliveries",
        parse_delivery_trace("e1 e2 e03 e9 e10")
        + parse_delivery_trace("e1", shard="expired"),
    )
    append_to_table(folder, "fetch_status", [("s", "shard-1", 1, "3", False)])
    append_to_table(folder, "shard_listing", [("s", "shard-1")])
    assert values(auditing.landing_gaps(spark, folder, folder), "missing_records") == [
        1,
        1,
        2,
    ]
    positions_df = read_report(spark, folder, "refetch_positions")
    assert rows(positions_df, "first_missing", "seek_type", "sequence_number") == [
        ("03", "AFTER_SEQUENCE_NUMBER", "2"),
        ("1", "TRIM_HORIZON", None),
    ]


def test_trim_retains_records_after_slowest_consumer_checkpoint(spark, folder):
    source_path = append_to_table(
        folder, "log_records", [record(seq) for seq in (8, 9, 10, 10, 11)]
    )
    seq_by_consumer = {"slow": "9", "fast": "11"}
    commits = [
        (consumer, "s", "shard-1", seq, 1, NOON)
        for consumer, seq in seq_by_consumer.items()
    ]
    append_to_table(folder, "checkpoint_commits", commits)
    checkpointing.trim_consumed_log(spark, folder, folder)
    assert rows(spark.read.parquet(f"{folder}/trimmed_log")) == [record(10), record(11)]
    assert spark.read.parquet(source_path).count() == 5


def test_shard_list_stays_pinned_until_cleared_or_refreshed(spark, folder):
    store = ShardListStore(spark, folder)
    sub_a_df, sub_b_df = (
        create_df(spark, "subscriptions", [(consumer, "s")]) for consumer in "ab"
    )
    old_listing_df, new_listing_df = (
        create_df(spark, "shard_listing", [("s", n) for n in ids])
        for ids in ("12", "23")
    )

    def get_pinned_shards():
        return ["".join(row) for row in rows(store.lists(), "consumer", "shard_id")]

    store.pin(sub_a_df.union(sub_b_df), old_listing_df)
    assert store.pin(sub_a_df.union(sub_b_df), new_listing_df) is None
    store.refresh(sub_a_df, new_listing_df)
    assert get_pinned_shards() == ["a2", "a3", "b1", "b2"]
    store.clear(sub_b_df)
    assert get_pinned_shards() == ["a2", "a3"]
    store.pin(sub_b_df, new_listing_df)
    assert get_pinned_shards() == ["a2", "a3", "b2", "b3"]


def test_reactivation_refreshes_lists_and_keeps_checkpoints_of_expired_shards(
    spark, folder
):
    append_to_table(folder, "subscriptions", [("c", "s", "TRIM_HORIZON")])
    append_to_table(folder, "pinned_shards", [("c", "s", "shard-0")])
    append_to_table(folder, "shard_listing", [("s", "shard-1", "shard-0")])
    append_to_table(folder, "checkpoint_commits", [("c", "s", "shard-0", "5", 1, NOON)])
    append_to_table(folder, "log_records", [record(6)])
    resharding.reactivate_after_reshard(spark, folder, folder)
    assert values(ShardListStore(spark, folder).lists(), "shard_id") == ["shard-1"]
    assert values(CheckpointStore(spark, folder).checkpoints(), "shard_id") == [
        "shard-0"
    ]
    start_positions = rows(
        read_report(spark, folder, "start_positions"), "shard_id", "seek_type", "is_new"
    )
    assert start_positions == [("shard-1", "TRIM_HORIZON", True)]


def expected_migration(data_dir):
    def parse_node_body(body):
        try:
            content = json.loads(body or "")
        except ValueError:
            content = None
        value = content.get("checkpoint") if isinstance(content, dict) else ...
        if isinstance(value, str) and re.fullmatch("[0-9]{1,129}", value):
            return "ok", value
        return "none" if value in (None, "") else "corrupt", None

    _, nodes = run_duckdb_query(
        data_dir, "FROM state_nodes ORDER BY modified_ts, node_path"
    )
    _, commits = run_duckdb_query(
        data_dir, "FROM checkpoint_commits ORDER BY commit_id"
    )
    stored = {commit[:3]: commit[3] or None for commit in commits}
    legacy = {
        tuple(path.split("/")[-4:-1]): parse_node_body(body)
        for path, body, _ in nodes
        if re.fullmatch("(/[^/]+){4,}/state", path)
    }
    for shard_key in sorted({*legacy, *stored}):
        status, legacy_seq = legacy.get(shard_key, ("absent", None))
        imported = status == "ok" and shard_key not in stored
        yield *shard_key, status, legacy_seq, imported, (
            legacy_seq if imported else stored.get(shard_key)
        )


def test_migration_matches_reference_on_sample_tables(spark, sample_dir):
    migrated_df = checkpointing.migrate_legacy_state(spark, sample_dir)
    assert rows(migrated_df) == list(expected_migration(sample_dir))


def test_migration_quarantines_corrupt_nodes_and_is_idempotent(spark, folder):
    # Synthetic node bodies covering several kinds of corruption.
    corrupt_bodies = [
        None,
        "",
        '{"checkpoint":"1',
        '{"checkpoint":1}',
        '["1"]',
        '{"checkpoint":"1"} x',
    ]
    corrupt_bodies += ['{"checkpoint":"1\\n"}', json.dumps({"checkpoint": "1" * 130})]
    valid_body = ' { "checkpoint" : "007" }\n'
    later = NOON + timedelta(seconds=1)
    bodies = [
        *corrupt_bodies,
        "{}",
        '{"checkpoint":null}',
        '{"checkpoint":""}',
        valid_body,
    ]
    invalid_paths = [
        "/c/s/x/state",
        "p/p/c/s/x/state",
        "/p//s/x/state",
        "/p/c/s/x/State",
        "/state",
    ]
    nodes = [
        *((f"/p/c/s/{index}/state", body, NOON) for index, body in enumerate(bodies)),
        *((path, valid_body, NOON) for path in invalid_paths),
        ("/z/c/s/twice/state", '{"checkpoint":"1"}', NOON),
        ("/a/c/s/twice/state", '{"checkpoint":"2"}', later),
        ("/b/deep/c/s/twice/state", '{"checkpoint":"3"}', later),
        ("/p/c/s/cleared/state", valid_body, NOON),
    ]
    append_to_table(folder, "state_nodes", nodes)
    cleared_checkpoints = [
        ("c", "s", shard, "", 1, NOON) for shard in ("cleared", "without a node")
    ]
    append_to_table(folder, "checkpoint_commits", cleared_checkpoints)

    migrated_df = checkpointing.migrate_legacy_state(spark, folder, folder)
    assert rows(migrated_df) == list(expected_migration(folder))
    assert set(
        values(read_report(spark, folder, "corrupt_state_nodes"), "node_body")
    ) == set(corrupt_bodies)
    checkpointing.migrate_legacy_state(spark, folder, folder)
    history_df = CheckpointStore(spark, folder).history()
    assert values(history_df, "checkpoint_seq") == ["", "", "007", "3"]


def test_checkpoints_round_trip_through_state_nodes(spark):
    original_df = checkpoints(spark, "a", x="007", y=None)
    nodes_df = legacy_state.to_state_nodes(original_df, "/team/state/").select(
        "node_path", "node_body"
    )
    parsed_df = legacy_state.parse_state_nodes(nodes_df)
    assert rows(parsed_df, "consumer", "stream_name", "shard_id", "legacy_seq") == rows(
        original_df
    )
