import random
from datetime import timedelta

from shardtide.plans import auditing, auditing_sql
from tests.helpers import NOON, assert_matches_sql, append_to_table


def test_unsafe_commits_match_pairwise_reference_on_long_history(spark, folder):
    rng = random.Random(7)

    def random_timestamp():
        return NOON + timedelta(seconds=rng.randrange(200))

    shard_key = ("c", "s", "shard-1")
    emits = [(*shard_key, 0, str(n), n, "emit", random_timestamp()) for n in range(300)]
    acks = [
        (*shard_key, 0, str(n), 300 + n, "ack", random_timestamp())
        for n in rng.sample(range(300), 270)
    ]
    commits = [
        (*shard_key, str(rng.randrange(40) ** 2 // 4), n, random_timestamp())
        for n in range(257)
    ]
    append_to_table(folder, "deliveries", emits + acks)
    append_to_table(folder, "checkpoint_commits", commits)
    unsafe_commits_df = auditing.unsafe_commits(spark, folder)
    assert (
        100
        < assert_matches_sql(unsafe_commits_df, folder, auditing_sql.UNSAFE_COMMITS)
        < 257
    )
