import random

import pytest

from shardtide.errors import DataError
from shardtide.operators import lineage, shards
from shardtide.plans import resharding, resharding_sql
from shardtide.scratch import materialize
from tests.helpers import assert_matches_sql, create_df, append_to_table, rows, values


def make_listing_rows(parents_by_shard, stream="s"):
    def to_shard_id(number):
        return None if number is None else f"shard-{number}"

    return [
        (stream, to_shard_id(shard), *map(to_shard_id, parents))
        for shard, parents in parents_by_shard.items()
    ]


def test_shard_children_exclude_merge_with_unlisted_parent(spark):
    parents_by_shard = {
        7: (3, 99),
        0: (),
        1: (),
        2: (0,),
        3: (0,),
        4: (1, 2),
        5: (4,),
        10: (4,),
    }
    children_df = lineage.get_shard_children(
        create_df(spark, "shard_listing", make_listing_rows(parents_by_shard))
    )
    assert {
        shard: (splits, merge) for _, shard, splits, merge in rows(children_df)
    } == {
        "shard-0": (["shard-2", "shard-3"], None),
        "shard-1": ([], "shard-4"),
        "shard-2": ([], "shard-4"),
        "shard-3": ([], None),
        "shard-4": (["shard-5", "shard-10"], None),
        "shard-5": ([], None),
        "shard-7": ([], None),
        "shard-10": ([], None),
    }


def test_strict_catalog_rejects_shard_id_without_number(spark):
    listing_df = create_df(
        spark, "shard_listing", [("s", "shard-1"), ("s", "imported")]
    )
    assert (
        shards.build_shard_catalog(
            listing_df.filter("shard_id = 'shard-1'"), strict=True
        ).count()
        == 1
    )
    with pytest.raises(DataError, match="imported"):
        shards.build_shard_catalog(listing_df, strict=True)


@pytest.fixture(scope="module")
def tangled_dir(spark, tmp_path_factory):
    """Write shard listings for a deep chain, a wide graph of pairwise merges and a random DAG."""
    rng = random.Random(3)
    chain = {shard: (shard + 1,) for shard in range(130)}
    roots = rng.sample(range(100), 100)
    pairwise_merges = {
        100 + index: pair for index, pair in enumerate(zip(roots, roots[1:]))
    }
    random_dag = {
        shard: rng.sample(range(shard - 12, shard), rng.choice([0, 0, 1, 1, 2, 2]))
        for shard in rng.sample(range(12, 300), 250)
    }
    data_dir = tmp_path_factory.mktemp("tangled")
    for stream, parents_by_shard in {
        "chain": chain,
        "row": pairwise_merges,
        "web": random_dag,
    }.items():
        append_to_table(
            data_dir, "shard_listing", make_listing_rows(parents_by_shard, stream)
        )
    return str(data_dir)


def test_shard_ancestors_match_sql_at_any_depth(spark, tangled_dir):
    ancestors_df = resharding.shard_ancestors(spark, tangled_dir)
    assert_matches_sql(ancestors_df, tangled_dir, resharding_sql.SHARD_ANCESTORS)


def test_shard_families_match_sql_on_deep_and_wide_graphs(spark, tangled_dir):
    families_df = resharding.shard_families(spark, tangled_dir)
    assert_matches_sql(families_df, tangled_dir, resharding_sql.SHARD_FAMILIES)


def test_unfinished_ancestors_are_counted_once_across_multiple_paths(
    spark, tangled_dir
):
    streams = ("chain", "row", "web")
    append_to_table(tangled_dir, "subscriptions", [("c", stream) for stream in streams])
    append_to_table(tangled_dir, "checkpoint_commits", [])
    closed_shards = [
        (stream, f"shard-{n}", 1, None, True)
        for stream in streams
        for n in range(0, 300, 3)
    ]
    append_to_table(tangled_dir, "fetch_status", closed_shards)
    readable_df = resharding.readable_shards(spark, tangled_dir)
    assert_matches_sql(readable_df, tangled_dir, resharding_sql.READABLE_SHARDS)


def test_materialized_row_count_is_linear_in_chain_length(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(lineage, "materialize", materialize_and_count)
    chain = make_listing_rows({shard: (shard - 1,) for shard in range(20_000)})
    drained_schema = (
        "consumer string, stream_name string, shard_id string, drained boolean"
    )
    readable_df = lineage.flag_readable_shards(
        create_df(spark, "subscriptions", [("c", "s")]),
        create_df(spark, "shard_listing", chain),
        create_df(spark, drained_schema, []),
    )
    assert values(readable_df, "waiting_for") == list(range(20_000))
    assert max(row_counts) <= 2 * 20_000


def test_lineage_of_stream_without_resharding(spark):
    listing_df = create_df(spark, "shard_listing", make_listing_rows({0: ()}))
    assert lineage.get_shard_ancestors(listing_df).isEmpty()
    assert rows(lineage.compute_shard_families(listing_df)) == [
        ("s", "shard-0", 0, "shard-0", 1, True)
    ]


def test_lineage_cycle_raises_error(spark):
    listing_df = create_df(
        spark, "shard_listing", make_listing_rows({0: (1,), 1: (2,), 2: (0,)})
    )
    with pytest.raises(DataError, match="cycle"):
        lineage.compute_shard_generations(listing_df)
