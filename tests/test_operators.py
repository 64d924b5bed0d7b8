import random
from datetime import date, datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import desc

from tests.support.answers import bfs_distances
from tests.support.compare import assert_same_rows, column, rows
from tillhouse.operators import (
    components,
    duplicates,
    incremental,
    joins,
    paths,
    ranking,
    schemas,
)
from tillhouse.operators.frames import create_literal_df


@pytest.fixture
def pairs(spark):
    return lambda *records: create_literal_df(
        spark, records, "key bigint, value bigint"
    )


def test_null_join_keys_match_only_in_null_safe_mode(pairs):
    left_df = pairs((1, 1), (None, 2), (3, 3))
    right_df = pairs((1, 0), (1, 0), (None, 0))
    assert column(joins.matched_rows(left_df, right_df, ["key"]), "value") == [1]
    assert sorted(
        column(joins.unmatched_rows(left_df, right_df, ["key"]), "value")
    ) == [2, 3]
    assert column(
        joins.unmatched_rows(left_df, right_df, ["key"], nulls_match=True), "value"
    ) == [3]


def test_flag_first_marks_one_row_per_key_among_exact_duplicates(pairs):
    df = pairs(
        *[(1, 5)] * 40, *[(1, 6)] * 40, *[(None, None)] * 9, (None, 0)
    ).repartition(7)
    flagged = rows(duplicates.flag_first(df, ["key"], ["value"], "first"))
    assert len(flagged) == 90
    assert_same_rows(
        [row for row in flagged if row[2]], [(1, 5, True), (None, None, True)]
    )


def test_running_totals_accumulate_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    weights = {1: [n % 7 for n in range(300)], 2: [4], None: [2] * 50}
    records = [
        (key, index, weight)
        for key, group in weights.items()
        for index, weight in enumerate(group)
    ]
    df = create_literal_df(session, records, "key bigint, at bigint, weight bigint")
    assert_same_rows(
        rows(
            ranking.running_totals(df, ["key"], ["at"], ["weight"]),
            "key",
            "at",
            "weight_before",
            "weight_total",
        ),
        [
            (key, index, prefix_sum, sum(group))
            for key, group in weights.items()
            for index, prefix_sum in enumerate(accumulate(group[:-1], initial=0))
        ],
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ties_share_rank_and_nulls_sort_lowest(pairs, keys):
    df = pairs((1, 9), (1, 9), (1, -4), (1, None), (1, None), (1, 0))
    ranked_df = ranking.with_rank(
        df, "value", "rank", keys=keys, descending=True, size_name="size"
    )
    expected = [(9, 1), (9, 1), (0, 3), (-4, 4), (None, 5), (None, 5)]
    assert_same_rows(rows(ranked_df), [(1, value, rank, 6) for value, rank in expected])


def test_top_per_group_ranks_across_partitions(pairs):
    df = pairs(*[(1, n) for n in range(100)], (2, 7)).repartition(6)
    top_df = ranking.top_per_group(df, ["key"], [desc("value")], 2, "rank")
    assert_same_rows(rows(top_df), [(1, 99, 1), (1, 98, 2), (2, 7, 1)])


def test_lookback_excludes_cutoff_and_keeps_all_rows_for_empty_target(spark):
    latest = datetime(2024, 3, 10, 8)
    cutoff = datetime(2024, 3, 7, 8)
    after_cutoff = cutoff + timedelta(seconds=1)
    df = create_literal_df(
        spark, zip([latest, after_cutoff, cutoff, None]), "at timestamp"
    )
    recent_df = df.where(
        incremental.within_lookback(
            incremental.latest_time(df, "at"), "at", timedelta(days=3)
        )
    )
    assert column(recent_df, "at") == [latest, after_cutoff]
    empty_watermark = incremental.latest_time(df.limit(0), "at")
    assert (
        df.where(
            incremental.within_lookback(empty_watermark, "at", timedelta(days=3))
        ).count()
        == 4
    )


def test_upsert_replaces_all_rows_with_matching_key(pairs):
    merged_df = incremental.upsert(
        pairs((1, 1), (1, 2), (2, 3)), pairs((1, 9), (4, 4), (4, 4)), ["key"]
    )
    assert_same_rows(rows(merged_df), [(1, 9), (2, 3), (4, 4), (4, 4)])


def test_upsert_newer_ignores_stale_versions(pairs):
    target_df = pairs((1, 5), (2, 5), (3, None), (4, 5), (6, None))
    updates_df = pairs((1, 4), (2, 6), (2, 3), (3, 1), (4, 5))
    merged_df = incremental.upsert_newer(target_df, updates_df, ["key"], "value")
    assert_same_rows(
        rows(merged_df), [(1, 5), (2, 6), (3, 1), (4, 5), (4, 5), (6, None)]
    )


def test_enforce_schema_matches_columns_by_name_and_type(pairs):
    assert schemas.enforce_schema(pairs(), "value bigint, key bigint", "t").columns == [
        "value",
        "key",
    ]
    with pytest.raises(
        schemas.SchemaMismatch,
        match="t: day is missing; value is extra; key is bigint, not int",
    ):
        schemas.enforce_schema(pairs(), "key int, day date", "t")


def test_connected_components_match_bfs_on_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(150)),
        *[(5000, leaf) for leaf in range(1000, 1200)],
        (-7, -7),
        (2**62, -(2**62)),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    adjacency = {}
    for a, b in edges:
        if a != b:
            adjacency.setdefault(a, []).append(b)
            adjacency.setdefault(b, []).append(a)
    actual = {}
    for node, label in rows(
        components.connected_components(
            create_literal_df(spark, edges, "node bigint, other bigint")
        )
    ):
        actual.setdefault(label, set()).add(node)
    assert set(map(frozenset, actual.values())) == {
        frozenset(bfs_distances(adjacency, [node])) for node in adjacency
    }


def test_transitive_closure_has_no_depth_limit_and_minimizes_hops_not_edge_count(spark):
    cycle = [(str(node), str((node + 1) % 40), 1) for node in range(40)]
    edges = create_literal_df(
        spark, [*cycle, ("0", "9", 50)], "start_iri string, end_iri string, hops bigint"
    )
    expected = [
        (str(start), str(end), (end - start - 1) % 40 + 1)
        for start in range(40)
        for end in range(40)
    ]
    assert_same_rows(
        rows(
            paths.transitive_closure(
                edges, lambda frontier: paths.compose(frontier, edges)
            )
        ),
        expected,
    )
