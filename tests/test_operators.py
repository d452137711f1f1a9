"""Test the generic operators against brute-force results on skewed data (a third of the rows share one key)."""

import math
import random
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.operators.graphs import connected_components, find_roots
from loanlens.operators.groups import (
    count_values,
    first_per_key,
    last_per_key,
    find_duplicate_keys,
    top_k_per_key,
)
from loanlens.operators.lookup import lookup
from loanlens.operators.ranks import (
    exact_quantiles,
    histogram_quantiles,
    compute_classification_metrics,
)
from loanlens.operators.sampling import draw_sample
from loanlens.operators.sequences import (
    BLOCK,
    collapse_consecutive_states,
    with_blocks,
    with_lookback,
)
from loanlens.session import session_settings
from loanlens.sources.tables import create_small_dataframe
from tests.support import final_plan, collect_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def rows():
    """Return (key, row_id, value) tuples ordered by row_id."""
    rng = random.Random(5)
    keys = ["hot", "hot", "hot", None, "", "a", "b", "c"]
    return [
        (rng.choice([*keys, f"once {row_id}"]), row_id, rng.choice([0, 0, 1, 2, None]))
        for row_id in range(900)
    ]


@pytest.fixture
def table(spark, rows):
    return create_small_dataframe(
        spark,
        random.Random(6).sample(rows, len(rows)),
        "k string, row_id bigint, v int",
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


def group_by_key(rows) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    return groups


def test_first_last_and_top_k_per_key(table, rows):
    groups = group_by_key(rows).values()
    assert Counter(collect_rows(first_per_key(table, ["k"], ["row_id"]))) == Counter(
        group[0] for group in groups
    )
    assert Counter(collect_rows(last_per_key(table, ["k"], ["row_id"]))) == Counter(
        group[-1] for group in groups
    )
    expected_top_k = Counter(
        (*row, rank) for group in groups for rank, row in enumerate(group[:3], 1)
    )
    assert (
        Counter(collect_rows(top_k_per_key(table, ["k"], ["row_id"], 3, "place")))
        == expected_top_k
    )


def test_top_k_applies_partial_limit_before_shuffle(table):
    assert "3, Partial" in final_plan(
        top_k_per_key(table, ["k"], ["row_id"], 3, "place")
    )


def test_two_stage_top_k_above_window_group_limit_threshold(spark):
    df = spark.range(0, 30_000, 1, 3).selectExpr("id % 2 AS k", "id")
    expected = [
        (key, 2 * index + key, index + 1) for key in (0, 1) for index in range(1_500)
    ]
    assert (
        sorted(collect_rows(top_k_per_key(df, ["k"], ["id"], 1_500, "place")))
        == expected
    )


def test_count_values_applies_filter(table, rows):
    expected = Counter(key for key, _, value in rows if key is not None and value == 1)
    assert (
        dict(collect_rows(count_values(table, {"k": "v = 1"}), "value", "row_count"))
        == expected
    )


def test_find_duplicate_keys_returns_first_row_id_and_count(table, rows):
    expected = {
        (key, group[0][1], len(group))
        for key, group in group_by_key(rows).items()
        if len(group) > 1
    }
    assert set(collect_rows(find_duplicate_keys(table, ["k"]))) == expected


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_null_safe_join(spark, table, how):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("hot", 2), (None, 1), ("unused", 0)], "k string, least int"
    )
    condition = F.expr("v >= least")
    expected_df = table.join(
        lookup_df.toDF("other", "least"), F.expr("k <=> other") & condition, how
    ).drop("other")
    assert collect_sorted_rows(
        lookup(table, lookup_df, ["k"], how, where=condition)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_prefiltering_fact_table_preserves_lookup_result(spark, table, how):
    keys_df = table.filter("k IS NULL OR row_id < 300").select("k").distinct()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        prefiltered_df = lookup(table, keys_df, ["k"], how, few_match=True)
    assert collect_sorted_rows(prefiltered_df) == collect_sorted_rows(
        lookup(table, keys_df, ["k"], how)
    )


def test_lookup_rejects_mismatched_join_key_types(spark, table):
    with pytest.raises(ValueError, match="same types"):
        lookup(table, spark.range(3).toDF("v"), ["v"])


def test_lookup_broadcasts_only_when_measured_size_is_below_threshold(spark):
    facts_df = spark.range(1000).toDF("k")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        narrow_df, wide_df = (
            lookup(facts_df, facts_df.selectExpr("k", f"repeat(k, {n}) AS text"), ["k"])
            for n in (1, 100)
        )
    assert "strategy=broadcast" in narrow_df._jdf.queryExecution().analyzed().toString()
    assert (
        "strategy=broadcast" not in wide_df._jdf.queryExecution().analyzed().toString()
    )


def test_lookup_spreads_identical_hot_key_rows_across_partitions(spark):
    facts_df = spark.range(90_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup(facts_df, spark.range(90_000).toDF("k"), ["k"], "inner")
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 9_000


@pytest.mark.usefixtures("as_if_large")
def test_blocks_preserve_order_and_split_hot_key_with_tied_timestamps(spark):
    events_df = spark.range(30_000).selectExpr("'hot' AS k", "0 AS time", "id")
    blocks = [
        block
        for _, block in collect_sorted_rows(
            with_blocks(events_df, ["k"], ["time", "id"]), "id", BLOCK
        )
    ]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) < len(blocks) / 4


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("reach", [1, 3, 60])
def test_lookback_matches_native_window(table, monkeypatch, reach):
    # Make blocks much shorter than the lookback so that it spans many blocks.
    monkeypatch.setattr("loanlens.operators.sequences.BLOCK_ROWS_PER_REACH", 0)

    def build_window_columns(window):
        return {
            "far": F.lag("v", reach).over(window),
            "total": F.sum("v").over(window.rowsBetween(-reach, -1)),
        }

    expected_df = table.withColumns(
        build_window_columns(Window.partitionBy("k").orderBy("row_id"))
    )
    assert collect_sorted_rows(
        with_lookback(table, ["k"], ["row_id"], reach, build_window_columns)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "state", ["v", "row_id DIV 400"], ids=["short", "across many blocks"]
)
def test_collapse_consecutive_states_matches_run_length_encoding(table, state):
    states_df = table.selectExpr("k", "row_id", f"{state} AS state", "1 AS length")
    expected = Counter()
    for key, group in group_by_key(collect_sorted_rows(states_df)).items():
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        for run, next_run in zip(runs, [*runs[1:], None], strict=True):
            expected[
                key, run[0][2], run[0][1], next_run and next_run[0][1], len(run)
            ] += 1
    assert (
        Counter(
            collect_rows(
                collapse_consecutive_states(
                    states_df, ["k"], ["row_id"], ["state"], {"length": F.sum}
                )
            )
        )
        == expected
    )


@pytest.mark.usefixtures("either_route")
def test_quantiles_match_nearest_rank_method(table):
    quantiles = {"lowest": 0, "tenth": 0.1, "median": 0.5, "highest": 1}
    values_df = table.selectExpr("k", "v * (row_id % 70) AS x")
    expected = Counter()
    for key, group in group_by_key(
        collect_sorted_rows(values_df.dropna(subset="x"))
    ).items():
        ranks = (
            max(math.ceil(round(quantile * len(group), 9)), 1)
            for quantile in quantiles.values()
        )
        expected[key, len(group), *(group[rank - 1][1] for rank in ranks)] += 1
    histogram_df = (
        values_df.dropna(subset="x")
        .groupBy("k", "x")
        .agg(F.count("*").alias("row_count"))
    )
    assert (
        Counter(collect_rows(exact_quantiles(values_df, ["k"], "x", quantiles)))
        == expected
    )
    assert (
        Counter(collect_rows(histogram_quantiles(histogram_df, ["k"], "x", quantiles)))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_auc_and_brier_score_match_brute_force(table):
    scored_df = table.selectExpr(
        "k", "DOUBLE(row_id % 90) / 90 AS score", "INT(v <=> 0) AS outcome"
    )
    metrics = {
        row.k: row
        for row in compute_classification_metrics(
            scored_df, ["k"], "score", "outcome"
        ).collect()
    }
    for key, group in group_by_key(collect_rows(scored_df)).items():
        positives, negatives = (
            [score for _, score, outcome in group if outcome == label]
            for label in (1, 0)
        )
        concordance = [
            (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
        ]
        assert metrics[key].auc == (
            pytest.approx(sum(concordance) / len(concordance)) if concordance else None
        )
        assert metrics[key].brier_score == pytest.approx(
            sum((s - o) ** 2 for _, s, o in group) / len(group)
        )


@pytest.mark.parametrize(
    ("table_size", "size", "parts"),
    [
        (2000, {"share": 0.06}, (40, 40, 40)),
        (75, {"share": 0.06}, (2, 1, 1)),
        (25, {"share": 0.06}, (1, 1, 0)),
        (200_000, {"count": 50_000}, (16_667, 16_667, 16_666)),
        (10, {"count": 30}, (4, 3, 3)),
        (0, {"share": 1}, (0, 0, 0)),
    ],
)
def test_sample_sizes_are_exact_and_round_half_to_even(spark, table_size, size, parts):
    df = spark.range(table_size).toDF("row_id")
    sample = draw_sample(df, seed=1, parts=3, **size)
    counts = dict(collect_rows(df.groupBy(sample.part).count()))
    assert sample.sizes == tuple(counts.get(part, 0) for part in (1, 2, 3)) == parts


def test_sample_depends_on_seed_but_not_partitioning(table):
    def collect_sample(df, seed):
        return collect_sorted_rows(
            df.filter(draw_sample(df, seed=seed, share=0.1).picked)
        )

    assert (
        collect_sample(table, 1)
        == collect_sample(table.repartition(7), 1)
        != collect_sample(table, 2)
    )


@pytest.mark.parametrize(
    "size",
    [{}, {"share": 0.1, "count": 1}, {"share": 1.5}, {"count": 1, "row_key": "v"}],
)
def test_draw_sample_rejects_invalid_arguments(table, size):
    with pytest.raises(ValueError):
        draw_sample(table, seed=1, **size)


@pytest.mark.usefixtures("either_route")
def test_find_roots_matches_brute_force_traversal(spark):
    rng = random.Random(7)
    names = [f"n{number}" for number in rng.sample(range(1000), 400)]
    parents = {
        name: rng.choice([None, "unknown", name, names[0], names[0], rng.choice(names)])
        for name in names
    }
    parents |= dict(zip(names[100:200], names[101:201], strict=True))
    parents |= dict(zip(names[210:300], [*names[211:300], names[263]], strict=True))

    def walk_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return node, min(path[path.index(parents[path[-1]]) :]), True
            path.append(parents[path[-1]])
        return node, path[-1], False

    roots_df = find_roots(
        create_small_dataframe(spark, parents.items(), "node string, parent string")
    )
    assert collect_sorted_rows(roots_df) == sorted(map(walk_to_root, names))


def test_connected_components_match_brute_force_set_merging(spark):
    rng = random.Random(8)
    nodes = rng.sample(range(1000), 400)
    chain_edges = list(zip(nodes[:150], nodes[1:151], strict=True))
    star_edges = [(nodes[151], node) for node in nodes[152:280]]
    edges = (
        chain_edges
        + star_edges
        + star_edges[:9]
        + [tuple(rng.sample(nodes[280:], 2)) for _ in range(60)]
    )
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    components_df = connected_components(
        create_small_dataframe(spark, edges, "node int, other int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )
