"""Test the generic operators against simple single-machine reference implementations."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests import brute_force
from tests.support import assert_same_rows, plan, sorted_rows
from toolscape.limits import SMALL_TABLE_BYTES_KEY
from toolscape.operators import quantiles
from toolscape.operators.columns import cast_types, require_columns
from toolscape.operators.components import connected_components
from toolscape.operators.dedup import first_per_key, last_per_key
from toolscape.operators.differences import diff_tables
from toolscape.operators.frontier import pareto_frontier
from toolscape.operators.joins import filter_by_keys, lookup_join
from toolscape.operators.quantiles import exact_quantiles
from toolscape.operators.ranking import (
    max_before,
    sum_before,
    with_row_number,
    with_running,
)
from toolscape.operators.sampling import frequent_values
from toolscape.operators.typos import one_edit_pairs
from toolscape.plans.cleaning import TIERING
from toolscape.sources.scratch import store
from toolscape.sources.tables import create_small_table

PROBABILITIES = {"least": 0, "third": 0.33, "half": 0.5, "most": 1}


@pytest.fixture
def dice() -> random.Random:
    return random.Random(0)


def test_require_columns_reports_missing_columns(spark):
    require_columns(spark.range(1), ["id"])
    with pytest.raises(ValueError, match="Missing columns: ID, rating"):
        require_columns(spark.range(1), ["ID", "id", "rating"])


def test_cast_to_bigint_truncates_decimals(spark):
    df = create_small_table(spark, [("3.7", 2.9, 5)], "a string, b double, c int")
    assert sorted_rows(
        cast_types(df, {"a": "bigint", "b": "bigint", "c": "double", "absent": "int"})
    ) == [(3, 2, 5.0)]


def test_deduplication_preserves_whole_rows_and_null_keys(spark):
    rows = [(3, "a", "z"), (1, "a", None), (4, None, "x"), (2, None, "y")]
    df = create_small_table(spark, rows, "id int, k string, v string")
    assert sorted_rows(first_per_key(df, ["k"], ["id"], n=F.count("*"))) == [
        (1, "a", None, 2),
        (2, None, "y", 2),
    ]
    assert sorted_rows(last_per_key(df, ["k"], ["id"])) == [
        (3, "a", "z"),
        (4, None, "x"),
    ]


def test_quantiles_match_numpy(either, dice):
    groups = {
        "narrow": [1e9 + dice.random() * 1e-3 for _ in range(500)] + [1e9 + 5],
        "wide": [
            dice.choice([-1, 1]) * 10 ** dice.uniform(-300, 300) for _ in range(60)
        ],
        "tied": [float(dice.randrange(3)) for _ in range(100)],
        "lone": [7.0],
        None: [4.4, 4.7],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    df = create_small_table(either, [*rows, ("unknown", None)], "g string, x double")
    actual = {
        row.g: row[2:]
        for row in exact_quantiles(df, ["g"], ["x"], PROBABILITIES).collect()
    }
    assert actual == {
        name: pytest.approx(
            (len(values), *np.quantile(values, list(PROBABILITIES.values()))),
            rel=1e-14,
            abs=0,
        )
        for name, values in groups.items()
    }


def test_quantiles_of_cent_precision_prices_converge_in_one_pass(
    distributed, dice, monkeypatch
):
    calls, original_spans = [], quantiles._spans
    monkeypatch.setattr(
        quantiles, "_spans", lambda *args: calls.append(args) or original_spans(*args)
    )
    prices = [dice.randrange(99_900, 100_000) / 100 for _ in range(300)]
    actual = exact_quantiles(
        create_small_table(distributed, list(zip(prices)), "x double"),
        [],
        ["x"],
        PROBABILITIES,
    ).first()
    assert actual[2:] == pytest.approx(
        tuple(np.quantile(prices, list(PROBABILITIES.values()))), rel=1e-14
    )
    assert len(calls) == 1


def test_quantile_weights_are_equivalent_to_repeated_rows(either, dice):
    rows = [(dice.random(), dice.randrange(1, 9)) for _ in range(40)]
    actual = exact_quantiles(
        create_small_table(either, rows, "x double, n bigint"),
        [],
        ["x"],
        PROBABILITIES,
        "n",
    ).first()
    repeated = np.repeat(*zip(*rows))
    assert actual[1:] == pytest.approx(
        (len(repeated), *np.quantile(repeated, list(PROBABILITIES.values())))
    )


def test_boundary_value_falls_in_lower_tier(either):
    tiers = (
        TIERING.overall(either.range(101), {"tier": "id"})
        .groupBy("tier")
        .agg(F.max("id"))
    )
    assert dict(tiers.collect()) == {"Low": 33, "Mid": 67, "High": 100}


def test_running_aggregates_match_window_functions(either, dice):
    rows = [
        (
            dice.choice(["hot"] * 8 + ["a", "b", None, None]),
            n,
            dice.choice([1, 5, -2, None]),
        )
        for n in range(300)
    ]
    df = create_small_table(either, rows, "g string, n int, v bigint")
    window = "OVER (PARTITION BY g ORDER BY n DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert_same_rows(
        with_running(
            df, ["g"], [desc("n")], total=sum_before("v"), peak=max_before("v")
        ),
        df.selectExpr(
            "*", f"coalesce(sum(v) {window}, 0) AS total", f"max(v) {window} AS peak"
        ),
    )


def test_row_numbers_are_consecutive_across_partitions(distributed):
    assert sorted_rows(with_row_number(distributed.range(50), [desc("id")])) == [
        (n, 50 - n) for n in range(50)
    ]


@pytest.mark.parametrize(
    ("how", "match_nulls"),
    [("left", False), ("inner", True), ("semi", True), ("anti", False)],
)
def test_lookup_join_matches_standard_join(either, dice, how, match_nulls):
    df = create_small_table(
        either,
        [(dice.choice([0, 0, None, n]), n) for n in range(90)],
        "k bigint, n int",
    )
    lookup = create_small_table(
        either,
        [(0, "a"), (0, "b"), (None, "c"), (7, "d"), (-1, "e")],
        "k int, v string",
    )
    condition = df.k.eqNullSafe(lookup.k) if match_nulls else df.k == lookup.k
    assert_same_rows(
        lookup_join(df, lookup, ["k"], how, match_nulls),
        df.join(lookup, condition, how).drop(lookup.k),
    )


@pytest.mark.parametrize(
    ("how", "match_nulls"),
    [("left", False), ("inner", True), ("semi", True), ("anti", False)],
)
def test_lookup_join_broadcasts_only_hot_keys_of_large_lookup(spark, how, match_nulls):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_KEY, 20_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(20_000).selectExpr(
        "IF(id % 10 = 0, id, nullif(-(id % 3), -2)) AS k", "id AS n"
    )
    lookup = session.range(10_000, numPartitions=1).selectExpr(
        "int(nullif(id, 1)) AS k", "md5(string(id)) AS v"
    )
    joined = lookup_join(df, lookup, ["k"], how, match_nulls)
    condition = df.k.eqNullSafe(lookup.k) if match_nulls else df.k == lookup.k
    assert_same_rows(joined, df.join(lookup, condition, how).drop(lookup.k))
    assert "BroadcastHashJoin" in plan(joined) and "SortMergeJoin" in plan(joined)


def test_filter_by_keys_returns_exactly_the_matching_rows(either):
    df = either.range(5000).selectExpr("nullif(string(id), '0') AS k", "id AS n")
    keys = store(df.filter("n % 7 = 0").select("k"))
    assert sorted_rows(filter_by_keys(df, keys, ["k"]).select("n")) == [
        (n,) for n in range(0, 5000, 7)
    ]


def test_lookup_join_spreads_hot_key_across_partitions(distributed):
    df = distributed.range(4000).selectExpr("0L AS k", "id AS n")
    joined = lookup_join(
        df, distributed.range(10).selectExpr("id AS k", "-id AS v"), ["k"], "inner"
    )
    assert joined.select(spark_partition_id()).distinct().count() > 1


def test_connected_components_handles_chains_stars_and_cycles(either, dice):
    chain = dice.sample(range(-100, 100), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 540)),
        (900, 901),
        (901, 900),
        (901, 901),
    ]
    actual = connected_components(
        create_small_table(
            either, [*edges, (999, 999), (998, None)], "a bigint, b bigint"
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert sorted_rows(actual) == sorted(
        brute_force.lowest_connected(nodes, edges).items()
    )


def test_connected_components_does_not_coalesce_graph(spark, monkeypatch):
    edges = spark.range(12).selectExpr("id", "id + 3 AS next")
    monkeypatch.setattr(
        type(edges), "coalesce", lambda *_: pytest.fail("The graph was gathered")
    )
    assert sorted_rows(connected_components(edges)) == [
        (node, node % 3) for node in range(15)
    ]
    assert connected_components(edges.limit(0)).select("node", "label").collect() == []


def test_one_edit_pairs_returns_each_pair_once(spark):
    texts = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("ab🚀", repeat=size)
    ]
    df = create_small_table(
        spark,
        [*(("g", text) for text in texts * 2), ("other", "aa")],
        "g string, t string",
    )
    actual = sorted(
        (row.g, *sorted(row[1:])) for row in one_edit_pairs(df, ["g"], "t").collect()
    )
    assert actual == [
        ("g", *pair)
        for pair in combinations(sorted(texts), 2)
        if brute_force.is_one_edit_apart(*pair)
    ]


@pytest.mark.parametrize(
    "counts",
    [[-3, 0, 1, 2, 7, 8, 1000], [5], [-1, 0], [-(2**63), -1, 0, 2**62, 2**63 - 1]],
)
def test_pareto_frontier_matches_brute_force(either, dice, counts):
    def make_random_point() -> tuple:
        score = dice.randrange(6)
        count = dice.choice(counts)
        return (
            dice.choice("ab"),
            score + counts.index(count) + dice.randrange(4),
            score,
            count,
        )

    def dominates(a: tuple, b: tuple) -> bool:
        return (
            a != b and a[0] == b[0] and a[1] <= b[1] and a[2] >= b[2] and a[3] >= b[3]
        )

    rows = [make_random_point() for _ in range(250)]
    df = create_small_table(either, rows, "g string, cost int, score int, n bigint")
    actual = pareto_frontier(df, ["g"], "cost", "score", "n")
    assert sorted_rows(actual) == sorted(
        row for row in rows if not any(dominates(other, row) for other in rows)
    )


def test_frequent_values_handles_high_cardinality(spark):
    df = spark.range(50_000).selectExpr(
        "CASE WHEN id % 900 = 0 THEN -1 WHEN id < 1000 THEN NULL ELSE id END AS v"
    )
    assert sorted_rows(frequent_values(df, "v", 0.001)) == [(-1, 56, 49_002)]


def test_diff_tables_lists_changed_columns_and_ignores_float_rounding(spark):
    def make_df(*rows):
        return create_small_table(spark, rows, "k string, x double, t string")

    before = make_df(
        ("same", 0.3, None),
        ("gone", None, None),
        ("moved", 1.0, "a"),
        ("blanked", 0.0, "a"),
    )
    after = make_df(
        ("same", 0.1 + 0.2, None),
        ("new", None, None),
        ("moved", 1.001, "b"),
        ("blanked", None, "a"),
    )
    assert sorted_rows(diff_tables(before, after, ["k"]).drop("before", "after")) == [
        ("blanked", "changed", "x"),
        ("gone", "removed", None),
        ("moved", "changed", "x,t"),
        ("new", "added", None),
    ]
