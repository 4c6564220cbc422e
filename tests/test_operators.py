"""Tests for the merge, constraint, quantile, history and connected component operators against reference results."""

import random
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from maisonry.operators.components import connected_components
from maisonry.operators.constraints import split_by_validity, validate_rows
from maisonry.operators.history import slice_history, with_neighbours
from maisonry.operators.merge import deduplicate_batch, upsert
from maisonry.operators.quantiles import (
    MAX_BRACKET_VALUES,
    exact_quantiles,
    trailing_quantiles,
    compress_values,
)
from maisonry.schemas import COMMUNES
from tests.support import assert_same_rows, make_df, collect_dicts, collect_tuples

nullable_int = st.none() | st.integers(0, 5)
keyed_rows = st.dictionaries(
    nullable_int, st.tuples(nullable_int, nullable_int, nullable_int)
)


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(keyed_rows, keyed_rows)
def test_upsert_applies_column_rules_and_is_idempotent(spark, stored, incoming):
    expected = incoming | stored
    for key in stored.keys() & incoming.keys():
        (new_a, new_b, _), (_, old_b, old_c) = incoming[key], stored[key]
        expected[key] = (new_a, old_b if new_b is None else new_b, old_c)

    target_df, batch_df = (
        make_df(
            spark,
            "k int, a int, b int, c int",
            [(key, *values) for key, values in rows_by_key.items()],
        )
        for rows_by_key in (stored, incoming)
    )
    for _ in range(2):
        target_df = upsert(target_df, batch_df, ["k"], overwrite=["a"], patch=["b"])
        merged_rows = collect_tuples(target_df)
        assert (
            len(merged_rows) == len(expected)
            and {row[0]: row[1:] for row in merged_rows} == expected
        )


def test_deduplicate_batch_orders_nulls_first(spark):
    batch_df = make_df(
        spark,
        "k int, time int, id int",
        [(None, None, 9), (None, 1, 1), (None, 1, 2), (1, None, 3)],
    )
    assert collect_tuples(deduplicate_batch(batch_df, ["k"], ["time", "id"])) == [
        (None, 1, 2, 3),
        (1, None, 3, 1),
    ]
    assert collect_tuples(
        deduplicate_batch(batch_df, ["k"], ["time", "id"], keep="first")
    ) == [(None, None, 9, 3), (1, None, 3, 1)]


def test_validation_reports_first_violation_and_fills_defaults(spark):
    expected_verdicts = {
        (1, "a", "first", None, 1.0): "duplicate",
        (2, "a", "é" * 200, 2**31 - 1, 999.9999994): "valid",
        (3, "a", "x", 2**31, 1.0): "out_of_range",
        (4, "b", "x", 1, -999.9999996): "out_of_range",
        (5, "c", "x" * 201, 2**31, None): "too_long",
        (6, "d" * 11, None, None, None): "null_value",
        (7, "", "", None, None): "valid",
    }
    df = make_df(
        spark,
        "n int, code_insee string, nom string, population bigint, latitude double",
        expected_verdicts,
    )
    validated_df = validate_rows(df, COMMUNES, order="n")
    assert [
        verdict for _, verdict in collect_tuples(validated_df, "n", "verdict")
    ] == list(expected_verdicts.values())

    valid_df, rejected_df = split_by_validity(validated_df, COMMUNES)
    assert dict(valid_df.dtypes) == COMMUNES.columns
    assert valid_df.filter("updated_at IS NOT NULL").count() == 2
    assert collect_tuples(rejected_df, "n", "population")[1] == (3, 2**31)


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(1)
    return {
        "spread": [rng.lognormvariate(8, 0.4) for _ in range(30_000)],
        "narrow": [2000 + rng.random() / 100 for _ in range(9000)] + [300.0, 1e9],
        "tied": [rng.choice([1.0, 2.0, 2.0, 2.0, 9.0]) for _ in range(10_000)],
        "signed": [-1e12, -3.0, -0.0, 0.0, 1e-9, 4.0, 1e12],
        "pair": [1.0, 50_000.0],
        None: [7.5],
    }


def test_exact_quantiles_match_numpy(spark, samples):
    df = make_df(
        spark,
        "k string, x double",
        [(k, x) for k, values in samples.items() for x in [*values, None]],
    )
    fractions = {"lowest": 0, "q1": 0.25, "middle": 0.5, "p93": 0.93, "highest": 1}
    expected = [
        {"k": k, "n": len(values), "mean": statistics.fmean(values)}
        | {
            name: float(np.quantile(values, fraction))
            for name, fraction in fractions.items()
        }
        for k, values in samples.items()
    ]
    assert_same_rows(
        collect_dicts(exact_quantiles(df, ["k"], "x", fractions)), expected
    )


def test_medians_and_means_are_exact_under_any_partitioning(spark, samples):
    values = samples["spread"]
    for num_partitions in (1, 7):
        df = make_df(spark, "k int, x double", [(1, x) for x in values]).repartition(
            num_partitions
        )
        actual_df = exact_quantiles(df, ["k"], "x", {"median": 0.5})
        assert collect_tuples(actual_df, "mean", "median") == [
            (statistics.fmean(values), statistics.median(values))
        ]


def test_compress_values_bounds_distinct_values_for_dense_group(spark):
    dense_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "1 AS k", "if(id = 0, 50000, 3000 + id / 400000) AS value"
    )
    compressed_df = compress_values(dense_df, ["k"], [0.5])
    assert compressed_df.select("moved").distinct().count() <= MAX_BRACKET_VALUES
    actual_df = exact_quantiles(dense_df, ["k"], "value", {"median": 0.5})
    assert collect_tuples(actual_df, "n", "median") == [
        (400_000, (3000.5 + (3000 + 200_001 / 400_000)) / 2)
    ]


def test_exact_quantiles_support_multiple_groups_per_key(spark, samples):
    df = make_df(
        spark,
        "k string, x double",
        [(k, x) for k, values in samples.items() for x in values],
    )
    groups = F.array(F.struct(F.col("k").alias("g")), F.struct(F.lit("all").alias("g")))
    actual_df = exact_quantiles(
        df, ["k"], "x", {"median": 0.5}, min_count=3, groups=groups
    )
    values_by_group = samples | {
        "all": [x for values in samples.values() for x in values]
    }
    assert dict(collect_tuples(actual_df, "g", "median")) == {
        g: statistics.median(v) for g, v in values_by_group.items() if len(v) >= 3
    }


def test_trailing_quantiles_match_numpy_for_dense_sparse_and_missing_months(
    spark, samples
):
    values_by_month = {
        ("hot", month): values
        for month, values in zip((1, 2, 3, 4, 5, 9), samples.values())
    }
    values_by_month |= {
        (None, 2): samples["narrow"],
        (None, 3): samples["signed"],
        ("calm", 2): samples["pair"],
    }
    rows = [
        (k, date(2025, month, 1), x)
        for (k, month), values in values_by_month.items()
        for x in [*values, None]
    ]
    fractions = {"lowest": 0, "middle": 0.5, "p93": 0.93}
    expected = []
    for k, end_month in {
        (k, month + offset) for k, month in values_by_month for offset in range(3)
    }:
        window_values = [
            x
            for month in range(end_month - 2, end_month + 1)
            for x in values_by_month.get((k, month), ())
        ]
        quantiles = {
            name: float(np.quantile(window_values, fraction))
            for name, fraction in fractions.items()
        }
        expected.append(
            {
                "k": k,
                "m": date(2025, end_month, 1),
                "n": len(window_values),
                **quantiles,
            }
        )
    actual_df = trailing_quantiles(
        make_df(spark, "k string, m date, x double", rows),
        ["k"],
        "m",
        "x",
        fractions,
        3,
    )
    assert_same_rows(collect_dicts(actual_df), expected)


@pytest.mark.parametrize("with_wide_month", [False, True])
def test_trailing_quantiles_handle_null_keys_duplicates_and_many_ties(
    spark, with_wide_month
):
    num_ties = MAX_BRACKET_VALUES + 1
    november = date(1999, 11, 1)
    december = date(1999, 12, 1)
    january = date(2000, 1, 1)
    february = date(2000, 2, 1)
    december_values = [10.0 + n for n in range(3 * num_ties if with_wide_month else 1)]
    rows = num_ties * [(None, november, 5.0)] + [
        (None, december, x) for x in december_values
    ]
    rows += [
        ("a", november, 1.0),
        ("a", november, 1.0),
        ("a", january, 3.0),
        ("b", november, None),
    ]
    df = make_df(spark, "k string, m date, x double", rows)
    assert collect_tuples(
        trailing_quantiles(df, ["k"], "m", "x", {"median": 0.5}, 2)
    ) == [
        (None, november, num_ties, 5),
        (
            None,
            december,
            num_ties + len(december_values),
            statistics.median(num_ties * [5.0] + december_values),
        ),
        (None, january, len(december_values), statistics.median(december_values)),
        *[
            ("a", november, 2, 1),
            ("a", december, 2, 1),
            ("a", january, 1, 3),
            ("a", february, 1, 3),
        ],
    ]
    assert (
        trailing_quantiles(df.limit(0), ["k"], "m", "x", {"median": 0.5}, 2).count()
        == 0
    )


def test_sliced_history_matches_single_window(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            t,
            t if rng.random() < 0.02 else None,
        )
        for t in range(400)
    ]
    df = make_df(spark, "k string, t int, x int", rows)
    sliced_df = slice_history(df, ["k"], ["t"])
    assert sliced_df.filter("k = 'hot'").select("_slice").distinct().count() > 4

    window = Window.partitionBy("k").orderBy("t")
    expected_df = df.filter("t NOT BETWEEN 100 AND 250").select(
        *(
            "k",
            "t",
            F.row_number().over(window).alias("position"),
            F.lead("t").over(window).alias("next_t"),
        ),
        F.last("x", True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous_x"),
    )
    actual_df = with_neighbours(
        sliced_df.filter("t NOT BETWEEN 100 AND 250"),
        ["k"],
        ["t"],
        previous=["x"],
        following=["t"],
    )
    assert collect_tuples(actual_df, *expected_df.columns) == collect_tuples(
        expected_df
    )


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    nodes = [f"n{n}" for n in random.Random(3).sample(range(1000), 500)]
    chain = nodes[:200]
    star = nodes[200:498]
    pair = nodes[498:]
    edges = [
        (1, *endpoints)
        for endpoints in [
            *zip(chain, chain[1:]),
            *((star[0], leaf) for leaf in star),
            pair,
            pair[::-1],
        ]
    ]
    edges.append((2, chain[0], star[0]))

    nodes_by_component = defaultdict(set)
    labels_df = connected_components(
        make_df(spark, "g int, a string, b string", edges), ["g"]
    )
    for graph, node, component in collect_tuples(labels_df, "g", "node", "component"):
        nodes_by_component[graph, component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, pair, [chain[0], star[0]]])
    )
    assert all(
        component in members for (_, component), members in nodes_by_component.items()
    )
