"""Tests for the physical plan properties that queries need in order to scale to much larger data."""

import re

import pytest
from pyspark.sql import functions as F

from maisonry.catalog import QUERIES
from maisonry.operators import frames, quantiles
from maisonry.operators.frames import broadcast_if_small, null_safe_join, spread
from maisonry.prices import statistics
from maisonry.session import materialize


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    "name",
    ["department_prices_from_sales", "price_drift", "price_rollup", "price_map_cells"],
)
def test_median_queries_scan_register_once_and_shuffle_prices_once(
    spark, data_dir, plan_of, nothing_is_small, monkeypatch, name
):
    captured_dfs = []
    for module in (frames, quantiles, statistics):
        monkeypatch.setattr(
            module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
        )
    captured_dfs.append(QUERIES[name](spark, str(data_dir / "sf0.001")))
    plan = "".join(plan_of(df) for df in captured_dfs if df.sparkSession is spark)
    assert len(re.findall(r"FileScan.*valeur_fonciere", plan)) == 1
    assert re.findall(r"partial_percentile\((\w+)", plan) == ["moved"]
    assert not re.search(
        "Exchange.*(value|prix_m2)#|collect_list|SinglePartition", plan
    )


def test_trailing_quantiles_explode_after_last_shuffle(spark, plan_of):
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "id % 7 AS k", "add_months('2020-01-01', id % 30) AS m", "id AS x"
    )
    plan = plan_of(
        quantiles.trailing_quantiles(df, ["k"], "m", "x", {"median": 0.5}, 12)
    )
    assert plan.rindex("Generate explode") < plan.index("Exchange")


def test_trailing_quantiles_sort_once_and_scale_partitions_with_row_count(
    spark, plan_of
):
    def get_plan(row_count):
        df = spark.range(0, row_count, 1, 4).selectExpr(
            "id % 70 AS k", "make_date(2020, 1 + id % 3, 1) AS m", "id AS x"
        )
        return plan_of(
            quantiles.trailing_quantiles(df, ["k"], "m", "x", {"median": 0.5}, 12)
        )

    small_plan = get_plan(1000)
    large_plan = get_plan(450_000)
    assert re.findall(r"Generate|Sort|\w*Aggregate|Exchange", large_plan) == [
        "Generate",
        "Sort",
        "Exchange",
    ]
    assert [
        re.search(r"hashpartitioning\(k#\d+L, (\d+)", plan)[1]
        for plan in (small_plan, large_plan)
    ] == ["2", "5"]


def test_clean_sales_uses_column_pruning_and_predicate_pushdown(
    spark, data_dir, plan_of, nothing_is_small
):
    plan = plan_of(QUERIES["clean_sales"](spark, str(data_dir / "sf0.001")))
    assert re.search(r"PushedFilters: \[.*nature_mutation.*type_local", plan)
    assert not re.search("Exchange|Python|adresse_nom_voie", plan)


@pytest.mark.parametrize(
    "name",
    ["places_within", "nearest_commune", "sale_financing_cost", "price_outliers"],
)
def test_lookups_do_not_shuffle_register(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, str(data_dir / "sf0.001")))
    assert not re.search("Exchange (hash|range)|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["commune_ranking", "cheapest_sources"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, data_dir, plan_of, name
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(QUERIES[name](spark, str(data_dir / "sf0.001"))),
    )


def test_skewed_key_is_split_when_joined_with_its_own_aggregate(
    spark, settings, plan_of, nothing_is_small
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 50_000, 1, 4).withColumn(
        "key", F.when(F.col("id") % 100 == 0, F.col("id"))
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in plan_of(joined_df.agg(F.sum(F.col("id") + F.col("count"))))


def test_broadcast_if_small_respects_row_limit(spark, plan_of, nothing_is_small):
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("Broadcast" in plan_of(joined_df)) == is_broadcast


def test_spread_repartitions_only_scans_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(0, 100 * cores, 1, cores).filter("id < 100")
    large_df = spark.range(0, 100, 1, 10 * cores)
    assert spread(skewed_df).select(F.spark_partition_id()).distinct().count() == cores
    assert spread(large_df) is large_df
