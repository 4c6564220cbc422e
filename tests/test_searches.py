"""Tests that compare spatial and text similarity searches with brute-force results."""

import random
import re

import numpy as np
import pytest

from maisonry.operators.nearest import nearest_sites
from maisonry.operators.radius import radius_join
from maisonry.operators.similarity import similar_texts
from maisonry.prices.valuation import comparable_sales
from tests.by_hand import haversine_km
from tests.support import (
    assert_same_rows,
    make_df,
    parametrize_sample_queries,
    collect_dicts,
    run_statement,
    collect_tuples,
)

POSITION_SCHEMA = "latitude double, longitude double"
INVALID_POSITIONS = [(None, 2.0), (91.0, 0.0), (0.0, 180.5), (float("nan"), 1.0)]


def random_positions(seed: int, cluster_size: int) -> list[tuple[float, float]]:
    """Generate clusters in a town, at the pole and across the antimeridian, plus scattered and duplicate points."""
    rng = random.Random(seed)
    town = [(rng.gauss(47, 0.03), rng.gauss(2, 0.03)) for _ in range(3 * cluster_size)]
    pole = [
        (rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(cluster_size)
    ]
    antimeridian = [
        (rng.gauss(-17, 0.03), rng.choice([-1, 1]) * rng.uniform(179.95, 180))
        for _ in range(cluster_size)
    ]
    scattered = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(cluster_size // 4)
    ]
    return town + pole + antimeridian + scattered + cluster_size * [(47.0, 2.0)]


@pytest.mark.parametrize("radius_km", [0, 5, 3000, 30_000])
def test_radius_join_matches_brute_force(spark, radius_km):
    points = random_positions(1, 20)
    sites = random_positions(2, 20)
    expected = [
        {
            "point": point_id,
            "site": site_id,
            "distance_km": float(haversine_km(*point, *site)),
        }
        for point_id, point in enumerate(points)
        for site_id, site in enumerate(sites)
        if haversine_km(*point, *site) <= radius_km
    ]
    points_df, sites_df = (
        make_df(
            spark,
            f"{id_col} int, {POSITION_SCHEMA}",
            [(n, *coords) for n, coords in enumerate(positions + INVALID_POSITIONS)],
        )
        for id_col, positions in (("point", points), ("site", sites))
    )
    assert_same_rows(
        collect_dicts(radius_join(points_df, sites_df, radius_km)), expected
    )


@pytest.mark.parametrize(
    ("k", "keys", "max_block_rows"),
    [(1, [], 10_000), (1, [], 900), (5, ["kind"], 10_000), (5, ["kind"], 400)],
    ids=["broadcast", "too many to broadcast", "whole groups", "groups cut into cells"],
)
def test_nearest_sites_matches_brute_force(spark, k, keys, max_block_rows):
    points = [
        (n, ["rare", "lonely", None][n] if n < 3 else "usual", *coords)
        for n, coords in enumerate(random_positions(3, 160))
    ]
    sites = [
        (n, ["rare", "rare", None][n] if n < 3 else "usual", *coords)
        for n, coords in enumerate(random_positions(4, 160))
    ]
    random.Random(5).shuffle(sites)

    expected = {}
    for point_id, kind, *position in points:
        candidates = np.array(
            [
                (n, *coords)
                for n, site_kind, *coords in sorted(sites)
                if not keys or site_kind == kind
            ]
        )
        if len(candidates):
            distances = haversine_km(*position, candidates[:, 1], candidates[:, 2])
            top_k = np.argsort(distances, kind="stable")[:k]
            expected[point_id] = (
                candidates[top_k, 0].tolist(),
                pytest.approx(distances[top_k].tolist(), abs=1e-7),
            )

    invalid_rows = [(-1, "usual", *position) for position in INVALID_POSITIONS]
    points_df, sites_df = (
        make_df(spark, f"id int, kind string, {POSITION_SCHEMA}", rows + invalid_rows)
        for rows in (points, sites)
    )
    matched_df = nearest_sites(points_df, sites_df, k, keys, max_block_rows)
    actual = collect_tuples(
        matched_df.selectExpr("id", "sites.id AS ids", "distances_km")
    )
    assert actual == [(point_id, *nearest) for point_id, nearest in expected.items()]


def test_comparable_sales_scans_geocoded_sales_twice(spark, rows_read):
    sales_df = spark.range(2000).selectExpr(
        *(
            "CAST(id % 7 AS string) AS code_insee",
            "2020 + id % 3 AS annee",
            "'maison' AS type_bien",
        ),
        *(
            "sin(id) AS latitude",
            "cos(id) AS longitude",
            "id AS line_id",
            "CAST(id AS double) AS prix_m2",
        ),
    )
    sales_df = spark.createDataFrame(sales_df.toArrow())
    assert rows_read(lambda: comparable_sales(sales_df).toArrow()) == 2 * 2000


@pytest.mark.parametrize(
    "max_block_rows", [1000, 8], ids=["whole groups", "one crowded group"]
)
def test_comparable_sales_keeps_null_keys_and_duplicate_ids(spark, max_block_rows):
    shared_id_rows = [
        (None, 2024, 1.0, 7, float(price))
        for price in (900, 100, 800, 200, 700, 300, 400)
    ]
    duplicate_rows = 6 * [(None, 2025, 1.0, 8, 50.0)]
    null_year_rows = [("a", None, 1.0, 9, 10.0), ("a", None, 1.0, None, None)]
    unmatched_rows = [("b", 2025, 1.0, 10, 10.0), ("b", 2024, None, 11, 10.0)]
    schema = "code_insee string, annee smallint, latitude double, line_id bigint, prix_m2 double"
    sales_df = make_df(
        spark, schema, shared_id_rows + duplicate_rows + null_year_rows + unmatched_rows
    ).selectExpr("*", "0D AS longitude", "'' type_bien")
    actual = collect_tuples(comparable_sales(sales_df, 5, max_block_rows))
    assert actual == [
        (None, None, 2, None, 0),
        *6 * [(8, 50, 5, 300, 0)],
        (9, 10, 2, None, 0),
    ]
    assert comparable_sales(sales_df.limit(0), 5, max_block_rows).count() == 0


def test_nearest_sites_returns_no_rows_without_sites(spark):
    points_df = make_df(spark, f"id int, {POSITION_SCHEMA}", [(1, 0.0, 0.0)])
    assert nearest_sites(points_df, points_df.limit(0), k=1).count() == 0


@parametrize_sample_queries("nearest_commune")
def test_nearest_commune_matches_brute_force(result, sample):
    centres = run_statement("located_communes", sample).sort_by("code_insee")
    codes, latitudes, longitudes = centres["code_insee"].to_pylist(), *(
        centres[c].to_numpy() for c in (1, 2)
    )
    expected, nearest_cache = [], {}
    for row in run_statement("register_lines", sample).to_pylist():
        if row["located"]:
            position = row["latitude"], row["longitude"]
            if position not in nearest_cache:
                distances = haversine_km(*position, latitudes, longitudes)
                nearest_cache[position] = codes[distances.argmin()], float(
                    distances.min()
                )
            code, distance = nearest_cache[position]
            codes_match = row["code_insee"] and row["code_insee"] == code
            nearest = {
                "nearest_code": code,
                "distance_km": distance,
                "agrees": codes_match,
            }
            expected.append({"line_id": row["line_id"], **nearest})
    assert_same_rows(collect_dicts(result), expected)


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.6, 1.0])
def test_similar_texts_matches_brute_force(spark, threshold):
    rng = random.Random(6)
    syllables = ["saint ", "mont", "-le-", "É", "ville", "ac", "a", " 2", "sur"]
    texts = [
        "".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(300)
    ] + ["--", ""]
    queries, names = texts[100:], texts[:200]

    def trigrams(text):
        return {
            f"  {word} "[n : n + 3]
            for word in re.findall(r"\w+", text.lower())
            for n in range(len(word) + 1)
        }

    jaccard_scores = {
        (q, n): len(trigrams(q) & trigrams(n)) / len(trigrams(q) | trigrams(n))
        for q in queries
        for n in names
    }
    matches_df = similar_texts(
        *(
            make_df(spark, "text string", zip([*values, None]))
            for values in (queries, names)
        ),
        threshold,
    )
    assert collect_tuples(matches_df) == sorted(
        (*pair, score) for pair, score in jaccard_scores.items() if score >= threshold
    )
