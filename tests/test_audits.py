"""Tests for change histories and audits across successive downloads. The inline payloads are synthetic."""

import json
from collections import Counter
from datetime import date
from itertools import pairwise

import pytest

from maisonry.audits import downloads, tables
from maisonry.places.identity import commune_history
from maisonry.schemas import MUTATION_FILES, PLACE_PAYLOADS, RATES, YIELD_PAYLOADS
from maisonry.sources.gazetteer import incoming_communes
from tests import by_hand
from tests.support import (
    timestamp_at,
    make_df,
    parametrize_sample_queries,
    read_stored_records,
    collect_tuples,
    make_yield_payload,
)


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so that a short history spans several partitions, as a long one would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@parametrize_sample_queries("file_revisions")
def test_file_revisions_equal_multiset_differences(result, sample):
    files = by_hand.parse_files(read_stored_records(sample, MUTATION_FILES))
    fetches = sorted(
        (file for file in files if file["content"] is not None),
        key=lambda file: file["path"],
    )
    expected = []
    for old, new in pairwise(fetches):
        if old["path"] == new["path"]:
            old_lines, new_lines = (
                Counter(tuple(line.values()) for line in file["lines"])
                for file in (old, new)
            )
            counts = (
                (new_lines & old_lines).total(),
                (new_lines - old_lines).total(),
                (old_lines - new_lines).total(),
            )
            expected.append(
                (
                    new["file_id"],
                    new["path"],
                    old["file_id"],
                    *counts,
                    old["content"] == new["content"],
                )
            )
    assert expected and collect_tuples(result) == sorted(expected)


def test_file_revisions_ignore_formatting_but_count_duplicate_lines(spark, many_slices):
    original = b"code_commune,nom_commune\n1,a\n2,\n"
    reordered = b'nom_commune,code_commune\r\n"",2\r\n"a",1\r\n'
    contents = [original, original, None, reordered, original + b"1,a\n1,a\n", b""]
    files = [
        (9 - n, "2025/communes/01/01001.csv", timestamp_at(n), content)
        for n, content in enumerate(contents)
    ]
    assert collect_tuples(
        downloads.file_revisions(make_df(spark, MUTATION_FILES, files)).drop("path")
    ) == [
        (4, 5, 0, 0, 4, False),
        (5, 6, 2, 2, 0, False),
        (6, 8, 2, 0, 0, False),
        (8, 9, 2, 0, 0, True),
    ]


def test_yield_revisions_skip_missing_values_and_duplicates(spark, many_slices):
    payloads = [
        make_yield_payload(9 - n, n, value)
        for n, value in enumerate(["1", "1", ".", "-0.5", "1.25", "1.25"])
    ]
    revisions_df = downloads.yield_revisions(
        make_df(spark, YIELD_PAYLOADS, 2 * payloads)
    )
    assert collect_tuples(revisions_df) == [
        (date(2020, 1, 1), 5, 1, 1.25, 2, 1.75, timestamp_at(4))
    ]


def test_commune_history_forward_fills_population_and_tracks_reverted_values(
    spark, many_slices
):
    responses = [
        (0, "A", None),
        (1, "A", None),
        (2, "A", 5),
        (3, "A", None),
        (4, "C", 9),
        (4, "B", None),
        (5, "A", 5),
    ]
    payloads = [
        (
            payload_id,
            "01",
            timestamp_at(hour),
            json.dumps(
                [{"code": "1", "nom": name, "population": population}, {"code": "1"}]
            ),
        )
        for payload_id, (hour, name, population) in enumerate(responses)
    ]
    assert collect_tuples(
        commune_history(incoming_communes(make_df(spark, PLACE_PAYLOADS, payloads)))
    ) == [
        ("1", 1, "A", None, timestamp_at(0), timestamp_at(2)),
        ("1", 2, "A", 5, timestamp_at(2), timestamp_at(4)),
        ("1", 3, "B", 5, timestamp_at(4), timestamp_at(5)),
        ("1", 4, "A", 5, timestamp_at(5), None),
    ]


def test_rate_gaps_report_open_gap_for_stale_series(spark):
    months = {"silent": (1, 4), "late": (5, 6)}
    rates = [
        {"source": s, "duree_ans": 20, "date_obs": date(2025, n, 15)}
        for s in months
        for n in months[s]
    ]
    assert collect_tuples(tables.rate_gaps(make_df(spark, RATES, rates))) == [
        ("silent", 20, date(2025, 2, 1), date(2025, 3, 1), 2, False),
        ("silent", 20, date(2025, 5, 1), date(2025, 6, 1), 2, True),
    ]
