"""Test per-species counts and densities on null, duplicate and edge-case rows. All invalid values are synthetic."""

from collections import Counter

import pytest

from kelpline.plans import species
from tests.support import assert_matches_job_sql, weed_row


@pytest.mark.parametrize("length", [0, 1, 24, 25])
def test_zero_fill_covers_species_list_of_any_length(spark, tables, length):
    species_rows = [
        {"classcode": f"Weed {i}", "first_year": 2024 + i % 2} for i in range(length)
    ]
    rows = [
        weed_row(classcode=f"Weed {i}", amount=i - 1, transect=i % 3) for i in range(40)
    ] * 2
    rows += [
        weed_row(classcode=" Weed 0", transect=4) | {column: None}
        for column in weed_row()
    ]
    rows += [
        weed_row(classcode="Weed 0", transect=5, amount=None),
        weed_row(classcode=None, survey_year=2024),
    ]
    data_dir = tables(algae_ca=rows, algae_wa=rows[:3], indicator_species=species_rows)
    assert_matches_job_sql(
        species.zero_filled_counts,
        species.zero_filled_counts(spark, data_dir),
        data_dir,
    )


@pytest.mark.parametrize("future_codes", [0, 40])
def test_invalid_species_list_yields_same_rows_regardless_of_length(
    spark, tables, future_codes
):
    entries = [
        ("Wire Weed", 2006),
        ("Wire Weed", 2012),
        (None, 2006),
        ("Horn Weed", None),
        ("it's `odd`", 2006),
    ]
    entries += [(f"Weed {i}", 2026) for i in range(future_codes)]
    species_rows = [{"classcode": code, "first_year": year} for code, year in entries]
    data_dir = tables(
        algae_ca=[weed_row(), weed_row(classcode=None)], indicator_species=species_rows
    )
    counts = (
        species.zero_filled_counts(spark, data_dir)
        .select("classcode", "amount", "is_filled")
        .collect()
    )
    assert Counter(counts) == {
        ("Wire Weed", 8, False): 2,
        (None, None, None): 1,
        ("it's `odd`", 0, True): 1,
    }


def test_densities_distinguish_negative_and_extreme_transect_ids(spark, tables):
    transect_ids = [
        *range(-13, 15),
        2**53,
        2**53 + 1,
        2**53 + 6,
        2**63 - 7,
        2**63 - 1,
        6 - 2**63,
        -(2**63),
    ]
    rows = [
        weed_row(transect=transect_id, amount=3 * n, distance=float(n))
        for n, transect_id in enumerate(transect_ids, 1)
    ]
    [actual] = species.all_species_density(spark, tables(algae_ca=rows)).collect()
    assert actual == ("CA", "Cove", 2025, "Wire Weed", 1890, 35, 35, 3.0, 3.0)


def test_densities_count_duplicates_and_skip_invalid_measurements(spark, tables):
    rows = [
        weed_row(distance=10.0),
        weed_row(distance=10.0),
        weed_row(classcode="Wire Weed ", distance=20.0),
    ]
    rows += [
        weed_row(distance=300.0) | {column: None}
        for column in ("site", "survey_year", "survey_date", "transect")
    ]
    invalid_measurements = [
        {"amount": None},
        {"amount": 0},
        {"amount": -1},
        {"distance": None},
        {"distance": 0.0},
    ]
    rows += [
        weed_row(transect=transect_id, **overrides)
        for overrides in invalid_measurements
        for transect_id in (1, 2)
    ]
    rows += [weed_row(survey_date="2025", classcode=None)]
    [actual] = species.all_species_density(spark, tables(algae_ca=rows)).collect()
    assert tuple(actual) == pytest.approx(
        ("CA", "Cove", 2025, "Wire Weed", 12, 1, 3, 0.6, 0.2)
    )
