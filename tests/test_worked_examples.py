"""Job tests with small, hand-calculated expected results, each covering a null, a tie or a boundary value."""

from datetime import date, datetime
from math import sqrt

import pytest

from kelpline.cli import JOBS
from tests.support import sheet_row, update_row, weed_row

LN_2, LN_3 = 0.6931, 1.0986
SPECIES_LIST = [
    {"classcode": "Wire Weed", "first_year": 2006},
    {"classcode": "Horn Weed", "first_year": 2025},
]


@pytest.fixture
def gives(spark, tables):
    """Return a helper that runs a job on California rows and other tables and asserts its output, ignoring order."""

    def sort_rows(rows) -> list[tuple]:
        return sorted(
            map(tuple, rows),
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    def assert_job_output(
        job: str,
        ca_rows: list[dict],
        expected: list[tuple],
        where: str = "true",
        **other_tables,
    ) -> None:
        actual = (
            JOBS[job](spark, tables(algae_ca=ca_rows, **other_tables))
            .filter(where)
            .collect()
        )
        assert sort_rows(actual) == [pytest.approx(row) for row in sort_rows(expected)]

    return assert_job_output


def build_equal_abundance_rows(
    site: str | None, species_count: int, **overrides
) -> list[dict]:
    """Build rows for a site with `species_count` equally abundant species."""
    return [
        weed_row(site=site, classcode=f"Weed {index}", **overrides)
        for index in range(species_count)
    ]


def animal_row(classcode: str | None, amount: int, **overrides) -> dict:
    return weed_row(classcode=classcode, amount=amount, **{"state": "CA"} | overrides)


def test_biodiversity_mart_checks_report_failures_and_warnings(gives):
    rows = [
        *build_equal_abundance_rows("Fine", 4),
        *build_equal_abundance_rows("Rich", 14),
        *build_equal_abundance_rows("Lost", 13, latitude=None),
        *build_equal_abundance_rows(None, 5, longitude=None),
    ]
    rows += [
        *build_equal_abundance_rows("Unnamed weed", 4),
        weed_row(site="Unnamed weed", classcode=None),
    ]
    failing_checks = [
        "site_name_not_null",
        "latitude_not_null",
        "longitude_not_null",
        "evenness_range",
        "shannon_ceiling",
    ]
    other_results = [
        ("one_row_per_site", "error", 0, "pass"),
        ("richness_usual", "warn", 2, "warn"),
    ]
    gives(
        "check_biodiversity_mart",
        rows,
        [(name, "error", 1, "fail") for name in failing_checks] + other_results,
    )


@pytest.mark.parametrize(
    "job, table", [("invertebrate_mart", "invert_counts"), ("fish_mart", "fish_counts")]
)
def test_animal_marts(gives, job, table):
    counts = [
        animal_row("A", 3),
        animal_row("A", -1),
        animal_row("B", 1, distance=15.0),
        animal_row(None, 9),
    ]
    counts += [
        animal_row("A", 0, site="Reef"),
        animal_row("A", 5, site=None),
        animal_row("A", 5, site="Bare", state="OR"),
    ]
    expected = [("Cove", "CA", 36.0, -122.0, True, LN_2, 2, 0.9999, 1.9999)]
    empty_sites = {"Reef": True, "Bare": False} | (
        {None: False} if job == "fish_mart" else {}
    )
    expected += [
        (site, "CA", 36.0, -122.0, surveyed, 0.0, 0, 0.0, 1.0)
        for site, surveyed in empty_sites.items()
    ]
    gives(
        job,
        [weed_row(site=site) for site in ("Cove", "Reef", "Bare", None)],
        expected,
        **{table: counts},
    )


def test_new_region_staging(gives):
    palm_classcode = "Southern Sea Palm (<30)"
    raw_rows = [
        sheet_row(
            classcode=palm_classcode, amount=" 2.5 ", stipes="1d", distance="1.5e1"
        )
    ]
    raw_rows += [
        sheet_row(classcode=None, amount="inf", stipes="+4", distance="0"),
        raw_rows[0] | {"survey_year": 2024},
    ]
    expected = [
        (
            "Cove",
            2025,
            palm_classcode,
            "Southern Sea Palm",
            2.5,
            None,
            15.0,
            5.0,
            None,
            36.0,
            -122.0,
            "BC",
            False,
            False,
        ),
        (
            "Cove",
            2025,
            None,
            None,
            None,
            4.0,
            0.0,
            None,
            None,
            36.0,
            -122.0,
            "BC",
            False,
            False,
        ),
    ]
    gives("stage_new_region", [], expected, algae_baja=raw_rows)


def test_protocol_violations(gives):
    valid_rows = [
        sheet_row(distance=5.0, transect=6),
        weed_row(survey_year=2017, amount=0),
        dict.fromkeys(sheet_row()),
    ]
    invalid_rows = [
        sheet_row(distance=4.9, transect=7, amount=2),
        sheet_row(site=None, distance=30.1, stipes=None),
    ]
    invalid_rows += [
        weed_row(stipes=-1, survey_date="2025-02-30"),
        weed_row(amount=0, survey_date="2024-6-4"),
    ]
    rules_violated_once = [
        "transect_range",
        "negative_count",
        "kelp_amount",
        "stipes_not_canopy",
        "late_zero",
        "bad_date",
    ]
    expected = [("CA", rule, 1, 1) for rule in (*rules_violated_once, "year_mismatch")]
    expected += [("CA", "distance_range", 2, 1), ("CA", "stipes_missing", 1, 0)]
    gives("protocol_violations", valid_rows + invalid_rows, expected, "violations > 0")


def test_null_distances(gives):
    rows = [weed_row(amount=0), weed_row(amount=0), weed_row(site=None, amount=None)]
    rows = [
        row | {"distance": None}
        for row in (*rows, sheet_row(site=None, classcode=" Giant Kelp"))
    ]
    expected = [("CA", "Cove", 2025, 2, 2, 0, True), ("CA", None, 2025, 2, 0, 1, False)]
    gives("null_distance_report", [*rows, sheet_row(distance=0.0)], expected)


def test_source_profile(gives):
    rows = [
        sheet_row(site="🌊🌊🌊🌊🌊", stipes=-2),
        sheet_row(site=""),
        sheet_row(site=""),
        weed_row(site=None),
    ]
    expected = [
        ("CA", "site", 4, 1, 2, None, None, 5),
        ("CA", "stipes", 4, 1, 2, -2.0, 5.0, None),
    ]
    expected += [
        (state, name, 0, 0, 0, None, None, None)
        for state in ("OR", "WA")
        for name in ("site", "stipes")
    ]
    gives("source_profile", rows, expected, "column_name IN ('site', 'stipes')")


def test_site_name_variants(gives):
    rows = [
        weed_row(site=site)
        for site in (
            "Big Rock",
            "Big Rock",
            "BIG\xa0ROCK",
            "BIG\xa0ROCK",
            "Bíg Rock",
            None,
        )
    ]
    expected = [("CA", site, "BIG\xa0ROCK", 2) for site in ("Big Rock", "BIG\xa0ROCK")]
    gives("site_name_variants", rows, expected, algae_or=[weed_row(site="big rock")])


def test_gps_drift(gives):
    # A degree of latitude is 111,195 m, so three rows are 111 m from the centroid and one is 334 m from it.
    rows = [
        weed_row(latitude=latitude) for latitude in (36.0, 36.0, 36.0, 36.004, None)
    ] + [weed_row(site="Reef")]
    expected = [
        ("CA", "Cove", 36.001, -122.0, 2, 167, 334),
        ("CA", "Reef", 36.0, -122.0, 1, 0, 0),
    ]
    gives("gps_drift_report", rows, expected)


def test_split_transects(gives):
    rows = [sheet_row(), sheet_row(), sheet_row(depth_ft=None), weed_row(latitude=37.0)]
    rows += [sheet_row(transect=2), sheet_row(transect=2, amount=2, latitude=37.0)]
    gives(
        "split_transects", rows, [("Cove", 2025, "2025-06-04", 1, 2, 3, 2, False, True)]
    )


def test_species_shares(gives):
    rows = [
        sheet_row(stipes=2, distance=15.0),
        weed_row(),
        weed_row(classcode=None, amount=2),
    ]
    expected = [
        ("Giant Kelp", 4.0, 10.0, 0.4, 1),
        ("Wire Weed", 4.0, 10.0, 0.4, 1),
        (None, 2.0, 10.0, 0.2, 3),
    ]
    gives(
        "species_shares",
        [*rows, weed_row(classcode="No Blade Kelp")],
        [("CA", "Cove", *row) for row in expected],
    )


def test_top_sites(gives):
    rows = (
        [row for site in "aBCDEFGHIJK" for row in build_equal_abundance_rows(site, 2)]
        + build_equal_abundance_rows("z", 3)
        + build_equal_abundance_rows("Gate", 1, latitude=37.83)
    )
    tied_rows = [
        ("Central", rank, site, LN_2, 1.9999)
        for rank, site in enumerate("BCDEFGHIJ", 2)
    ]
    gives(
        "top_sites_by_hill",
        rows,
        [("Central", 1, "z", LN_3, 3.0), *tied_rows, ("Northern", 1, "Gate", 0.0, 1.0)],
    )


def test_diversity_classes(gives):
    rows = [
        row
        for species_count in (2, 3, 7, 8, 20, 21)
        for row in build_equal_abundance_rows(str(species_count), species_count)
    ]
    rows += [
        weed_row(site="None", amount=0),
        weed_row(site="One", classcode=None),
        *build_equal_abundance_rows("Lost", 2, latitude=None),
    ]
    site_counts_by_class = {
        "no_species": 1,
        "one_species": 1,
        "low": 1,
        "moderate": 2,
        "good": 2,
        "high": 1,
    }
    expected = [
        ("Central", name, site_count, site_count / 8)
        for name, site_count in site_counts_by_class.items()
    ]
    gives("diversity_classes", rows, [*expected, ("Southern", "low", 1, 1.0)])


def test_diversity_hotspots(gives):
    # 0.0899 degrees is 9,996 m and 0.09 degrees is 10,008 m. The five Hill numbers have mean 1.4 and stddev 0.8.
    latitudes = {"A": 36.0, "B": 36.0, "C": 36.0899, "D": 35.91}
    rows = [
        weed_row(site=site, latitude=latitude) for site, latitude in latitudes.items()
    ]
    rows += (
        build_equal_abundance_rows("Rich", 3, latitude=40.0)
        + build_equal_abundance_rows("Lost", 9, longitude=None)
        + build_equal_abundance_rows(None, 9)
    )
    expected = [("CA", site, 1.0, 3, 1.0, -0.5 * sqrt(6), "neither") for site in "ABC"]
    expected += [
        ("CA", "D", 1.0, 1, 1.0, -0.5, "neither"),
        ("CA", "Rich", 3.0, 1, 3.0, 2.0, "high"),
    ]
    gives("diversity_hotspots", rows, expected)
    gives(
        "diversity_hotspots",
        rows[2:4],
        [("CA", site, 1.0, 1, 1.0, None, "neither") for site in "CD"],
    )


def test_community_matrix(gives):
    codes = ("Southern Sea Palm (<30)", "Southern Sea Palm (>30)", "Wire Weed ", None)
    rows = [
        sheet_row(),
        *(weed_row(classcode=code) for code in codes),
        weed_row(amount=-1),
    ]
    rows += [weed_row(survey_year=2020, classcode="No Blade Kelp"), weed_row(site=None)]
    expected = [
        ("CA", "Cove", 2025, 5.0, 0.0, 8.0, 0.0, 0.0, 0.0, 0.0, 8.0),
        ("CA", "Cove", 2020, *[0.0] * 8),
    ]
    gives("community_matrix", rows, expected)


def test_subsampling_effect(gives):
    rows = [
        sheet_row(),
        sheet_row(site=None, distance=10.0),
        sheet_row(stipes=None),
        weed_row(distance=0.0),
    ]
    gives("subsampling_effect", rows, [("CA", 2025, "Giant Kelp", 2, 1, 10, 20.0, 2.0)])


def test_urchins_and_diversity(gives):
    counts = [
        animal_row("Ember Urchin", 3, distance=10.0),
        animal_row("ember urchin", 9, transect=2),
    ]
    counts += [
        animal_row("Ember Urchin", 9, site="Reef", transect=None),
        animal_row("Ember Urchin", 9, site="Far"),
    ]
    expected = [("CA", "Cove", 2025, LN_2, 2, 4.5), ("CA", "Reef", 2025, 0.0, 0, None)]
    gives(
        "urchins_and_diversity",
        build_equal_abundance_rows("Cove", 2)
        + build_equal_abundance_rows("Reef", 1)
        + build_equal_abundance_rows("Bare", 3),
        expected,
        invert_counts=counts,
    )


def test_species_density(gives):
    rows = [
        weed_row(distance=10.0),
        weed_row(classcode="Wire Weed\t", distance=20.0),
        weed_row(transect=2, amount=6),
    ]
    rows += [
        weed_row(transect=3, amount=0),
        weed_row(survey_date="2025-6-4", classcode=None),
        weed_row(transect=None),
    ]
    gives(
        "all_species_density",
        rows,
        [("CA", "Cove", 2025, "Wire Weed", 14, 2, 4, 0.3, 0.15)],
    )


def test_zero_filled_counts(gives):
    rows = [
        weed_row(amount=None),
        weed_row(survey_year=2024, amount=0),
        weed_row(survey_year=2024, classcode="X"),
    ]
    expected = [
        (2025, "2025-06-04", 1, "Wire Weed", None, False),
        (2025, "2025-06-04", 1, "Horn Weed", 0, True),
    ]
    expected += [(2024, "2024-06-04", 1, "Wire Weed", 0, False)]
    gives(
        "zero_filled_counts",
        rows,
        [("CA", "Cove", *row) for row in expected],
        indicator_species=SPECIES_LIST,
    )


def test_species_occupancy(gives):
    rows = [
        weed_row(),
        weed_row(),
        weed_row(site="Reef", amount=0),
        weed_row(site="Bank", classcode=" Wire Weed"),
    ]
    rows += [
        weed_row(site="Flat", classcode="wire weed"),
        weed_row(site=None),
        weed_row(survey_year=2024, amount=None),
    ]
    expected = [
        (2025, "Wire Weed", 4, 2, 0.5),
        (2025, "Horn Weed", 4, 0, 0.0),
        (2024, "Wire Weed", 1, 0, 0.0),
    ]
    gives(
        "species_occupancy",
        rows,
        [("CA", *row) for row in expected],
        indicator_species=SPECIES_LIST,
    )


def test_species_gains_and_losses(gives):
    amounts_by_site = {
        "Gained": (0, 4),
        "Kept": (4, 4),
        "Also kept": (1, 1),
        "Lost": (4, None),
        "Never": (0, 0),
    }
    rows = [
        weed_row(site=site, survey_year=year, amount=amount)
        for site, amounts in amounts_by_site.items()
        for year, amount in zip((2021, 2025), amounts)
    ]
    expected = [("CA", 2025, "Wire Weed", 5, 1, 2, 1, 1 / 2, 1 / 3)]
    gives(
        "species_gains_and_losses",
        [*rows, weed_row(site="New")],
        expected,
        indicator_species=SPECIES_LIST,
    )


def test_species_cooccurrence(gives):
    codes_by_transect = {
        1: ["B", "B", "a", None],
        2: ["B ", "a", "No Blade Kelp"],
        3: ["B"],
        4: [None],
    }
    rows = [
        weed_row(transect=transect, classcode=code)
        for transect, codes in codes_by_transect.items()
        for code in codes
    ]
    rows += [weed_row(transect=3, classcode="a", amount=0)]
    gives("species_cooccurrence", rows, [("CA", "B", "a", 2, 2 / 3, 4 / 3)])


def test_rarefied_richness(gives):
    # Sampling three of four transects misses a species with probability 1/4 if it is on one transect, and 0 if on two.
    rows = [
        weed_row(transect=transect, classcode=code)
        for transect, code in enumerate(["A", "B", "B", None])
    ]
    expected = [
        ("CA", "Cove", 2025, 4, 2, 1.75),
        ("CA", "Reef", 2025, 2, 1, None),
        ("CA", "Bare", 2025, 3, 0, 0.0),
    ]
    rows += [weed_row(site="Reef", transect=transect) for transect in (1, 2)]
    rows += [
        weed_row(site="Bare", transect=transect, amount=0) for transect in (1, 2, 3)
    ]
    gives("rarefied_richness", rows, expected)


def test_depth_profile(gives):
    rows = [
        weed_row(depth_ft=29.9, distance=10.0),
        weed_row(depth_ft=30.0, classcode=None),
    ]
    rows += [
        weed_row(transect=2, depth_ft=39.9, amount=0),
        weed_row(transect=3, depth_ft=None),
    ]
    expected = [
        ("CA", 30, "Wire Weed", 2, 1, 0.5, 6.0),
        ("CA", -10, "Wire Weed", 1, 1, 1.0, 4.0),
    ]
    gives("depth_profile", [*rows, weed_row(transect=4, depth_ft=-0.5)], expected)


def test_fish_size_structure(gives):
    fish_rows = [
        animal_row("Bass", 1, size_cm=10, distance=10.0),
        animal_row(" Bass", 1, size_cm=250),
        animal_row("Bass", 0, size_cm=5),
    ]
    fish_rows += [animal_row("Bass", 4, size_cm=size) for size in (0, None)] + [
        animal_row(None, 0, transect=2)
    ]
    expected = [
        (10, 1, 1.5, 0.75, 0.75),
        (250, 1, 0.5, 0.25, 1.0),
        (None, 8, 4.0, None, None),
    ]
    gives(
        "fish_size_structure",
        [],
        [("CA", 2025, "Bass", *row) for row in expected],
        fish_counts=fish_rows,
    )


def test_kelp_loss_effects(gives):
    builders_by_year = {
        2017: sheet_row,
        2018: sheet_row,
        2019: sheet_row,
        2020: weed_row,
        2021: sheet_row,
        2023: weed_row,
    }
    fish_rows = [
        animal_row("Bass", amount, survey_year=year)
        for year, amount in zip(builders_by_year, (99, 2, 8, 1, 99, 99))
    ]
    fish_rows += [
        animal_row(None, 0, survey_year=2019, transect=2),
        animal_row("Perch", 5, survey_year=2021),
    ]
    urchin_rows = [
        animal_row("Urchin", amount, survey_year=year)
        for year, amount in ((2019, 0), (2020, 6))
    ]
    expected = [("fish", "Bass", 1, 1, 4.0, 1.0, 2.0, 4.0, 0.125)]
    expected += [("invertebrate", "Urchin", 1, 0, 0.0, 6.0, None, None, None)]
    rows = [build_row(survey_year=year) for year, build_row in builders_by_year.items()]
    gives(
        "kelp_loss_effects",
        rows,
        expected,
        fish_counts=fish_rows,
        invert_counts=urchin_rows,
    )


def test_kelp_occupancy(gives):
    rows = [
        sheet_row(stipes=6),
        weed_row(survey_date="2025-09-01"),
        sheet_row(transect=2, stipes=None),
    ]
    rows += [
        sheet_row(site="Reef", distance=0.0),
        weed_row(survey_year=2018),
        sheet_row(survey_year=2017),
    ]
    expected = [
        ("Cove", 2025, 3, 2, "patchy", 0.1),
        ("Reef", 2025, 1, 1, "present", None),
    ]
    gives(
        "kelp_site_year_occupancy",
        rows,
        [*expected, ("Cove", 2018, 1, 0, "absent", 0.0)],
    )


def test_kelp_year_over_year(gives):
    stipes_by_year = {2019: 0, 2021: 30, 2022: 60, 2023: None, 2025: 15}
    expected = [
        (2019, 0.0, None, None, 0.0),
        (2021, 1.0, 2019, None, 0.5),
        (2022, 2.0, 2021, 2.0, 1.5),
    ]
    expected += [(2025, 0.5, 2022, 0.25, 0.5)]
    rows = [
        sheet_row(survey_year=year, stipes=count)
        for year, count in stipes_by_year.items()
    ]
    gives("kelp_year_over_year", rows, [("Cove", *row) for row in expected])


def test_regional_kelp_rollup(gives):
    rows = [
        sheet_row(latitude=34.4, stipes=30),
        sheet_row(latitude=34.5, survey_year=2024, stipes=60),
    ]
    central_rows = [(2025, 1, 1, 1, 1.0), (2024, 1, 1, 1, 2.0), (None, 1, 2, 2, 1.5)]
    southern_metrics = (1, 1, 0, None)
    expected = [("Central", *row) for row in central_rows] + [
        ("Southern", year, *southern_metrics) for year in (2025, None)
    ]
    expected += [
        ("All", 2025, 2, 2, 1, 1.0),
        ("All", 2024, 1, 1, 1, 2.0),
        ("All", None, 2, 3, 2, 1.5),
    ]
    gives(
        "regional_kelp_rollup", [*rows, weed_row(site="Lost", latitude=None)], expected
    )


def test_kelp_map_grid(gives):
    rows = [
        sheet_row(latitude=33.5, longitude=-118.2),
        weed_row(latitude=33.25, longitude=-118.45),
    ]
    rows += [weed_row(transect=2, latitude=None)]
    oregon_rows = [weed_row(latitude=33.49, longitude=-118.5)]
    gives(
        "kelp_map_grid",
        rows,
        [(33.25, -118.5, 2025, 2, 2, 1, 2.5)],
        algae_or=oregon_rows,
    )


def test_survey_coverage(gives):
    rows = [
        weed_row(survey_year=year, amount=0)
        for year in (2010, 2012, 2013, 2013, 2014, 2019, None)
    ]
    expected = [
        ("CA", "Cove", 2010, 2019, 5, 0.5, 2, 4, 3),
        ("CA", "Reef", 2025, 2025, 1, 1.0, 0, 0, 1),
    ]
    gives(
        "survey_coverage", [*rows, weed_row(site="Reef"), weed_row(site=None)], expected
    )


def test_stream_biodiversity(gives):
    updates = [
        update_row(1, 2, weed_row()),
        update_row(1, 2, weed_row()),
        update_row(2, 2, weed_row(classcode=None)),
    ]
    updates += [
        update_row(3, 1, sheet_row()),
        update_row(4, 1, weed_row(site="Reef", amount=0)),
    ]
    expected = [("CA", "Cove", 2025, LN_2, 1), ("CA", "Reef", 2025, 0.0, 0)]
    gives(
        "stream_biodiversity",
        [],
        expected,
        algae_updates=[*updates, update_row(5, 3, weed_row(survey_date=None))],
    )


def test_stream_quality_monitor(gives):
    end_of_day_override = {"received_at": datetime(2026, 3, 1, 23, 59, 59)}
    updates = [update_row(1, 1, sheet_row(distance=None))] * 2 + [
        update_row(2, 2, weed_row() | end_of_day_override)
    ]
    updates += [
        update_row(3, 2, sheet_row(survey_date="2025", distance=None), state="OR")
    ]
    expected = [
        (date(2026, 3, 1), "CA", 2, 2, 0, 1, "warn"),
        (date(2026, 3, 1), "OR", 1, 1, 1, 0, "fail"),
    ]
    gives("stream_quality_monitor", [], expected, algae_updates=updates)


def test_stream_site_check(gives):
    updates = [update_row(1, 1, weed_row(latitude=36.01))] * 2 + [
        update_row(2, 1, weed_row())
    ]
    updates += [
        update_row(3, 2, weed_row(latitude=None)),
        update_row(4, 2, weed_row(), state="OR"),
    ]
    expected = [
        (1, "CA", "Cove", 2, True, 1112),
        (2, "CA", "Cove", 1, True, None),
        (2, "OR", "Cove", 1, False, None),
    ]
    gives(
        "stream_site_check",
        [weed_row(latitude=35.9), weed_row(latitude=36.1)],
        expected,
        algae_updates=updates,
    )
