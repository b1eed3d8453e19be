"""Tests for data quality reports and repairs. The data entry errors are synthetic."""

from random import Random

import pytest

from kelpline.operators import species
from kelpline.plans import marts, quality, repairs
from kelpline.plans import species as species_jobs
from kelpline.sources.raw import ALGAE_CA
from kelpline.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_job_sql,
    assert_same_rows,
    collect_by_key,
    to_indexed_pandas,
    sheet_row,
    weed_row,
)

SPECIES_LIST = [
    {"classcode": code, "first_year": 2006}
    for code in ("Giant Kelp", "Horn Weed", "Wire Weed")
]


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, messy, output):
    quality.quarantine_failing_rows(spark, messy, output)
    warehouse = Warehouse(spark, output)
    raw_df = ALGAE_CA.read(spark, messy)
    accepted_df = warehouse.read("accepted_rows")
    quarantined_df = warehouse.read("quarantined_rows")
    assert_same_rows(accepted_df.union(quarantined_df.select(*raw_df.columns)), raw_df)
    assert {row.severity for row in quarantined_df.collect()} == {"error"}
    assert accepted_df.where("distance IS NULL").count() > 0


def test_suggestions_use_character_edit_distance_ignoring_case_and_padding(
    spark, tables
):
    expected = {
        " GIANT kelp\t": ("Giant Kelp", 0),
        "Wire Wéed": ("Wire Weed", 1),
        "Wire Weed\N{WATER WAVE}": ("Wire Weed", 1),
        "Gaint Kelp": ("Giant Kelp", 2),
        "Hirs Weed": ("Horn Weed", 2),
        "Giant Kelpies": (None, None),
    }
    rows = [weed_row(classcode=code) for code in (*expected, "Wire Weed", None)]
    report_df = quality.unknown_species_codes(
        spark, tables(algae_ca=rows, indicator_species=SPECIES_LIST)
    )
    assert {
        code: row[2:] for code, row in collect_by_key(report_df, "classcode").items()
    } == expected


def test_outliers_are_strictly_above_interpolated_upper_fence(spark, tables):
    rows = [sheet_row(stipes=stipes) for stipes in (1, 2, 3, 4, 5, 13)]
    rows += [sheet_row(site="Reef", stipes=stipes) for stipes in (1, 2, 3, 4, 10)]
    [outlier] = quality.stipe_outliers(spark, tables(algae_ca=rows)).collect()
    assert (
        outlier.site_name,
        outlier.stipes,
        outlier.upper_fence,
        outlier.holdfasts,
    ) == ("Cove", 13, 12.25, 6)


def test_distinguishes_duplicated_transect_from_one_with_identical_plants(
    spark, tables
):
    original_rows = [
        sheet_row(stipes=3),
        sheet_row(stipes=3),
        sheet_row(stipes=8),
        weed_row(),
    ]
    duplicated_rows = [row | {"transect": 2} for row in original_rows * 2]
    data_dir = tables(algae_ca=original_rows + duplicated_rows)
    [dup_transect] = quality.doubled_transects(spark, data_dir).collect()
    assert (
        dup_transect.transect_number,
        dup_transect.excess_rows,
        dup_transect.excess_stipes,
    ) == (2, 4, 14)
    [dup_entry] = quality.repeated_entries(spark, data_dir).collect()
    assert (
        dup_entry.transect,
        dup_entry.classcode,
        dup_entry.copies,
        dup_entry.excess_amount,
    ) == (2, "Wire Weed", 2, 4)


def test_unmatched_invertebrate_sites_suggest_match_for_spelling_variants(
    spark, tables
):
    invert_rows = [
        weed_row(site=site, state="CA") for site in ("Cove", "COVE ", "Far Bank")
    ]
    report_df = quality.unmatched_invertebrate_sites(
        spark, tables(algae_ca=[sheet_row()], invert_counts=invert_rows)
    )
    assert {
        site: row.likely_site
        for site, row in collect_by_key(report_df, "site_name").items()
    } == {
        "COVE ": "Cove",
        "Far Bank": None,
    }


@pytest.fixture
def mistyped(tables) -> str:
    rows = [
        weed_row(transect=1),
        weed_row(transect=2, site="COVE ", classcode="wire wed"),
        weed_row(transect=3, longitude=122.0, survey_year=None, survey_date="6/4/2025"),
        weed_row(transect=4, survey_date="2025", classcode="a long remark"),
    ]
    return tables(algae_ca=rows, indicator_species=SPECIES_LIST)


def test_repairs_fix_only_unambiguous_errors(spark, mistyped, output):
    repaired = collect_by_key(
        repairs.repair_typing_errors(spark, mistyped, output), "transect"
    )
    repaired_columns = {
        transect: row.repaired_columns for transect, row in repaired.items()
    }
    assert repaired_columns == {
        1: None,
        2: "site,classcode",
        3: "longitude,survey_year,survey_date",
        4: None,
    }
    assert all(
        repaired[transect][1:-1] == tuple(weed_row(transect=transect).values())
        for transect in (1, 2, 3)
    )
    assert list(
        collect_by_key(marts.biodiversity_mart(spark, output), "site_name")
    ) == ["Cove"]


def test_repair_effect_reports_merged_and_changed_sites(spark, mistyped):
    effects_by_site = collect_by_key(
        repairs.repair_effect(spark, mistyped), "site_name"
    )
    assert {site: row[2:5] for site, row in effects_by_site.items()} == {
        "COVE ": ("removed", 0.0, None),
        "Cove": ("changed", 0.6931, 0.5623),
    }


def test_repairs_prefer_clean_site_names_and_skip_ambiguous_codes(spark, tables):
    site_counts = {
        "Big Rock": 1,
        "Big Rock ": 5,
        "Big  Rock": 3,
        "BIG ROCK": 20,
        "Lone\tReef ": 1,
        " ": 1,
    }
    rows = [
        weed_row(site=site, classcode="Sea Palm (30)")
        for site, count in site_counts.items()
        for _ in range(count)
    ]
    size_classes = [
        {"classcode": code, "first_year": 2006}
        for code in ("Sea Palm (<30)", "Sea Palm (>30)")
    ]
    data_dir = tables(
        algae_ca=[*rows, weed_row(classcode="sea palm (>30")],
        indicator_species=size_classes,
    )
    assert set(
        repairs.repair_typing_errors(spark, data_dir)
        .select("site", "classcode")
        .collect()
    ) == {
        *((site, "Sea Palm (30)") for site in ("Big Rock", "Lone Reef", " ")),
        ("Cove", "Sea Palm (>30)"),
    }


def test_duplicated_transect_with_understory_row_is_flagged_at_any_size(spark, tables):
    rows_by_transect = {1: [sheet_row(), weed_row()], 2: [weed_row()], 3: [sheet_row()]}
    rows_by_transect |= {4: [sheet_row(stipes=stipes) for stipes in (2, 3, 4)]}
    rows = [
        row | {"transect": transect}
        for transect, entries in rows_by_transect.items()
        for row in entries * 2
    ]
    assert sorted(
        collect_by_key(
            quality.doubled_transects(spark, tables(algae_ca=rows)), "transect_number"
        )
    ) == [1, 2, 4]


def test_cooccurrence_matches_sql_when_pairs_are_split_across_tasks(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(species, "FIRST_SPECIES_PER_TASK", 2)
    job = species_jobs.species_cooccurrence
    assert_matches_job_sql(job, job(spark, messy), messy)


def test_suspect_surveys_are_flagged_against_per_site_baseline(spark, tables):
    rng, rows = Random(0), []
    for site in range(30):
        baseline_stipes = 60 if site % 2 else 3
        for year in range(2018, 2026):
            stipes = 60 if (site, year) == (4, 2022) else baseline_stipes
            amount = 900 if (site, year) == (7, 2020) else rng.randint(6, 12)
            survey = {"site": f"Site {site}", "survey_year": year}
            rows += [
                sheet_row(stipes=stipes + rng.randint(0, 2), **survey)
                for _ in range(rng.randint(4, 6))
            ]
            rows.append(weed_row(amount=amount, **survey))
    scores_df = quality.suspect_survey_scores(spark, tables(algae_ca=rows))
    suspects = collect_by_key(scores_df.where("is_suspect"), "site_name", "survey_date")
    assert {survey: row.measure for survey, row in suspects.items()} == {
        ("Site 4", "2022-06-04"): "stipes_per_holdfast",
        ("Site 7", "2020-06-04"): "understory_per_transect",
    }
    assert suspects["Site 7", "2020-06-04"].observed == 900
    assert 6 < suspects["Site 7", "2020-06-04"].expected < 12


def test_surveys_with_single_100x_stipe_outlier_score_highest(spark, tables):
    rng, rows = Random(1), []
    outlier_keys = {
        (f"Site {site}", f"{2018 + site % 8}-06-04") for site in range(0, 40, 4)
    }
    for site in range(40):
        for year in range(2018, 2026):
            survey = {
                "site": f"Site {site}",
                "survey_year": year,
                "distance": rng.choice([30.0] * 30 + [300.0]),
            }
            stipes = [rng.randint(2, 15) for _ in range(rng.randint(40, 120))]
            stipes[0] *= 100 if (f"Site {site}", f"{year}-06-04") in outlier_keys else 1
            rows += [
                sheet_row(stipes=count, **survey | {"distance": 30.0})
                for count in stipes
            ] + [sheet_row(**survey)]
    scores_df = quality.suspect_survey_scores(spark, tables(algae_ca=rows))
    top_surveys = collect_by_key(
        scores_df.orderBy("score", ascending=False).limit(len(outlier_keys)),
        "site_name",
        "survey_date",
    )
    assert set(top_surveys) == outlier_keys
    assert all(row.is_suspect for row in top_surveys.values())


def test_every_survey_is_scored_and_few_are_flagged(spark, data_dir):
    scores = to_indexed_pandas(
        quality.suspect_survey_scores(spark, data_dir),
        "state",
        "site_name",
        "survey_date",
    )
    ca_surveys_df = (
        ALGAE_CA.read(spark, data_dir).select("site", "survey_date").dropna().distinct()
    )
    assert scores.index.is_unique
    assert len(scores.loc["CA"]) == ca_surveys_df.count()
    assert (scores.score >= 0).all()
    assert scores.is_suspect.mean() < 0.05
