"""Tests for the biodiversity models, using surveys small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col

from kelpline.operators.diversity import compute_diversity
from kelpline.plans import community, marts, models
from kelpline.sources.raw import read_observations
from kelpline.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_job_sql,
    assert_same_rows,
    collect_by_key,
    sheet_row,
    stopped_at_publication,
    weed_row,
    write_tables,
)


@pytest.fixture(scope="module")
def sheets(tmp_path_factory) -> str:
    california_rows = [
        sheet_row(stipes=4),
        sheet_row(stipes=4),
        sheet_row(stipes=2, distance=5.0),
        sheet_row(stipes=None),
        weed_row(classcode="Southern Sea Palm (<30)", amount=4),
        weed_row(classcode="Southern Sea Palm (>30)", amount=3, distance=15.0),
        weed_row(amount=11),
        weed_row(amount=-1),
        weed_row(amount=50, distance=0.0),
        weed_row(classcode="No Blade Kelp", amount=99),
        weed_row(classcode="Horn Weed", amount=0),
        weed_row(classcode="Torn Kelp", survey_year=2024),
        weed_row(site="Barren", classcode="No Blade Kelp", latitude=None),
        weed_row(site="Smudged", latitude=38.0),
        weed_row(site="Smudged", latitude=39.0, classcode=None),
        weed_row(site=None),
        weed_row(site=None, classcode="Horn Weed"),
    ]
    oregon_rows = [
        sheet_row(stipes=1, latitude=43.0),
        sheet_row(classcode="Giant Kelp ", stipes=80, latitude=43.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("sheets"),
        algae_ca=california_rows,
        algae_or=oregon_rows,
    )


@pytest.fixture(scope="module")
def mart(spark, sheets) -> dict:
    return collect_by_key(marts.biodiversity_mart(spark, sheets), "state", "site_name")


def indices(row) -> tuple:
    return row.shannon_index, row.species_richness, row.pielou_evenness, row.hill_1d


def test_abundance_uses_stipes_for_canopy_kelp_and_amount_otherwise(spark, sheets):
    cove_df = models.normalized_abundance(spark, sheets).filter(
        "state = 'CA' AND site_name = 'Cove'"
    )
    amounts = {
        species: row.normalized_amount
        for species, row in collect_by_key(cove_df, "species").items()
    }
    assert amounts == pytest.approx(
        {"Giant Kelp": 20, "Southern Sea Palm": 10, "Wire Weed": 10}
    )


def test_diversity_indices_match_hand_computed_values(mart):
    assert indices(mart["CA", "Cove"]) == (1.0397, 3, 0.9464, 2.8284)
    assert mart["CA", "Cove"].ca_region == "Central"


def test_mart_includes_site_without_identified_algae(mart):
    assert indices(mart["CA", "Barren"]) == (0.0, 0, 0.0, 1.0)
    assert (mart["CA", "Barren"].latitude, mart["CA", "Barren"].ca_region) == (
        None,
        "Southern",
    )


def test_null_classcode_counts_toward_shannon_index_but_not_richness(mart):
    assert indices(mart["CA", "Smudged"]) == (0.6931, 1, 0.0, 1.9999)
    assert (mart["CA", "Smudged"].latitude, mart["CA", "Smudged"].ca_region) == (
        38.5,
        "Northern",
    )


def test_untrimmed_classcode_is_separate_species_counted_by_amount(mart):
    assert indices(mart["OR", "Cove"])[:2] == (0.6931, 2)
    assert mart["OR", "Cove"].ca_region is None


def test_null_site_has_zero_diversity_in_mart(spark, sheets, mart):
    assert (
        collect_by_key(models.shannon_diversity(spark, sheets), "state", "site_name")[
            "CA", None
        ].species_richness
        == 2
    )
    assert indices(mart["CA", None]) == (0.0, 0, 0.0, 1.0)


def test_mart_is_sorted_by_state_and_site_name(mart):
    assert list(mart) == [
        ("CA", None),
        ("CA", "Barren"),
        ("CA", "Cove"),
        ("CA", "Smudged"),
        ("OR", "Cove"),
    ]


def test_mart_filters_by_requested_year(spark, sheets):
    [row] = marts.biodiversity_mart(spark, sheets, year=2024).collect()
    assert (row.site_name, row.year, row.species_richness) == ("Cove", 2024, 1)


def test_drops_species_whose_counts_sum_to_zero(spark, tables):
    rows = [weed_row(amount=amount, distance=7.0) for amount in (1, 2, 7, -3, -7)]
    assert models.normalized_abundance(spark, tables(algae_ca=rows)).collect() == []


def test_diversity_indices_are_scale_invariant(spark, generated):
    observations_df = read_observations(spark, generated)
    doubled_df = observations_df.withColumns(
        {name: col(name) * 2 for name in ("amount", "stipes")}
    ).repartition(5)
    assert_same_rows(
        marts.build_biodiversity_mart(doubled_df),
        marts.build_biodiversity_mart(observations_df),
    )


def test_new_region_leaves_other_states_unchanged(spark, messy):
    extended_df = marts.new_region_mart(spark, messy)
    assert_same_rows(
        extended_df.filter("state != 'BC'"), marts.biodiversity_mart(spark, messy)
    )
    assert {row.ca_region for row in extended_df.filter("state = 'BC'").collect()} == {
        None
    }


def test_compute_diversity_accepts_custom_column_names(spark):
    fish_df = spark.createDataFrame(
        [("bay", "perch", 5.0), ("bay", "bass", 5.0)],
        "reef string, fish string, seen double",
    )
    assert tuple(compute_diversity(fish_df, ["reef"], "fish", "seen").first()) == (
        "bay",
        0.6931,
        2,
    )


def test_turnover_compares_against_latest_prior_year_with_algae(spark, tables):
    rows = [
        weed_row(survey_year=2019, amount=3),
        weed_row(survey_year=2019, amount=1, classcode="Horn Weed"),
        weed_row(survey_year=2022, amount=0),
        *(
            weed_row(amount=2, classcode=code)
            for code in ("Wire Weed", "Torn Kelp", "Stilt Kelp", "Quill Weed")
        ),
    ]
    [row] = community.community_turnover(spark, tables(algae_ca=rows)).collect()
    assert tuple(row) == ("CA", "Cove", 2025, 2019, 3, 1, 1, 0.25)


def test_beta_diversity_is_two_for_two_sites_with_disjoint_species(spark, tables):
    rows = [
        weed_row(site=site, classcode=site + code) for site in "AB" for code in "xyz"
    ]
    [row] = community.regional_diversity(spark, tables(algae_wa=rows)).collect()
    assert tuple(row) == pytest.approx(("WA", 2025, 2, 3, 2, 6))


def test_interrupted_backfill_resumes_without_recomputing_completed_years(
    spark, sheets, output
):
    with stopped_at_publication(2):
        marts.biodiversity_all_years(spark, sheets, output, years_per_step=1)
    completed_partitions = Warehouse(spark, output).parts(marts.ALL_YEARS_MART)
    assert list(completed_partitions) == ["2024"]

    resumed_df = marts.biodiversity_all_years(spark, sheets, output, years_per_step=1)
    assert_matches_job_sql(marts.biodiversity_all_years, resumed_df, sheets)
    assert (
        Warehouse(spark, output).parts(marts.ALL_YEARS_MART)["2024"]
        == completed_partitions["2024"]
    )


def test_backfill_overwrites_only_requested_years(spark, tables, output):
    marts.biodiversity_all_years(
        spark,
        tables(algae_ca=[weed_row(survey_year=y) for y in (2023, 2024, 2025)]),
        output,
    )
    updated_dir = tables(
        algae_ca=[weed_row(site="Reef", survey_year=year) for year in (2024, 2025)]
    )
    recomputed_df = marts.biodiversity_all_years(
        spark, updated_dir, output, redo_years=[2023, 2024]
    )
    assert set(collect_by_key(recomputed_df, "year", "site_name")) == {
        (2024, "Reef"),
        (2025, "Cove"),
    }


def test_default_backfill_recomputes_completed_years_only_if_input_changed(
    spark, tables, output
):
    rows = [weed_row(survey_year=year) for year in range(2006, 2026)]
    with stopped_at_publication(3):
        marts.biodiversity_all_years(spark, tables(algae_ca=rows), output)
    completed_partitions = Warehouse(spark, output).parts(marts.ALL_YEARS_MART)
    assert sorted(map(int, completed_partitions)) == list(range(2006, 2014))

    updated_dir = tables(algae_ca=[*rows[1:], weed_row(site="Reef", survey_year=2008)])
    assert_matches_job_sql(
        marts.biodiversity_all_years,
        marts.biodiversity_all_years(spark, updated_dir, output),
        updated_dir,
    )
    current_partitions = Warehouse(spark, output).parts(marts.ALL_YEARS_MART)
    assert [
        year
        for year in sorted(completed_partitions)
        if current_partitions.get(year) != completed_partitions[year]
    ] == ["2006", "2008"]
