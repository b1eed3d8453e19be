"""Tests for the kelp models, using surveys small enough to verify by hand."""

from datetime import date

import pytest

from kelpline.cli import JOBS
from kelpline.operators.kelp import summarize_observations
from kelpline.plans import kelp, marts, models
from kelpline.plans.runs import derive_kelp_models
from kelpline.sources.raw import ALGAE_CA
from kelpline.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    collect_by_key,
    sheet_row,
    weed_row,
    write_tables,
)


@pytest.fixture(scope="module")
def sheets(tmp_path_factory) -> str:
    rows = [
        sheet_row(stipes=4),
        sheet_row(stipes=6, survey_date="2025-6-4", classcode=" Giant Kelp"),
        sheet_row(stipes=50, amount=2),
        weed_row(depth_ft=31.0),
        sheet_row(transect=2, stipes=5, distance=7.0),
        sheet_row(transect=2, stipes=3, survey_date="2025-09-01"),
        weed_row(transect=3, depth_ft=44.0),
        sheet_row(survey_year=2017, amount=0, stipes=None, latitude=36.008),
        sheet_row(site="Undated", survey_date="6/4/2025", stipes=None),
    ]
    return write_tables(tmp_path_factory.mktemp("sheets"), algae_ca=rows)


@pytest.fixture(scope="module")
def mart(spark, sheets) -> dict:
    return collect_by_key(
        marts.giant_kelp_mart(spark, sheets),
        "site_name",
        "survey_year",
        "is_absence_record",
    )


def test_density_for_full_and_subsampled_transects(spark, sheets):
    transects = collect_by_key(
        models.kelp_transect_density(spark, sheets), "survey_date", "transect_number"
    )
    assert transects[date(2025, 6, 4), 1][7:] == (2, 10, 30.0, False, 0.3333, 10.0)
    assert transects[date(2025, 6, 4), 2][7:] == (1, 5, 7.0, True, 0.7143, 21.4)
    assert transects[None, 1][7:] == (1, None, 30.0, False, None, None)


def test_absences_are_recent_transects_without_matching_kelp_records(spark, sheets):
    absences = collect_by_key(
        models.kelp_absences(spark, sheets),
        "site_name",
        "survey_year",
        "transect_number",
    )
    assert set(absences) == {("Cove", 2025, 3), ("Undated", 2025, 1)}
    assert absences["Cove", 2025, 3][6:] == (44.0, 0, 0, 44.0, False, 0.0, 0.0, True)


def test_repeat_survey_increases_plant_count_but_not_transect_count(mart):
    first_date = date(2025, 6, 4)
    last_date = date(2025, 9, 1)
    assert mart["Cove", 2025, False][4:14] == (
        2,
        1,
        18,
        0.3825,
        34.4,
        4,
        1.3,
        True,
        first_date,
        last_date,
    )


def test_mart_includes_partial_absences_and_excludes_early_year_absences(mart):
    survey_date = date(2025, 6, 4)
    assert mart["Cove", 2025, True][4:14] == (
        1,
        0,
        0,
        0.0,
        0.0,
        0,
        0.0,
        False,
        survey_date,
        survey_date,
    )
    assert {year for _, year, _ in mart} == {2025}


def test_counts_distinct_transect_numbers_of_any_magnitude(spark, tables):
    rows = [
        sheet_row(transect=number) for number in (1, 1, 65, -63, 63, 2**40 + 1, None)
    ]
    data_dir = tables(algae_ca=[*rows, weed_row(site="Unnumbered", transect=None)])
    records = collect_by_key(
        marts.giant_kelp_mart(spark, data_dir), "site_name", "is_absence_record"
    )
    counts = {key: row.transects_surveyed for key, row in records.items()}
    assert counts == {("Cove", False): 5, ("Cove", True): 0, ("Unnumbered", True): 0}


def test_coordinates_are_averaged_over_all_years(spark, sheets, mart):
    assert mart["Cove", 2025, False].latitude == 36.001
    assert tuple(
        collect_by_key(models.site_history(spark, sheets), "site_name")["Cove"]
    )[1:] == (36.001, -122.0, 2017, 2025, 2)


@pytest.mark.parametrize("job", [models.stage_history, marts.giant_kelp_mart])
def test_invalid_dates_are_reported(spark, sheets, output, caplog, job):
    job(spark, sheets, output)
    report_df = Warehouse(spark, output).read(models.INVALID_DATES)
    assert [tuple(row) for row in report_df.collect()] == [
        ("Undated", 2025, "6/4/2025", 1)
    ]
    assert "1 rows have a date that is not a real day" in caplog.text


def test_mart_supports_other_canopy_kelp_species(spark, tables):
    data_dir = tables(
        algae_wa=[
            sheet_row(),
            sheet_row(transect=2, classcode="Feather Boa Kelp", stipes=9),
        ]
    )
    rows = collect_by_key(
        marts.west_coast_kelp_mart(spark, data_dir, species="Feather Boa Kelp"),
        "is_absence_record",
    )
    assert (
        rows[False].state,
        rows[False].total_stipes_site,
        rows[True].transects_surveyed,
    ) == ("WA", 9, 1)


def test_models_from_shared_summary_match_standalone_jobs(spark, messy):
    for name, derived_df in derive_kelp_models(
        summarize_observations(ALGAE_CA.read(spark, messy))
    ).items():
        assert_same_rows(derived_df, JOBS[name](spark, messy))


@pytest.fixture
def comings_and_goings(tables) -> str:
    rows = [
        sheet_row(survey_year=year, stipes=stipes)
        for year, stipes in {2015: 30, 2022: 240, 2023: 270}.items()
    ]
    return tables(
        algae_ca=rows
        + [weed_row(survey_year=year) for year in (2016, 2018, 2021, 2025)]
    )


def test_unsurveyed_years_do_not_split_loss_periods(spark, comings_and_goings):
    loss_periods = sorted(
        map(tuple, kelp.kelp_loss_spells(spark, comings_and_goings).collect())
    )
    assert loss_periods == [
        ("Cove", 2018, 2021, 2, 2015, 2022),
        ("Cove", 2025, 2025, 1, 2023, None),
    ]


def test_status_grid_distinguishes_absent_unreliable_and_unsurveyed(
    spark, comings_and_goings
):
    grid = collect_by_key(
        kelp.kelp_status_grid(spark, comings_and_goings), "survey_year"
    )
    assert sorted(grid) == list(range(2006, 2026))
    assert [grid[year][2:] for year in (2014, 2015, 2016, 2018)] == [
        ("unsurveyed", None, None),
        ("present", 1, 2015),
        ("unreliable", None, 2015),
        ("absent", 0, 2015),
    ]


def test_site_trend_equals_slope_for_linear_data(spark, comings_and_goings):
    [trend] = kelp.kelp_site_trends(spark, comings_and_goings).collect()
    assert tuple(trend) == pytest.approx(("Cove", 3, 2015, 2023, 6.0, 1.0))
