"""Test fitted kelp models against brute-force solutions and predictive models against held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from kelpline.learning import forecast, imputation, presence
from kelpline.plans import kelp
from kelpline.plans.kelp_sql import (
    HOLDFAST_STIPES_SQL,
    KELP_TRANSECTS_SQL,
    YEARLY_KELP_DENSITY_SQL,
)
from kelpline.sources.raw import read_california
from tests.support import (
    assert_same_rows,
    collect_by_key,
    to_indexed_pandas,
    run_sql,
    get_shared_data_dir,
    sheet_row,
    weed_row,
)


@pytest.fixture(scope="module")
def plenty() -> str:
    """Return a data directory with enough held-out rows to compare prediction errors."""
    return get_shared_data_dir("sf0.1")


def test_year_index_matches_least_squares_with_site_and_year_effects(spark, data_dir):
    densities = (
        run_sql(YEARLY_KELP_DENSITY_SQL, data_dir).to_pandas().query("density > 0")
    )
    year_dummies = pd.get_dummies(densities.survey_year)
    design_matrix = np.hstack(
        [year_dummies.iloc[:, :-1], pd.get_dummies(densities.site_name)]
    ).astype(float)
    year_effects = np.linalg.lstsq(design_matrix, np.log(densities.density))[0][
        : year_dummies.shape[1] - 1
    ]

    year_index = to_indexed_pandas(kelp.kelp_year_index(spark, data_dir), "survey_year")
    assert year_index.sites.to_dict() == year_dummies.sum().to_dict()
    np.testing.assert_allclose(
        year_index.density_index, np.exp([*year_effects, 0]), rtol=1e-9
    )


def test_year_index_links_years_by_shared_sites_and_is_null_for_disconnected_years(
    spark, tables
):
    surveys = [
        ("A", 2025, 10),
        ("A", 2022, 20),
        ("B", 2022, 100),
        ("B", 2019, 300),
        ("C", 2010, 5),
        ("C", 2011, 6),
    ]
    rows = [
        sheet_row(site=site, survey_year=year, stipes=stipes)
        for site, year, stipes in surveys
    ]
    year_index = collect_by_key(
        kelp.kelp_year_index(spark, tables(algae_ca=rows)), "survey_year"
    )
    expected = {2025: 1, 2022: 2, 2019: 6, 2011: None, 2010: None}
    assert {
        year: row.density_index for year, row in year_index.items()
    } == pytest.approx(expected)


def test_year_index_handles_thousands_of_mistyped_years(spark, tables):
    rng = np.random.default_rng(0)
    year_levels = rng.integers(1, 9, 2_100).tolist()
    years_by_site = rng.integers(0, 2_100, (300, 60)).tolist()
    rows = [
        sheet_row(
            site=str(site),
            survey_year=year + 1,
            stipes=(1 + site % 7) * year_levels[year],
        )
        for site, years in enumerate(years_by_site)
        for year in set(years) | set(range(7 * site, 7 * site + 7))
    ]
    year_index = to_indexed_pandas(
        kelp.kelp_year_index(spark, tables(algae_ca=rows)), "survey_year"
    )
    np.testing.assert_allclose(
        year_index.density_index, np.divide(year_levels, year_levels[-1]), rtol=1e-8
    )


def log_likelihood(surveys: pd.DataFrame, occupancy, detection):
    total = 0
    for (transects, hits), count in surveys.value_counts(["transects", "hits"]).items():
        likelihood = occupancy * detection**hits * (1 - detection) ** (
            transects - hits
        ) + (hits == 0) * (1 - occupancy)
        total += count * np.log(np.maximum(likelihood, 1e-300))
    return total


def test_occupancy_and_detection_estimates_maximize_likelihood(spark, data_dir):
    transects = (
        run_sql(KELP_TRANSECTS_SQL, data_dir)
        .to_pandas()
        .eval("has_kelp = holdfasts > 0")
    )
    surveys = transects.groupby(["survey_year", "site", "survey_date"]).has_kelp.agg(
        transects="size", hits="sum"
    )
    fitted = collect_by_key(kelp.kelp_detection_model(spark, data_dir), "survey_year")
    assert sorted(fitted) == sorted(
        year for year in set(transects.survey_year) if year >= 2018
    )

    for year, row in fitted.items():
        year_surveys = surveys.loc[year]
        assert (row.surveys, row.surveys_with_kelp) == (
            len(year_surveys),
            (year_surveys.hits > 0).sum(),
        )
        assert (row.occupancy is None) == (
            year_surveys.hits.max() == 0 or year_surveys.transects.max() == 1
        )
        if row.occupancy is not None:
            perturbed = (
                np.clip(value + np.array([-1e-5, 0, 1e-5]), 0, 1)
                for value in (row.occupancy, row.detection)
            )
            param_grid = np.meshgrid(
                *(np.append(np.linspace(0, 1, 201), values) for values in perturbed)
            )
            assert (
                log_likelihood(year_surveys, *param_grid).max()
                <= log_likelihood(year_surveys, *row[3:]) + 1e-11
            )


def test_detection_model_handles_boundary_and_unidentifiable_cases(spark, tables):
    detection_histories = {
        2021: ["KK", "--", "--", "--"],
        2022: ["K-", "-K"],
        2023: ["--"],
        2024: ["K", "-"],
    }
    rows = [
        (sheet_row if outcome == "K" else weed_row)(
            survey_year=year, site=str(site), transect=transect
        )
        for year, surveys in detection_histories.items()
        for site, survey in enumerate(surveys)
        for transect, outcome in enumerate(survey, start=1)
    ]
    fitted = collect_by_key(
        kelp.kelp_detection_model(spark, tables(algae_ca=rows)), "survey_year"
    )
    assert fitted[2021][3:] == pytest.approx((0.25, 1.0))
    assert fitted[2022][3:] == pytest.approx((1.0, 0.5))
    assert fitted[2023][3:] == fitted[2024][3:] == (None, None)


def test_presence_model_outperforms_site_prevalence_baseline(spark, plenty):
    transects = (
        run_sql(KELP_TRANSECTS_SQL, plenty).to_pandas().eval("has_kelp = holdfasts > 0")
    )
    training = transects.query("2018 <= survey_year <= 2024")
    actual = (
        transects.query("survey_year == 2025")
        .set_index(["site", "survey_date", "transect"])
        .sort_index()
    )
    site_prevalence = training.groupby("site").has_kelp.mean()
    baseline = (
        actual.index.get_level_values("site")
        .map(site_prevalence)
        .fillna(training.has_kelp.mean())
    )

    predicted = to_indexed_pandas(
        kelp.kelp_presence_model(spark, plenty),
        "site_name",
        "survey_date",
        "transect_number",
    )
    assert predicted.has_kelp.to_dict() == actual.has_kelp.to_dict()
    assert ((predicted.kelp_probability - predicted.has_kelp) ** 2).mean() < (
        (actual.has_kelp - baseline) ** 2
    ).mean()


def test_forecast_outperforms_site_median_baseline(spark, plenty):
    densities = (
        run_sql(YEARLY_KELP_DENSITY_SQL, plenty).to_pandas().set_index("site_name")
    )
    site_medians = (
        densities.query("survey_year < 2025").groupby("site_name").density.median()
    )
    observed = densities.query("survey_year == 2025").density.reindex(
        site_medians.index
    )

    result = to_indexed_pandas(kelp.kelp_forecast(spark, plenty), "site_name")
    assert result.index.equals(site_medians.index)
    np.testing.assert_allclose(result.observed_density, observed)
    assert (result.forecast_density - observed).abs().mean() < (
        site_medians - observed
    ).abs().mean()


def test_imputation_error_is_comparable_to_site_median_baseline(spark, plenty):
    key_cols = ["site_name", "survey_year", "survey_date", "transect_number"]
    plants = (
        run_sql(HOLDFAST_STIPES_SQL, plenty).to_pandas().query("state == 'CA'").dropna()
    )
    training = plants.query("transect_number != 6")
    held_out = plants.query("transect_number == 6")
    baseline = held_out.site_name.map(
        training.groupby("site_name").stipes.median()
    ).fillna(training.stipes.median())

    result = to_indexed_pandas(kelp.impute_missing_stipes(spark, plenty), *key_cols)
    estimated = held_out.join(
        result.stipes_per_holdfast, on=key_cols
    ).stipes_per_holdfast
    assert estimated.notna().all()
    assert result.recorded_stipes.sum() == plants.stipes.sum()
    assert (estimated - held_out.stipes).abs().mean() < 1.01 * (
        baseline - held_out.stipes
    ).abs().mean()


@pytest.fixture
def steady_sites(tables) -> str:
    """Write sites with a constant 0 (no kelp), 3 or 30 stipes per plant, plus one typo and some incomplete rows."""
    rows = [
        (
            sheet_row(stipes=stipes, survey_year=year)
            if stipes
            else weed_row(survey_year=year)
        )
        | {"site": str(stipes), "transect": transect}
        for stipes in (0, 3, 30)
        for year in range(2018, 2026)
        for transect in (1, 2, 6) * 10
    ]
    rows.append(sheet_row(site="3", survey_year=2021, stipes=3000))
    rows += [
        sheet_row(site="30", stipes=None) | {name: None}
        for name in ("stipes", "site", "transect", "latitude")
    ]
    return tables(algae_ca=[*rows, sheet_row(site="New", stipes=None)])


def test_presence_model_is_confident_for_stable_sites_and_uncertain_for_new_site(
    spark, steady_sites
):
    predicted = to_indexed_pandas(
        kelp.kelp_presence_model(spark, steady_sites), "site_name"
    ).kelp_probability
    assert (
        predicted["0"].max()
        < 0.05
        < predicted["New"]
        < 0.95
        < predicted[["3", "30"]].min()
    )


def test_forecast_for_stable_site_is_robust_to_outlier(spark, steady_sites):
    forecasts = collect_by_key(kelp.kelp_forecast(spark, steady_sites), "site_name")
    assert {
        site: row.forecast_density for site, row in forecasts.items()
    } == pytest.approx({"3": 1.0, "30": 10.0})


def test_missing_stipes_are_imputed_with_typical_site_value(spark, steady_sites):
    transects = collect_by_key(
        kelp.impute_missing_stipes(spark, steady_sites),
        "site_name",
        "survey_year",
        "transect_number",
    )
    assert transects["3", 2021, 6].stipes_per_holdfast == pytest.approx(3, rel=0.25)
    assert transects["30", 2025, 1].completed_stipes == pytest.approx(12 * 30, rel=0.01)
    assert 3 < transects["New", 2025, 1].stipes_per_holdfast < 30


@pytest.mark.parametrize(
    "model, is_held_out, altered, outcomes",
    [
        (
            presence.predict_presence,
            "survey_year >= 2025",
            {"classcode": "Giant Kelp", "amount": 1},
            ["has_kelp"],
        ),
        (
            forecast.forecast_density,
            "survey_year >= 2025",
            {"stipes": 777},
            ["observed_density"],
        ),
        (
            imputation.impute_stipes,
            "transect = 6 AND stipes IS NOT NULL",
            {"stipes": 777},
            ["recorded_stipes", "completed_stipes"],
        ),
    ],
    ids=["presence", "forecast", "imputation"],
)
def test_predictions_are_independent_of_held_out_values_and_partitioning(
    spark, generated, model, is_held_out, altered, outcomes
):
    observations_df = read_california(spark, generated)
    overrides = {
        name: when(expr(is_held_out), value).otherwise(col(name))
        for name, value in altered.items()
    }
    modified_df = observations_df.withColumns(overrides).repartition(7)
    assert_same_rows(
        model(modified_df).drop(*outcomes), model(observations_df).drop(*outcomes)
    )


@pytest.fixture(params=["messy", "nothing to learn from"])
def awkward(request, messy, tables) -> str:
    if request.param == "messy":
        return messy
    return tables(
        algae_ca=[
            sheet_row(stipes=None),
            sheet_row(survey_year=2010, transect=6, stipes=-4),
        ]
    )


def test_predictions_stay_in_range_for_edge_case_inputs(spark, awkward):
    probability = kelp.kelp_presence_model(spark, awkward).toPandas().kelp_probability
    assert len(probability) and probability.between(0, 1).all()

    density = kelp.kelp_forecast(spark, awkward).toPandas().forecast_density
    assert len(density) and density.between(0, 1e6).all()

    stipes = kelp.impute_missing_stipes(spark, awkward).toPandas()
    assert len(stipes) and stipes.stipes_per_holdfast.between(0.1, 1e6).all()
    expected_totals = (
        stipes.recorded_stipes + stipes.missing_holdfasts * stipes.stipes_per_holdfast
    )
    np.testing.assert_allclose(stipes.completed_stipes, expected_totals)
