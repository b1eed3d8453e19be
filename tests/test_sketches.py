"""Test sketch-based approximate aggregations against exact results."""

import numpy as np

from kelpline.operators import sketches
from kelpline.plans import kelp, sites
from kelpline.plans.kelp_sql import HOLDFAST_STIPES_SQL
from kelpline.plans.sites_sql import EXACT_SURVEY_EFFORT_SQL
from kelpline.sources.raw import read_observations
from tests.support import (
    assert_same_rows,
    collect_by_key,
    to_indexed_pandas,
    run_sql,
    get_shared_data_dir,
)


def assert_effort_estimates_within_tolerance(spark, data_dir: str) -> None:
    estimated = to_indexed_pandas(
        sites.approx_survey_effort(spark, data_dir), "state", "survey_year"
    )
    exact = to_indexed_pandas(
        run_sql(EXACT_SURVEY_EFFORT_SQL, data_dir), "state", "survey_year"
    )
    assert estimated.row_count.equals(exact.row_count)
    for metric in ("sites", "surveys", "transects"):
        assert (
            abs(estimated[f"approx_{metric}"] - exact[metric])
            <= np.maximum(0.05 * exact[metric], 2)
        ).all()


def test_effort_estimates_are_within_five_percent(spark, data_dir):
    assert_effort_estimates_within_tolerance(spark, data_dir)


def test_effort_estimates_are_within_five_percent_with_saturated_sketches(spark):
    assert_effort_estimates_within_tolerance(spark, get_shared_data_dir("sf0.1"))


def test_effort_estimates_ignore_duplicates_and_row_order(spark, generated):
    observations_df = read_observations(spark, generated)
    duplicated_df = observations_df.union(observations_df).repartition(7)
    assert_same_rows(
        *(
            sketches.estimate_survey_effort(df).drop("row_count")
            for df in (observations_df, duplicated_df)
        )
    )


def test_stipe_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimated = collect_by_key(
        kelp.approx_stipe_quantiles(spark, data_dir), "state", "survey_year"
    )
    groups = (
        run_sql(HOLDFAST_STIPES_SQL, data_dir)
        .to_pandas()
        .groupby(["state", "survey_year"])
        .stipes
    )
    assert len(estimated) == len(groups)
    for key, stipes in groups:
        row, plant_count = estimated[key], len(stipes)
        assert (row.holdfasts, row.max_stipes) == (plant_count, stipes.max())
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in set(stipes)
            assert (stipes < row[name]).sum() <= (quantile + 0.005) * plant_count + 1
            assert (stipes <= row[name]).sum() >= (quantile - 0.005) * plant_count - 1
