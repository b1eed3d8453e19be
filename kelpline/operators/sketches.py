"""Fast approximate aggregates. Each task shuffles one small sketch per state and year, regardless of input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from kelpline.functions.logic import all_not_null
from kelpline.functions.species import is_holdfast
from kelpline.operators.sites import SITE_KEY, SITE_YEAR_KEY
from kelpline.operators.transects import TRANSECT_KEY, filter_identified_transects

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def _estimate_distinct_count(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on input order. Union it with itself to make the result deterministic.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_survey_effort(observations: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sites, surveys and transects per state and year (null for all years)."""
    keys = {
        "approx_sites": SITE_KEY,
        "approx_surveys": (*SITE_YEAR_KEY, "survey_date"),
        "approx_transects": TRANSECT_KEY,
    }
    sketches = (
        hll_sketch_agg(xxhash64(*key), HLL_PRECISION).alias(name)
        for name, key in keys.items()
    )
    return (
        filter_identified_transects(observations)
        .groupBy("state", "survey_year")
        .agg(count("*").alias("row_count"), *sketches)
        .groupingSets([["state", "survey_year"], ["state"]], "state", "survey_year")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                _estimate_distinct_count(hll_union_agg(name)).alias(name)
                for name in keys
            ),
        )
    )


def stipe_quantiles(observations: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of stipes per Giant Kelp holdfast, by state and year."""
    quantiles = percentile_approx("stipes", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        observations.filter(is_holdfast() & all_not_null("survey_year", "stipes"))
        .groupBy("state", "survey_year")
        .agg(
            count("*").alias("holdfasts"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("stipes").alias("max_stipes"),
        )
    )
