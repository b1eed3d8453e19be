"""Unit tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kelpline.functions.geo import EARTH_RADIUS_M, ca_region, great_circle_m
from kelpline.functions.indices import shannon_entropy, hill_number, pielou_evenness
from kelpline.functions.means import DecimalMean
from kelpline.functions.species import extrapolate, is_holdfast, recode_species
from kelpline.functions.text import normal_form, parse_day, parse_number, trim_space


def evaluate_column_function(spark, column_func, schema: str, inputs) -> dict:
    """Apply a column function to each input (a value or tuple of arguments) and return the results keyed by input."""
    input_df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in inputs], schema
    )
    results = input_df.select(column_func(*map(col, input_df.columns))).collect()
    return {value: result[0] for value, result in zip(inputs, results)}


def test_parse_day_accepts_only_valid_year_month_day_dates(spark):
    valid = {
        "2019-06-04": date(2019, 6, 4),
        "2019-6-4": date(2019, 6, 4),
        "2024-2-29": date(2024, 2, 29),
    }
    invalid = [
        "6/4/2019",
        "2019-06-32",
        "2019",
        "2019-06",
        "2023-02-29",
        " 2019-06-04",
        "2019-06-04\n",
        "2019-06-4 ",
    ]
    invalid += [
        "2019-06-04T10:00",
        "2019-06-4T",
        "+2019-6-04",
        "12019-6-04",
        "2019-006-4",
        "２０１９-06-04",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_column_function(spark, parse_day, "text string", expected) == expected
    )


def test_parse_number_accepts_only_finite_decimal_literals(spark):
    valid = {
        "12": 12.0,
        " 7 ": 7.0,
        "2.5": 2.5,
        "-1": -1.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E2": 100.0,
    }
    expected = valid | dict.fromkeys(
        ["NA", "", ">50", "1d", "12,5", "nan", "inf", "1e999", "\t4", "0x10", ".", None]
    )
    assert (
        evaluate_column_function(spark, parse_number, "text string", expected)
        == expected
    )


def test_trim_space_strips_only_surrounding_unicode_whitespace(spark):
    expected = {
        "\t Giant  Kelp\N{NO-BREAK SPACE}\n": "Giant  Kelp",
        "\N{IDEOGRAPHIC SPACE}Bahía": "Bahía",
        "\N{ZERO WIDTH SPACE}Kelp": "\N{ZERO WIDTH SPACE}Kelp",
        " ": "",
        "": "",
        None: None,
    }
    assert (
        evaluate_column_function(spark, trim_space, "text string", expected) == expected
    )


def test_normal_form_keeps_accents_and_punctuation(spark):
    expected = {" BAHÍA \t\N{NO-BREAK SPACE}Sur, N. ": "bahía sur, n."}
    assert (
        evaluate_column_function(spark, normal_form, "text string", expected)
        == expected
    )


def test_recode_species_merges_size_bins_only_on_exact_match(spark):
    expected = {
        "Southern Sea Palm (<30)": "Southern Sea Palm",
        "Southern Sea Palm (>30)": "Southern Sea Palm",
        "Southern Sea Palm (>30) ": "Southern Sea Palm (>30) ",
        None: None,
    }
    assert (
        evaluate_column_function(spark, recode_species, "code string", expected)
        == expected
    )


def test_is_holdfast_matches_single_giant_kelp_plant_after_trimming_classcode(spark):
    expected = {
        ("Giant Kelp", 1): True,
        (" Giant Kelp\t", 1): True,
        ("Giant Kelp", 2): False,
    }
    expected |= {("giant kelp", 1): False, ("Giant Kelp?", 1): False}
    assert (
        evaluate_column_function(
            spark, lambda *_: is_holdfast(), "classcode string, amount bigint", expected
        )
        == expected
    )


def test_extrapolate_scales_counts_to_thirty_metres(spark):
    expected = {
        (6, 30.0): 6.0,
        (50, 5.0): 300.0,
        (4, 0.0): None,
        (None, 30.0): None,
        (4, None): None,
    }
    assert (
        evaluate_column_function(
            spark, extrapolate, "count bigint, distance double", expected
        )
        == expected
    )


def test_ca_region_southern_boundary_is_inclusive(spark):
    expected = {
        ("CA", 37.83): "Northern",
        ("CA", 37.829999): "Central",
        ("CA", 34.45): "Central",
    }
    expected |= {
        ("CA", 34.449999): "Southern",
        ("CA", None): "Southern",
        ("OR", 43.0): None,
    }
    assert (
        evaluate_column_function(
            spark, ca_region, "state string, latitude double", expected
        )
        == expected
    )


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    metres_per_degree = EARTH_RADIUS_M * math.pi / 180
    expected = {
        (36.0, -122.0, 37.0, -122.0): metres_per_degree,
        (0.0, 179.5, 0.0, -179.5): metres_per_degree,
        (36.0, -122.0, -36.0, 58.0): 180 * metres_per_degree,
        (36.0, -122.0, 36.0, -122.0): 0.0,
        (None, -122.0, 36.0, -122.0): None,
    }
    assert evaluate_column_function(
        spark, great_circle_m, "a double, b double, c double, d double", expected
    ) == pytest.approx(expected)


def test_evenness_and_hill_number(spark):
    evenness = {(0.6931, 2): 0.9999, (0.5, 4): 0.3607, (0.5, 1): 0.0, (0.0, 0): 0.0}
    assert (
        evaluate_column_function(
            spark, pielou_evenness, "shannon double, richness bigint", evenness
        )
        == evenness
    )
    assert evaluate_column_function(
        spark, hill_number, "shannon double", [0.0, 0.6931]
    ) == {0.0: 1.0, 0.6931: 1.9999}


@pytest.mark.parametrize(
    "abundances", [[7.0], [1.0, 1.0], [0.001, 5.0, 1e12], [3.0, None, 9.0], [None]]
)
def test_shannon_entropy_matches_reference_formula(spark, abundances):
    nonzero_amounts = [amount for amount in abundances if amount]
    expected = -sum(
        amount / sum(nonzero_amounts) * math.log(amount / sum(nonzero_amounts))
        for amount in nonzero_amounts
    )
    actual = (
        spark.createDataFrame(abundances, "double")
        .agg(shannon_entropy(col("value")))
        .first()[0]
    )
    assert actual == pytest.approx(expected, abs=1e-12)
    assert math.copysign(1, actual) == 1


@pytest.mark.parametrize("partitions", [1, 7])
def test_decimal_mean_rounds_half_up_regardless_of_partitioning(spark, partitions):
    mean = DecimalMean("value", 4)
    values_df = spark.createDataFrame(
        [0.1001, 0.7002, None] * 500, "double"
    ).repartition(partitions)
    assert (
        values_df.agg(*mean.partials()).select(F.round(mean.value(), 4)).first()[0]
        == 0.4002
    )
