"""Data-quality reports that help data stewards find errors in manually entered survey data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kelpline.learning.anomalies import score_surveys
from kelpline.operators import consistency, row_quality
from kelpline.sources.raw import (
    ALGAE_CA,
    INVERTEBRATES,
    SPECIES_LIST,
    WEST_COAST,
    read_california,
    read_observations,
)
from kelpline.sources.warehouse import Warehouse


def quarantine_failing_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split California's rows into accepted and quarantine tables, and return all rows that fail a test.

    Rows whose only failure is a null distance are accepted, and returned with severity 'warn'.
    """
    warehouse = Warehouse(spark, output_dir)
    raw = ALGAE_CA.read(spark, data_dir)
    severity = row_quality.severity()
    validation_columns = {
        "failed_columns": row_quality.failed_columns(),
        "severity": severity,
    }
    warehouse.replace(
        {
            "accepted_rows": raw.filter(~severity.eqNullSafe("error")),
            "failing_rows": raw.filter(severity.isNotNull()).withColumns(
                validation_columns
            ),
        }
    )
    failing_rows = warehouse.read("failing_rows")
    warehouse.store("quarantined_rows", failing_rows.filter(col("severity") == "error"))
    warehouse.publish()
    return failing_rows


def protocol_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and sites that violate each rule of the dive protocol, per state."""
    return row_quality.protocol_violations(
        read_observations(spark, data_dir), list(WEST_COAST)
    )


def null_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where distances are null, and whether only harmless zero placeholders are affected."""
    return row_quality.count_null_distances(read_observations(spark, data_dir))


def repeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate understory entries and report how much they inflate abundance."""
    return row_quality.find_duplicate_entries(read_observations(spark, data_dir))


def doubled_transects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entire transects that were entered twice, which silently doubles their kelp density."""
    return consistency.find_duplicated_transects(read_observations(spark, data_dir))


def stipe_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Giant Kelp stipe counts that are high outliers for their site and year as likely typos."""
    return row_quality.stipe_outliers(read_observations(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the state tables before a run: null and distinct counts, range, max string length."""
    return row_quality.profile(read_observations(spark, data_dir), list(WEST_COAST))


def unknown_species_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find species codes that are not on the protocol's list, and suggest the closest valid code for each."""
    unknown_codes = consistency.find_unknown_codes(
        read_observations(spark, data_dir), SPECIES_LIST.read(spark, data_dir)
    )
    return unknown_codes.drop("is_tied")


def site_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site names that differ only in case or whitespace; the marts treat each variant as a separate site."""
    return consistency.find_name_variants(read_observations(spark, data_dir))


def gps_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread of each site's recorded coordinates, to find errors that shift its mean position."""
    return consistency.compute_gps_drift(read_observations(spark, data_dir))


def split_transects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find California transects split by differing coordinates or depths, which lowers the mart's averages."""
    return consistency.split_transects(read_california(spark, data_dir)).drop("state")


def unmatched_invertebrate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched invertebrate site-years that the marts exclude, with the most likely algae site for each."""
    return consistency.find_unmatched_sites(
        INVERTEBRATES.read(spark, data_dir), read_observations(spark, data_dir)
    )


def suspect_survey_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each survey's anomaly score given its location, depth and season, to prioritize manual review."""
    return score_surveys(read_observations(spark, data_dir))
