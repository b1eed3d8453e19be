"""Streaming data quality checks that detect bad batches on the day they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, to_date, when

from kelpline.functions.geo import great_circle_m, round_metres
from kelpline.functions.logic import null_to_false
from kelpline.operators.joins import join_lookup
from kelpline.operators.row_quality import severity
from kelpline.operators.sites import SITE_KEY, filter_named_sites, site_positions
from kelpline.sources.raw import read_observations
from kelpline.sources.scratch import checkpoint
from kelpline.streaming.live_table import AVAILABLE_NOW, LiveTable, Pace

_DAY = ("received_day", "state")
_DAY_COUNTS = ("row_count", "error_rows", "warn_rows")
_DELIVERED_SITE = ("batch_id", *SITE_KEY)


def _tally_quality(rows: DataFrame) -> DataFrame:
    return rows.withColumn("severity", severity()).select(
        "row_id",
        to_date("received_at").alias("received_day"),
        "state",
        "batch_id",
        lit(1).alias("row_count"),
        null_to_false(col("severity") == "error").cast("int").alias("error_rows"),
        null_to_false(col("severity") == "warn").cast("int").alias("warn_rows"),
    )


def _report_quality(tallies: DataFrame) -> DataFrame:
    daily_df = tallies.groupBy(*_DAY).agg(
        count("*").alias("batches"), *(F.sum(name).alias(name) for name in _DAY_COUNTS)
    )
    status = (
        when(col("error_rows") > 0, "fail")
        .when(col("warn_rows") > 0, "warn")
        .otherwise("pass")
    )
    return daily_df.select(
        *_DAY, "row_count", "batches", "error_rows", "warn_rows", status.alias("status")
    )


DAILY_QUALITY = LiveTable(
    "daily_quality",
    tally_key=(*_DAY, "batch_id"),
    result_key=_DAY,
    tally=_tally_quality,
    merges=dict.fromkeys(_DAY_COUNTS, F.sum),
    report=_report_quality,
)


def _tally_positions(rows: DataFrame) -> DataFrame:
    return filter_named_sites(rows).select(
        "row_id", *_DELIVERED_SITE, "latitude", "longitude", lit(1).alias("row_count")
    )


def _report_site_checks(tallies: DataFrame, known_sites_df: DataFrame) -> DataFrame:
    lookup_df = known_sites_df.withColumnsRenamed(
        {"latitude": "known_latitude", "longitude": "known_longitude"}
    )
    offset_m = great_circle_m(
        *map(col, ("latitude", "longitude", "known_latitude", "known_longitude"))
    )
    return (
        join_lookup(
            tallies, lookup_df.withColumn("is_known", lit(True)), SITE_KEY, "left"
        )
        .groupBy(*_DELIVERED_SITE)
        .agg(
            F.sum("row_count").alias("row_count"),
            null_to_false(bool_or("is_known")).alias("is_known_site"),
            round_metres(F.max(offset_m)).alias("max_offset_m"),
        )
    )


def site_checks(known_sites_df: DataFrame) -> LiveTable:
    """Build a live table that validates incoming sites against the known sites and their coordinates."""
    return LiveTable(
        "site_checks",
        tally_key=_DELIVERED_SITE,
        result_key=_DELIVERED_SITE,
        tally=_tally_positions,
        merges={"row_count": F.sum},
        report=lambda tallies: _report_site_checks(tallies, known_sites_df),
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of incoming rows that fail the staging tests, by received date and state."""
    return DAILY_QUALITY.follow(spark, data_dir, output_dir, pace)


def stream_site_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flag unknown site names and report how far a known site's incoming rows are from its reference position.

    Known sites are read from the state tables once each time the stream starts.
    """
    known_sites_df = checkpoint(
        site_positions(filter_named_sites(read_observations(spark, data_dir)))
    )
    return site_checks(known_sites_df).follow(spark, data_dir, output_dir, pace)
