"""Ingest uploaded CSV files into raw tables."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from kelpline.operators.csv_lines import parse_lines, split_upload_lines
from kelpline.sources.raw import UPLOADS, WEST_COAST, RawTable, claim_state_tables
from kelpline.sources.schemas import OBSERVATION_COLUMNS
from kelpline.sources.warehouse import Warehouse

HEADERS = "upload_headers"
REJECTED_LINES = "rejected_lines"
RECEIPTS = "upload_receipts"

# Fallback table for valid lines from states without their own raw table. No model reads it.
OTHER_STATES = "algae_other"
RAW_TABLES = (*(table.name for table in WEST_COAST.values()), OTHER_STATES)

_COLUMNS = {
    **dict.fromkeys(RAW_TABLES, ("upload_id", "state", *OBSERVATION_COLUMNS)),
    REJECTED_LINES: (
        "upload_id",
        "state",
        "file_name",
        "line_number",
        "reason",
        "line",
    ),
    HEADERS: ("upload_id", "state", "file_name", "line"),
}


def load_uploads(warehouse: Warehouse, uploads: DataFrame) -> None:
    """Load the uploads that have no receipt yet, reading and parsing each file once.

    Rows, rejected lines and receipts are published atomically, so a file has a receipt if and only if
    it was loaded. This makes reruns idempotent.
    """
    claim_state_tables(warehouse, "loaded")
    if RECEIPTS in warehouse:
        uploads = uploads.join(warehouse.read(RECEIPTS), "upload_id", "left_anti")
    target_table = coalesce(
        when(col("line_number") == 1, HEADERS).when(
            col("reason").isNotNull(), REJECTED_LINES
        ),
        *(
            when(col("state") == state, table.name)
            for state, table in WEST_COAST.items()
        ),
        lit(OTHER_STATES),
    )
    appended_by_table = warehouse.append_routed(
        parse_lines(split_upload_lines(uploads)), target_table, _COLUMNS
    )

    line_dfs = (
        df.select("upload_id", "state", lit(name).alias("table"))
        for name, df in appended_by_table.items()
    )
    receipts = (
        reduce(DataFrame.unionByName, line_dfs)
        .groupBy("upload_id", "state")
        .agg(
            count_if(col("table").isin(*RAW_TABLES)).alias("accepted_lines"),
            count_if(col("table") == REJECTED_LINES).alias("rejected_lines"),
        )
    )
    warehouse.append(RECEIPTS, receipts)
    warehouse.publish()


def read_loaded_observations(
    warehouse: Warehouse,
    regions: Mapping[str, RawTable],
    skipped_parts: Collection[str] = (),
) -> DataFrame:
    """Read the loaded rows for ``regions``, excluding the directories listed in ``skipped_parts``."""

    def read_table(name: str) -> DataFrame:
        parts = warehouse.parts(name)
        return warehouse.read(
            name,
            [part for part, part_dir in parts.items() if part_dir not in skipped_parts],
        )

    return reduce(
        DataFrame.unionByName, (read_table(table.name) for table in regions.values())
    )


def load_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded CSV files into one typed raw table per state, quarantining malformed lines.

    The output directory can be passed to other jobs as their ``data_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    load_uploads(warehouse, UPLOADS.read(spark, data_dir))
    return warehouse.read_all(*RAW_TABLES)


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed CSV lines with their file, line number and rejection reason so that uploaders can fix them."""
    rejected = split_upload_lines(UPLOADS.read(spark, data_dir)).filter(
        col("reason").isNotNull()
    )
    return rejected.select("upload_id", "file_name", "line_number", "reason", "line")
