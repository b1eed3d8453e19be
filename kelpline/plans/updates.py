"""Apply incremental update batches to the raw tables and the stored marts.

Each job persists the current update rows in its output directory, so it produces the same tables whether it
receives all batches on every run or only new ones, in any order. Already processed files are skipped, and only
the stored rows for surveys that appear in the new files are read and replaced.

The replaced survey keys and affected site keys are also persisted. This gives Spark accurate size statistics,
so it can broadcast them when they are small.
"""

from collections.abc import Collection
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kelpline.operators import updates
from kelpline.operators.joins import semi_join
from kelpline.operators.repairs import repair_observations
from kelpline.plans.marts import (
    BIODIVERSITY_MART,
    GIANT_KELP_BY_SITE,
    SiteMart,
    biodiversity_by_site,
)
from kelpline.plans.repairs import read_corrections
from kelpline.protocol import REPORT_YEAR
from kelpline.sources.raw import (
    UPDATES,
    WEST_COAST,
    claim_state_tables,
    read_observations,
    replace_state_tables,
)
from kelpline.sources.scratch import materialize, run_concurrently
from kelpline.sources.warehouse import Warehouse

MERGED_UPDATES = "merged_updates"
REJECTED_UPDATES = "rejected_updates"

_FILE_VERSION = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def _apply_stored_repairs(updates_df: DataFrame, data_dir: str) -> DataFrame:
    """Apply the corrections already made to the state tables to the update rows, so their survey keys match."""
    corrections = read_corrections(Warehouse(updates_df.sparkSession, data_dir))
    return (
        repair_observations(updates_df, *corrections.values()).select(
            *updates_df.columns
        )
        if corrections
        else updates_df
    )


def _read_unprocessed_updates(
    warehouse: Warehouse, table: str, data_dir: str
) -> DataFrame:
    """Read rows from the update files added or modified since ``table`` was last updated."""
    updates_df = UPDATES.read(warehouse.spark, data_dir)
    note_key = f"{table}_files"
    processed_versions = ", ".join(
        f"{version}L" for version in warehouse.notes.get(note_key, [])
    )
    if files := list(map(unquote, updates_df.inputFiles())):
        file_versions = warehouse.spark.read.load(files, "binaryFile").selectExpr(
            _FILE_VERSION
        )
        warehouse.notes[note_key] = sorted(
            version for [version] in file_versions.collect()
        )
    unprocessed = (
        updates_df.filter(f"{_FILE_VERSION} NOT IN ({processed_versions})")
        if processed_versions
        else updates_df
    )
    return _apply_stored_repairs(unprocessed, data_dir)


def _upsert_latest_surveys(
    warehouse: Warehouse, table: str, updates_df: DataFrame, states: Collection[str]
) -> DataFrame:
    """Upsert updates into ``table``, keeping the latest batch per survey, and return the inserted rows."""
    incoming = updates.get_accepted_updates(updates_df, states)
    if table not in warehouse:
        return warehouse.store(table, updates.keep_latest_batches(incoming))
    incoming = materialize(incoming)
    if incoming.isEmpty():
        return incoming
    survey_keys = materialize(updates.distinct_surveys(incoming))
    existing = semi_join(warehouse.read(table), survey_keys)
    current_updates = warehouse.patch(
        table,
        survey_keys,
        updates.keep_latest_batches(existing.unionByName(incoming).distinct()),
    )
    return current_updates.join(existing, "row_id", "left_anti")


def merge_survey_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the state tables with resubmitted surveys replaced and new ones inserted, leaving the inputs unchanged.

    The output directory can be passed to other jobs as their ``data_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    claim_state_tables(warehouse, "merged")
    updates_df = _read_unprocessed_updates(warehouse, MERGED_UPDATES, data_dir)
    rejected = updates.rejected_updates(updates_df, WEST_COAST)
    if REJECTED_UPDATES in warehouse:
        rejected = rejected.unionByName(warehouse.read(REJECTED_UPDATES)).distinct()
    _upsert_latest_surveys(warehouse, MERGED_UPDATES, updates_df, WEST_COAST)

    current_updates = warehouse.read(MERGED_UPDATES)
    corrections = read_corrections(Warehouse(spark, data_dir))
    warehouse.replace(
        {
            REJECTED_UPDATES: rejected,
            "merged_surveys": updates.distinct_surveys(current_updates),
        }
        | corrections
    )
    warehouse.notes["is_repaired"] = bool(corrections)
    merged = updates.replace_surveys(
        read_observations(spark, data_dir),
        warehouse.read("merged_surveys"),
        current_updates,
    )
    stored = replace_state_tables(warehouse, merged)
    warehouse.publish()
    return stored


def _refresh_mart(warehouse: Warehouse, mart: SiteMart, data_dir: str) -> DataFrame:
    """Recompute the rows of a stored mart for the sites whose surveys have changed since its last refresh.

    If the mart does not exist yet, it is first built from the base observations and published.
    """
    observations = read_observations(warehouse.spark, data_dir, mart.regions)
    updates_table = f"{mart.name}_updates"

    def ingest_updates() -> DataFrame:
        return _upsert_latest_surveys(
            warehouse,
            updates_table,
            _read_unprocessed_updates(warehouse, updates_table, data_dir),
            mart.regions,
        )

    if mart.name in warehouse:
        inserted = ingest_updates()
    else:
        build_mart = partial(warehouse.store, mart.name, mart.build(observations))
        inserted, _ = run_concurrently(warehouse.spark, ingest_updates, build_mart)
        warehouse.publish()

    # If the mart was rebuilt since the last refresh, all stored updates must be reapplied.
    is_mart_unchanged = warehouse.notes.get(updates_table) == warehouse.folders(
        mart.name
    )
    current_updates = warehouse.read(updates_table)
    affected_sites = warehouse.store(
        f"{mart.name}_touched_sites",
        updates.distinct_sites(inserted if is_mart_unchanged else current_updates),
    )
    if not affected_sites.isEmpty():
        current_updates = (
            semi_join(current_updates, affected_sites)
            if is_mart_unchanged
            else current_updates
        )
        replaced_surveys = materialize(updates.distinct_surveys(current_updates))
        mart.patch(
            warehouse,
            affected_sites,
            updates.replace_surveys(
                semi_join(observations, affected_sites),
                replaced_surveys,
                current_updates,
            ),
        )
    warehouse.notes[updates_table] = warehouse.folders(mart.name)
    warehouse.publish()
    return warehouse.read(mart.name)


def refresh_kelp_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the Giant Kelp mart, recomputing only sites with new or corrected surveys."""
    return _refresh_mart(Warehouse(spark, output_dir), GIANT_KELP_BY_SITE, data_dir)


def refresh_biodiversity_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Incrementally refresh the biodiversity mart, recomputing only sites with new or corrected surveys."""
    warehouse = Warehouse(spark, output_dir)
    if (
        BIODIVERSITY_MART in warehouse
        and not warehouse.read(BIODIVERSITY_MART).filter(col("year") != year).isEmpty()
    ):
        raise ValueError(
            f"the stored mart is not that of {year}; build that year's mart first"
        )
    return _refresh_mart(warehouse, biodiversity_by_site(year), data_dir)


def update_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the survey audit log: what each batch inserted or replaced, and which version is current."""
    warehouse = Warehouse(spark, output_dir)
    updates_df = _apply_stored_repairs(UPDATES.read(spark, data_dir), data_dir)
    accepted = updates.get_accepted_updates(
        updates_df.select("row_id", "batch_id", *updates.SURVEY_KEY, "stipes"),
        WEST_COAST,
    )
    survey_versions = warehouse.store(
        "delivered_versions", updates.summarize_versions(accepted)
    )
    change_log = warehouse.store(
        "update_change_log",
        updates.build_change_log(read_observations(spark, data_dir), survey_versions),
    )
    warehouse.publish()
    return change_log
