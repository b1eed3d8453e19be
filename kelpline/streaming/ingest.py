"""Streaming ingestion of CSV uploads, with incremental refresh of the marts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kelpline.operators.joins import semi_join
from kelpline.operators.sites import SITE_KEY
from kelpline.operators.updates import distinct_sites
from kelpline.plans.loading import RECEIPTS, load_uploads, read_loaded_observations
from kelpline.plans.marts import (
    BIODIVERSITY_MART,
    GIANT_KELP_BY_SITE,
    SiteMart,
    biodiversity_by_site,
)
from kelpline.protocol import REPORT_YEAR
from kelpline.sources.raw import UPLOADS, WEST_COAST
from kelpline.sources.warehouse import Warehouse, empty_dataframe
from kelpline.streaming.live_table import AVAILABLE_NOW, Pace, run_stream

_COVERED = "marts_from_loads"


def _watch_landing_zone(
    warehouse: Warehouse,
    data_dir: str,
    pace: Pace,
    after_load: Callable[[], None] = lambda: None,
) -> None:
    """Load files as they arrive in the landing zone. The tables are created even if no files arrive."""

    def load_batch(uploads_df: DataFrame, _: int) -> None:
        load_uploads(warehouse, uploads_df)
        after_load()

    run_stream(
        UPLOADS.read_stream(warehouse.spark, data_dir, pace.files_per_batch),
        load_batch,
        warehouse,
        "uploads",
        pace,
    )
    if RECEIPTS not in warehouse:
        load_batch(empty_dataframe(warehouse.spark, UPLOADS.schema), 0)


def _refresh_affected_sites(
    warehouse: Warehouse, mart: SiteMart, covered: set[str]
) -> None:
    """Recompute a mart's rows for the sites in new loads. ``covered`` lists the loads already processed."""
    new_observations_df = read_loaded_observations(
        warehouse, mart.regions, skipped_parts=covered
    )
    sites_df = warehouse.store(
        f"{mart.name}_touched_sites", distinct_sites(new_observations_df)
    )
    if not sites_df.isEmpty():
        mart.patch(
            warehouse,
            sites_df,
            semi_join(read_loaded_observations(warehouse, mart.regions), sites_df),
        )


def _refresh_marts(warehouse: Warehouse, year: int) -> None:
    """Refresh both marts and record which loads they include.

    The marts are fully rebuilt if they are missing, were built for another year or were last written by another job.
    """
    marts = biodiversity_by_site(year), GIANT_KELP_BY_SITE

    def get_snapshot() -> dict:
        return {
            "marts": [year, *(warehouse.folders(mart.name) for mart in marts)],
            "loads": [
                path
                for table in WEST_COAST.values()
                for path in warehouse.parts(table.name).values()
            ],
        }

    last_snapshot = warehouse.notes.get(_COVERED, {})
    if last_snapshot == get_snapshot():
        return
    if last_snapshot.get("marts") == get_snapshot()["marts"]:
        for mart in marts:
            _refresh_affected_sites(
                warehouse, mart, covered=set(last_snapshot["loads"])
            )
    else:
        warehouse.replace(
            {
                mart.name: mart.build(read_loaded_observations(warehouse, mart.regions))
                for mart in marts
            }
        )
    warehouse.notes[_COVERED] = get_snapshot()
    warehouse.publish()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load each incoming CSV file into the raw tables exactly once, and return the load receipts.

    The receipts are the stream's only state. A file with a receipt is skipped, whether it is redelivered,
    replayed after a restart, or was already loaded into the same output directory by the batch job.
    """
    warehouse = Warehouse(spark, output_dir)
    _watch_landing_zone(warehouse, data_dir, pace)
    return warehouse.read(RECEIPTS)


def stream_upload_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load incoming CSV files and refresh both marts for the affected sites, so no manual run is needed.

    Returns the biodiversity mart.
    """
    warehouse = Warehouse(spark, output_dir)
    if RECEIPTS in warehouse:
        _refresh_marts(warehouse, year)
    _watch_landing_zone(
        warehouse, data_dir, pace, after_load=lambda: _refresh_marts(warehouse, year)
    )
    return warehouse.read(BIODIVERSITY_MART).orderBy(*SITE_KEY)
