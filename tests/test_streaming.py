"""Test that streams match batch results regardless of micro-batch boundaries, input order, duplicates or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from kelpline.plans import loading, marts, marts_sql
from kelpline.plans.loading_sql import LOAD_RAW_CSV_SQL
from kelpline.sources.warehouse import Warehouse, publish_table
from kelpline.streaming import ingest, monitors, surveys
from kelpline.streaming.live_table import Pace
from tests.messy_tables import generate_messy_tables
from tests.support import (
    assert_matches_job_sql,
    assert_same_rows,
    collect_by_key,
    run_sql,
    sheet_row,
    stopped_at_publication,
    count_written_rows,
    update_row,
    upload_row,
    weed_row,
    write_parquet_file,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
UPDATE_STREAMS = [
    surveys.stream_biodiversity,
    surveys.stream_transect_density,
    surveys.stream_absences,
    monitors.stream_quality_monitor,
    monitors.stream_site_check,
]


class LandingZone:
    """A source directory whose tables are appended to one file at a time."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._files = 0

    def deliver(self, table_name: str, *rows: dict) -> None:
        """Add a Parquet file atomically so a running stream never reads a partial write."""
        self._files += 1
        staging_path = Path(self.path, f"{table_name}.parquet", ".incoming")
        write_parquet_file(staging_path, table_name, rows)
        staging_path.rename(staging_path.with_name(f"{self._files}.parquet"))


@pytest.fixture
def zone(tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "data")


@pytest.mark.parametrize("job", UPDATE_STREAMS)
def test_out_of_order_rows_match_sql_across_batches_and_restart(
    spark, zone, output, job
):
    tables = generate_messy_tables()
    for name in ("algae_ca", "algae_or", "algae_wa"):
        zone.deliver(name, *tables[name])
    rows = tables["algae_updates"]

    zone.deliver("algae_updates", *rows[0::3])
    assert_matches_job_sql(job, job(spark, zone.path, output), zone.path)
    zone.deliver("algae_updates", *rows[1::3])
    zone.deliver("algae_updates", *rows[2::3], *rows[:50])
    assert_matches_job_sql(
        job, job(spark, zone.path, output, ONE_FILE_PER_BATCH), zone.path
    )


@pytest.mark.parametrize("just_after", [False, True])
def test_batch_interrupted_at_publish_is_applied_exactly_once(
    spark, zone, output, just_after
):
    first, second, third = (update_row(row_id, 1, sheet_row()) for row_id in range(3))
    zone.deliver("algae_updates", first, second)
    with stopped_at_publication(1, just_after):
        surveys.stream_transect_density(spark, zone.path, output)
    zone.deliver("algae_updates", second, third)
    assert (
        surveys.stream_transect_density(spark, zone.path, output).first().plant_count
        == 3
    )


def test_absences_reflect_latest_batch_regardless_of_arrival_order(spark, zone, output):
    def ingest_and_get_absence_batch_ids(*rows: dict) -> list[int]:
        zone.deliver("algae_updates", *rows)
        return [
            row.batch_id
            for row in surveys.stream_absences(spark, zone.path, output).collect()
        ]

    assert ingest_and_get_absence_batch_ids(update_row(1, 20, weed_row())) == [20]
    assert ingest_and_get_absence_batch_ids(update_row(2, 10, sheet_row())) == [20]
    assert ingest_and_get_absence_batch_ids(update_row(3, 20, sheet_row())) == []
    assert ingest_and_get_absence_batch_ids(update_row(4, 30, weed_row())) == [30]
    assert (
        ingest_and_get_absence_batch_ids(update_row(5, 40, weed_row(transect=None)))
        == []
    )


def test_polling_stream_processes_new_files_until_stopped(spark, zone, output):
    def wait_for_plant_count(expected: int) -> None:
        name = surveys.TRANSECT_DENSITY.name
        deadline = time.monotonic() + 120
        while (
            name not in (warehouse := Warehouse(spark, output))
            or warehouse.read(name).first().plant_count != expected
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.3)

    zone.deliver("algae_updates", update_row(1, 1, sheet_row()))
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            surveys.stream_transect_density,
            spark,
            zone.path,
            output,
            Pace(poll_interval="1 second"),
        )
        try:
            wait_for_plant_count(1)
            zone.deliver("algae_updates", update_row(2, 1, sheet_row()))
            wait_for_plant_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_stream_rejects_output_copied_without_checkpoint(spark, zone, output, tmp_path):
    zone.deliver("algae_updates", update_row(1, 1, weed_row()))
    surveys.stream_absences(spark, zone.path, output)
    copied_output = str(
        shutil.copytree(
            output, tmp_path / "copy", ignore=shutil.ignore_patterns("streams")
        )
    )
    assert Warehouse(spark, copied_output).read(surveys.ABSENCES.name).count() == 1
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        surveys.stream_absences(spark, zone.path, copied_output)


def test_missing_data_dir_raises_file_not_found(spark, zone):
    with pytest.raises(FileNotFoundError, match="algae_updates"):
        surveys.stream_absences(spark, zone.path)


@pytest.mark.parametrize("job", UPDATE_STREAMS[:3])
def test_rows_written_per_batch_are_independent_of_table_size(spark, tmp_path, job):
    def count_incremental_rows_written(num_sites: int) -> int:
        zone = LandingZone(tmp_path / f"data-{num_sites}")
        output = str(tmp_path / f"output-{num_sites}")
        rows = [
            make_row(
                site=f"Site {site}", survey_date=f"2025-06-{day}", transect=transect
            )
            for site in range(num_sites)
            for day in (site % 9 + 1, site % 17 + 10)
            for transect, make_row in enumerate((sheet_row, weed_row), 1)
        ]
        zone.deliver(
            "algae_updates", *(update_row(i, 1, row) for i, row in enumerate(rows))
        )
        job(spark, zone.path, output)
        initial_row_count = count_written_rows(output)
        zone.deliver(
            "algae_updates",
            *(update_row(-i, 2, row) for i, row in enumerate(rows[:40:3], 1)),
        )
        assert_matches_job_sql(job, job(spark, zone.path, output), zone.path)
        return count_written_rows(output) - initial_row_count

    assert (
        count_incremental_rows_written(100)
        == count_incremental_rows_written(1_000)
        < 60
    )


def test_uploads_are_loaded_exactly_once_despite_restarts_and_duplicates(
    spark, zone, output
):
    uploads = generate_messy_tables()["algae_uploads"]
    zone.deliver("algae_uploads", *uploads[:20])
    zone.deliver("algae_uploads", *uploads[10:40])
    with stopped_at_publication(2, just_after=True):
        ingest.stream_csv_ingest(spark, zone.path, output, ONE_FILE_PER_BATCH)
    zone.deliver("algae_uploads", *uploads[30:])

    assert_matches_job_sql(
        ingest.stream_csv_ingest,
        ingest.stream_csv_ingest(spark, zone.path, output),
        zone.path,
    )
    warehouse = Warehouse(spark, output)
    assert_matches_job_sql(
        loading.load_raw_csv, warehouse.read_all(*loading.RAW_TABLES), zone.path
    )
    assert_matches_job_sql(
        loading.rejected_csv_lines,
        warehouse.read(loading.REJECTED_LINES).drop("state"),
        zone.path,
    )


def test_csv_files_in_state_folders_are_loaded_once_across_batch_and_stream(
    spark, zone, output
):
    def write_upload(relative_path: str, *lines) -> None:
        path = Path(zone.path, "algae_uploads", relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(upload_row(0, *lines)["content"], encoding="utf-8")

    write_upload("CA/June dive.csv", sheet_row(site="Bahía"), "remark")
    write_upload("CA/notes.txt", sheet_row())
    assert [
        row.site for row in loading.load_raw_csv(spark, zone.path, output).collect()
    ] == ["Bahía"]
    assert (
        loading.rejected_csv_lines(spark, zone.path).first().file_name
        == "June dive.csv"
    )
    write_upload("WA/June dive.csv", sheet_row(), weed_row())
    receipts = collect_by_key(
        ingest.stream_csv_ingest(spark, zone.path, output), "state"
    )
    assert {state: row[2:] for state, row in receipts.items()} == {
        "CA": (1, 1),
        "WA": (2, 0),
    }


def test_both_marts_recover_from_interruption_between_load_and_refresh(
    spark, zone, output
):
    job = ingest.stream_upload_marts
    uploads = generate_messy_tables()["algae_uploads"]
    zone.deliver("algae_uploads", *uploads[:45])
    job(spark, zone.path, output)
    zone.deliver("algae_uploads", *uploads[45:], upload_row(99, sheet_row(site=None)))
    with stopped_at_publication(1, just_after=True):
        job(spark, zone.path, output)

    assert_matches_job_sql(job, job(spark, zone.path, output), zone.path)
    kelp_mart_sql = marts_sql.kelp_mart(f"FROM ({LOAD_RAW_CSV_SQL}) WHERE state = 'CA'")
    assert_same_rows(
        Warehouse(spark, output).read(marts.KELP_MART),
        run_sql(kelp_mart_sql, zone.path),
    )


def test_marts_include_all_uploads_after_raw_table_compaction(spark, zone, output):
    zone.deliver("algae_uploads", upload_row(1, sheet_row()))
    ingest.stream_upload_marts(spark, zone.path, output)
    zone.deliver("algae_uploads", upload_row(2, weed_row(site="Reef")))
    loading.load_raw_csv(spark, zone.path, output)
    publish_table("algae_ca", Warehouse(spark, output).read("algae_ca"), output)
    assert list(
        collect_by_key(
            ingest.stream_upload_marts(spark, zone.path, output), "site_name"
        )
    ) == ["Cove", "Reef"]


def test_upload_recomputes_only_affected_sites_and_year_change_recomputes_all(
    spark, zone, output
):
    zone.deliver(
        "algae_uploads",
        upload_row(1, sheet_row(), sheet_row(site="Old", survey_year=2020)),
    )
    ingest.stream_upload_marts(spark, zone.path, output)
    zone.deliver("algae_uploads", upload_row(2, weed_row(site="Reef")))
    assert list(
        collect_by_key(
            ingest.stream_upload_marts(spark, zone.path, output), "site_name"
        )
    ) == ["Cove", "Reef"]
    assert list(
        collect_by_key(
            Warehouse(spark, output).read("biodiversity_mart_touched_sites"), "site"
        )
    ) == ["Reef"]
    assert list(
        collect_by_key(
            ingest.stream_upload_marts(spark, zone.path, output, year=2020), "site_name"
        )
    ) == ["Old"]


def test_upload_writes_only_affected_sites_to_marts(spark, zone, output):
    zone.deliver(
        "algae_uploads",
        upload_row(1, *(sheet_row(site=f"Site {i}") for i in range(300))),
    )
    ingest.stream_upload_marts(spark, zone.path, output)
    initial_row_count = count_written_rows(output)
    zone.deliver("algae_uploads", upload_row(2, weed_row(site="Site 7")))
    assert_matches_job_sql(
        ingest.stream_upload_marts,
        ingest.stream_upload_marts(spark, zone.path, output),
        zone.path,
    )
    assert count_written_rows(output) - initial_row_count < 15
