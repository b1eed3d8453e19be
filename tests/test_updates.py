"""Test survey update merges, incremental mart refreshes and the change log."""

import os
from pathlib import Path

import pytest

from kelpline.plans import marts, repairs, runs, updates
from kelpline.sources.warehouse import Warehouse
from tests.messy_tables import generate_messy_tables
from tests.support import (
    assert_matches_job_sql,
    collect_by_key,
    sheet_row,
    stopped_at_publication,
    count_written_rows,
    update_row,
    weed_row,
    write_parquet_file,
)

UPDATE_JOBS = [
    updates.merge_survey_updates,
    updates.refresh_kelp_mart,
    updates.refresh_biodiversity_mart,
]

ORIGINAL_ROWS = [
    sheet_row(stipes=1),
    sheet_row(stipes=2, transect=2),
    sheet_row(site="Reef"),
    sheet_row(survey_date=None),
]
UPDATE_ROWS = [
    update_row(1, 20, weed_row()),
    update_row(1, 20, weed_row()),
    update_row(2, 20, weed_row()),
    update_row(3, 10, sheet_row(stipes=9)),
    update_row(4, 10, sheet_row(site="New", stipes=7)),
    update_row(5, 30, sheet_row(site=None)),
    update_row(6, 30, sheet_row(survey_date=None)),
    update_row(7, 30, sheet_row(), state="BC"),
]


def test_latest_batch_replaces_entire_survey(spark, tables, output):
    merged_df = updates.merge_survey_updates(
        spark, tables(algae_ca=ORIGINAL_ROWS, algae_updates=UPDATE_ROWS), output
    )
    rows = sorted(
        (row.site, row.batch_id or 0, row.classcode) for row in merged_df.collect()
    )
    assert rows == [
        ("Cove", 0, "Giant Kelp"),
        ("Cove", 20, "Wire Weed"),
        ("Cove", 20, "Wire Weed"),
        ("New", 10, "Giant Kelp"),
        ("Reef", 0, "Giant Kelp"),
    ]
    rejected = collect_by_key(
        Warehouse(spark, output).read(updates.REJECTED_UPDATES), "row_id"
    )
    assert {row_id: row.reason for row_id, row in rejected.items()} == {
        5: "no_site",
        6: "no_date",
        7: "unknown_state",
    }


def test_change_log_links_each_version_to_previous_version(spark, tables):
    change_log_df = updates.update_change_log(
        spark, tables(algae_ca=ORIGINAL_ROWS, algae_updates=UPDATE_ROWS)
    )
    assert {
        key: row[4:]
        for key, row in collect_by_key(change_log_df, "site_name", "batch_id").items()
    } == {
        ("Cove", 10): (1, "replace", 2, 1, 3, 9, False),
        ("Cove", 20): (2, "replace", 1, 2, 9, 0, True),
        ("New", 10): (1, "insert", 0, 1, 0, 7, True),
    }


@pytest.mark.parametrize("job", UPDATE_JOBS)
def test_overlapping_updates_are_applied_idempotently(
    spark, tables, messy, output, job
):
    source_tables = generate_messy_tables()
    update_rows = source_tables["algae_updates"]
    one_third = len(update_rows) // 3
    for chunk in (
        update_rows[one_third:],
        update_rows[: 2 * one_third],
        update_rows[one_third:],
    ):
        result_df = job(
            spark, tables(**source_tables | {"algae_updates": chunk}), output
        )
    assert_matches_job_sql(job, result_df, messy)


def test_interrupted_refresh_leaves_mart_unchanged_and_can_be_retried(
    spark, tables, output
):
    data_dir = tables(algae_ca=ORIGINAL_ROWS, algae_updates=UPDATE_ROWS)
    with stopped_at_publication(2):
        updates.refresh_kelp_mart(spark, data_dir, output)
    assert_matches_job_sql(
        marts.giant_kelp_mart, Warehouse(spark, output).read(marts.KELP_MART), data_dir
    )
    assert_matches_job_sql(
        updates.refresh_kelp_mart,
        updates.refresh_kelp_mart(spark, data_dir, output),
        data_dir,
    )


def test_only_sites_with_new_updates_are_recomputed(spark, tables, output):
    updates.refresh_biodiversity_mart(
        spark, tables(algae_ca=ORIGINAL_ROWS, algae_updates=UPDATE_ROWS), output
    )
    # Add a marker species to every site's raw rows; it only affects the mart for recomputed sites.
    marker_rows = [
        weed_row(site=site, classcode="Marker", survey_date="2025-01-01")
        for site in ("Cove", "Reef", "New")
    ]
    all_updates = [
        *UPDATE_ROWS,
        update_row(8, 40, sheet_row(site="New", survey_date="2025-08-01")),
    ]
    data_dir = tables(algae_ca=ORIGINAL_ROWS + marker_rows, algae_updates=all_updates)
    refreshed_df = updates.refresh_biodiversity_mart(spark, data_dir, output)
    richness = {
        site: row.species_richness
        for site, row in collect_by_key(refreshed_df, "site_name").items()
    }
    assert richness == {"Cove": 2, "Reef": 1, "New": 2}


def test_refresh_without_new_updates_does_not_rewrite_mart_files(spark, tables, output):
    data_dir = tables(algae_ca=ORIGINAL_ROWS, algae_updates=UPDATE_ROWS)
    first_df, second_df = (
        updates.refresh_biodiversity_mart(spark, data_dir, output) for _ in range(2)
    )
    assert sorted(second_df.inputFiles()) == sorted(first_df.inputFiles())


def test_year_correction_removes_site_from_mart(spark, tables):
    correction = update_row(1, 1, sheet_row(survey_year=2024, survey_date="2025-06-04"))
    data_dir = tables(
        algae_ca=[sheet_row(), sheet_row(site="Reef")], algae_updates=[correction]
    )
    assert list(
        collect_by_key(updates.refresh_biodiversity_mart(spark, data_dir), "site_name")
    ) == ["Reef"]


def test_refresh_after_full_rebuild_reapplies_all_updates(spark, tables, output):
    job = updates.refresh_biodiversity_mart
    data_dir = tables(algae_ca=ORIGINAL_ROWS, algae_updates=UPDATE_ROWS)
    job(spark, data_dir, output)
    marts.biodiversity_mart(spark, data_dir, output)
    assert_matches_job_sql(job, job(spark, data_dir, output), data_dir)
    with pytest.raises(ValueError, match="not that of 2024"):
        job(spark, data_dir, output, year=2024)


@pytest.mark.parametrize("job", UPDATE_JOBS[1:])
def test_incremental_refresh_reads_only_new_updates_and_writes_only_affected_sites(
    spark, tables, tmp_path, output, job
):
    site_rows = [sheet_row(site=f"Site {i}") for i in range(400)]
    first_batch = [
        update_row(i, 1, row | {"stipes": 9}) for i, row in enumerate(site_rows[:300])
    ]
    second_batch = [
        update_row(900, 2, weed_row(site="Site 7")),
        update_row(901, 2, sheet_row(site="New")),
    ]
    for name, rows in (("algae_ca", site_rows), ("algae_or", []), ("algae_wa", [])):
        write_parquet_file(tmp_path / f"{name}.parquet", name, rows)
    old_file = Path(tmp_path, "algae_updates.parquet", "1.parquet")
    write_parquet_file(old_file, "algae_updates", first_batch)
    initial_files = job(spark, str(tmp_path), output).inputFiles()
    initial_row_count = count_written_rows(output)

    # Corrupt the already processed file, preserving its size and mtime, so that rereading it would fail.
    file_stat = old_file.stat()
    old_file.write_bytes(bytes(file_stat.st_size))
    os.utime(old_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_parquet_file(old_file.with_name("2.parquet"), "algae_updates", second_batch)
    refreshed_df = job(spark, str(tmp_path), output)
    assert_matches_job_sql(
        job,
        refreshed_df,
        tables(algae_ca=site_rows, algae_updates=first_batch + second_batch),
    )
    assert set(initial_files) < set(refreshed_df.inputFiles())
    assert count_written_rows(output) - initial_row_count <= 10


def test_catalog_reflects_mart_patch_and_rebuild(spark, tables, output):
    site_rows = [sheet_row(site=f"Site {i}") for i in range(20)]
    data_dir = tables(algae_ca=ORIGINAL_ROWS + site_rows, algae_updates=UPDATE_ROWS)
    runs.run_all_models(spark, data_dir, output)
    for job in (updates.refresh_kelp_mart, marts.giant_kelp_mart):
        job(spark, data_dir, output)
        assert_matches_job_sql(job, spark.newSession().table(marts.KELP_MART), data_dir)


def test_update_replaces_survey_in_repaired_and_merged_tables(spark, tables, tmp_path):
    survey = sheet_row(site="Cove ", survey_date="2025-6-4")
    folders = [tmp_path / name for name in ("repaired", "merged", "merged-again")]
    repairs.repair_typing_errors(
        spark, tables(algae_ca=[survey | {"stipes": 500}]), str(folders[0])
    )
    for batch_id, (source, target) in enumerate(zip(folders, folders[1:])):
        write_parquet_file(
            source / "algae_updates.parquet",
            "algae_updates",
            [update_row(batch_id, batch_id, survey)],
        )
        merged_df = updates.merge_survey_updates(spark, str(source), str(target))
        assert merged_df.select(
            "batch_id", "site", "survey_date", "stipes"
        ).collect() == [(batch_id, "Cove", "2025-06-04", 5)]
