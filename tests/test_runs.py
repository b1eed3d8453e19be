"""Tests for end-to-end runs, data quality expectations and the CLI."""

from pathlib import Path

import pytest

from kelpline import cli
from kelpline.operators.expectations import (
    WARN,
    check,
    has_failed,
    never,
    not_null,
    unique_key,
    unique,
)
from kelpline.plans import loading, marts, marts_sql, models, runs
from kelpline.plans.descriptions import MODELS
from kelpline.plans.loading_sql import LOAD_RAW_CSV_SQL
from kelpline.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_job_sql,
    assert_same_rows,
    collect_by_key,
    run_sql,
    sheet_row,
    stopped_at_publication,
    update_row,
    upload_row,
    weed_row,
    write_parquet_file,
)


def test_published_models_and_metadata_are_visible_in_new_session(
    spark, data_dir, output
):
    data_dictionary = collect_by_key(
        runs.publish_model_catalog(spark, data_dir, output), "model", "column_name"
    )
    assert len(data_dictionary) == 99
    new_session = spark.newSession()
    for name in MODELS:
        table = new_session.table(name).toArrow()
        assert_matches_job_sql(
            getattr(marts if name in runs.MARTS else models, name), table, data_dir
        )
        materialization = "table" if name in runs.MARTS else "view"
        for position, (column, data_type) in enumerate(
            new_session.table(name).dtypes, 1
        ):
            entry = data_dictionary[name, column]
            assert entry[2:7] == (
                materialization,
                position,
                data_type,
                len(table),
                table[column].null_count,
            )
            assert entry[7:] == (MODELS[name].rows, MODELS[name].columns[column])
    lineage = (
        new_session.sql("SHOW TBLPROPERTIES biodiversity_mart ('lineage')")
        .first()
        .value
    )
    assert lineage == "west_coast_sites,shannon_diversity"
    assert "OR" in new_session.catalog.getTable("algae_or").description


def test_data_dictionary_counts_match_views_for_null_duplicate_and_invalid_rows(
    spark, tables, output
):
    # These invalid rows are synthetic.
    base_row = sheet_row(survey_year=2020)
    overrides = [{name: None} for name in base_row] + [
        dict.fromkeys(base_row),
        {"distance": 0.0},
        {"survey_year": 2025},
    ]
    overrides += [
        {"survey_date": "2020"},
        {"survey_date": "6/4/2020"},
        {"site": "Lost", "latitude": None, "stipes": None},
    ]
    rows = [base_row | override for override in overrides] + [
        weed_row(survey_year=2020, transect=2, depth_ft=None)
    ]
    data_dir = tables(algae_ca=rows * 2, algae_or=rows)
    data_dictionary = collect_by_key(
        runs.publish_model_catalog(spark, data_dir, output, year=2020),
        "model",
        "column_name",
    )
    assert data_dictionary["stage_history", "survey_date"][5:7] == (36, 8)
    assert data_dictionary["stage_west_coast", "amount_extrapolated"][5:7] == (45, 9)
    for name in MODELS:
        table = spark.table(name).toArrow()
        for column in table.column_names:
            assert data_dictionary[name, column][5:7] == (
                len(table),
                table[column].null_count,
            )


def test_views_reflect_raw_file_changes_and_marts_require_rerun(spark, tables, output):
    data_dir = tables()
    assert {
        row.row_count
        for row in runs.publish_model_catalog(spark, data_dir, output).collect()
    } == {0}
    write_parquet_file(
        Path(data_dir, "algae_ca.parquet"),
        "algae_ca",
        [sheet_row(), weed_row(transect=2)],
    )
    assert {name for name in MODELS if spark.table(name).isEmpty()} == set(runs.MARTS)

    # Corrupt the old source. A run on different data must still be able to replace the views.
    Path(data_dir, "algae_ca.parquet").write_bytes(b"damaged")
    runs.run_all_models(spark, tables(algae_ca=[sheet_row(site="Reef")]), output)
    assert spark.table("site_history").first().site_name == "Reef"


def test_views_can_read_csv_exports_and_loaded_tables(spark, tables, output):
    loading.load_raw_csv(
        spark, tables(algae_uploads=[upload_row(1, sheet_row(site="Loaded"))]), output
    )
    Path(output, "algae_or.csv").write_text(
        upload_row(2, weed_row(site='An "export"'))["content"]
    )
    runs.run_all_models(spark, output)
    staged_df = spark.table("stage_west_coast").select(
        "state", "site_name", "stipes_raw"
    )
    assert sorted(staged_df.collect()) == [
        ("CA", "Loaded", 5),
        ("OR", 'An "export"', None),
    ]


def test_interrupted_run_preserves_previous_marts_and_rerun_replaces_them(
    spark, tables, output
):
    def read_mart_sites() -> set[str]:
        mart_dfs = (
            *map(Warehouse(spark, output).read, runs.MARTS),
            *map(spark.table, runs.MARTS),
        )
        return {row.site_name for mart_df in mart_dfs for row in mart_df.collect()}

    runs.run_all_models(spark, tables(algae_ca=[sheet_row()]), output)
    updated_data_dir = tables(algae_ca=[sheet_row(site="Reef")])
    with stopped_at_publication(1):
        runs.run_all_models(spark, updated_data_dir, output)
    assert read_mart_sites() == {"Cove"}
    runs.run_all_models(spark, updated_data_dir, output)
    assert read_mart_sites() == {"Reef"}


def test_rebuild_interrupted_after_load_writes_marts_and_test_report_on_rerun(
    spark, messy, output
):
    with stopped_at_publication(1, just_after=True):
        runs.rebuild_from_uploads(spark, messy, output)
    assert_matches_job_sql(
        runs.rebuild_from_uploads,
        runs.rebuild_from_uploads(spark, messy, output),
        messy,
    )

    warehouse = Warehouse(spark, output)
    kelp_mart_sql = marts_sql.kelp_mart(f"FROM ({LOAD_RAW_CSV_SQL}) WHERE state = 'CA'")
    assert_same_rows(warehouse.read(marts.KELP_MART), run_sql(kelp_mart_sql, messy))
    assert warehouse.read(runs.TEST_REPORT).count() == 37
    assert warehouse.notes["tests_failed"]


def test_each_expectation_type_counts_failures(spark):
    values = [("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 3), ("b", None)]
    df = spark.createDataFrame(values, "name string, n int")
    expectations = [
        *not_null("name"),
        *not_null("n", severity=WARN),
        unique("name"),
        unique_key("pairs", "name", "n"),
        never("large", "n > 2"),
        never("negative", "n < 0"),
    ]
    report = collect_by_key(check(df, expectations), "test_name", "column_name")
    assert {key: (row.failures, row.status) for key, row in report.items()} == {
        ("not_null", "name"): (2, "fail"),
        ("not_null", "n"): (1, "warn"),
        ("unique", "name"): (1, "fail"),
        ("pairs", None): (4, "fail"),
        ("large", None): (2, "fail"),
        ("negative", None): (0, "pass"),
    }
    assert not has_failed(check(df, not_null("n", severity=WARN)))


def test_unknown_severity_is_rejected():
    with pytest.raises(ValueError, match="severity"):
        not_null("name", severity="fatal")


@pytest.mark.parametrize(
    "fault, status", [({"distance": None}, 0), ({"transect": None}, 1)]
)
def test_run_data_tests_exits_nonzero_on_errors_but_not_warnings(
    spark, tables, output, fault, status
):
    data_dir = tables(
        algae_ca=[sheet_row(), sheet_row(survey_year=2010, amount=0, **fault)]
    )
    assert (
        cli.main(["run_data_tests", "--data", data_dir, "--output", output]) == status
    )


def test_cli_passes_options_and_saves_result(spark, tables, output):
    data_dir = tables(algae_ca=[sheet_row(), sheet_row(site="Reef", survey_year=2020)])
    assert (
        cli.main(
            ["west_coast_sites", "--data", data_dir, "--year", "2020", "--save", output]
        )
        == 0
    )
    assert list(collect_by_key(spark.read.parquet(output), "site_name")) == ["Reef"]


def test_cli_runs_streaming_job_and_prints_result(spark, tables, output, capsys):
    data_dir = tables(algae_updates=[update_row(1, 1, sheet_row())])
    assert (
        cli.main(
            [
                "stream_transect_density",
                "--data",
                data_dir,
                "--output",
                output,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert "0.1667" in capsys.readouterr().out


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in cli.JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []
