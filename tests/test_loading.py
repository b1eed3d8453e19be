"""Tests for loading uploaded CSV files. The malformed lines are synthetic."""

from random import Random

import pytest

from kelpline.operators import csv_lines
from kelpline.plans import loading, marts, updates
from kelpline.sources.raw import ALGAE_CA
from kelpline.sources.warehouse import Warehouse
from tests.support import (
    CSV_HEADER,
    assert_matches_job_sql,
    collect_by_key,
    csv_line,
    sheet_row,
    stopped_at_publication,
    upload_row,
    weed_row,
)


def line(site: str = "Cove", latitude: str = "36.0", amount: str = "1") -> str:
    return f"{site},{latitude},-122,2025,2025-06-04,30,1,Giant Kelp,{amount},5,30"


def test_text_is_loaded_verbatim(spark, tables):
    sites = {
        " Cove ": " Cove ",
        '"Cove, ""North"""': 'Cove, "North"',
        '""""': '"',
        '"C:\\"': "C:\\",
        "#1": "#1",
        "a\rb": "a\rb",
        "\N{BYTE ORDER MARK}Cove": "\N{BYTE ORDER MARK}Cove",
        '"' + 'say ""hi"", ' * 20_000 + '"': 'say "hi", ' * 20_000,
        "na": "na",
        " NA": " NA",
        **dict.fromkeys(["NA", '"NA"', "", '""']),
    }
    data_dir = tables(
        algae_uploads=[
            upload_row(upload_id, line(site)) for upload_id, site in enumerate(sites)
        ]
    )
    loaded = collect_by_key(loading.load_raw_csv(spark, data_dir), "upload_id")
    assert [loaded[upload_id].site for upload_id in range(len(sites))] == list(
        sites.values()
    )


def test_random_quoted_text_round_trips(spark, tables):
    rng = Random(0)
    texts = [
        "".join(rng.choices('""",,\0\\ \t\r\ufeff\u2028#\'aNé🌊', k=rng.randint(1, 9)))
        for _ in range(3_000)
    ]
    rows = [
        sheet_row(site=text, survey_date=text[::-1], classcode=text, transect=i)
        for i, text in enumerate(texts)
    ]
    loaded_df = loading.load_raw_csv(
        spark, tables(algae_uploads=[upload_row(1, *rows)])
    ).drop("upload_id", "state")
    assert [row.asDict() for row in loaded_df.orderBy("transect").collect()] == rows


def test_lines_are_rejected_with_first_applicable_reason(spark, tables):
    reasons = {
        line(): None,
        line(latitude='"-36.50"', amount="9" * 18): None,
        line(latitude="NA", amount='""'): None,
        "": None,
        line('Co"ve'): "quoting",
        line('"Cove" '): "quoting",
        '"Cove,36': "quoting",
        line() + ",": "field_count",
        " ": "field_count",
        line(amount="1.0"): "number",
        line(amount=" 1"): "number",
        line(amount="9" * 19): "number",
        line(latitude="36."): "number",
        line(latitude="3e1"): "number",
        CSV_HEADER: "number",
    }
    rejected = collect_by_key(
        loading.rejected_csv_lines(
            spark, tables(algae_uploads=[upload_row(1, *reasons)])
        ),
        "line_number",
    )
    expected = {
        line_no: (reason, text)
        for line_no, (text, reason) in enumerate(reasons.items(), start=2)
        if reason
    }
    assert {
        line_no: (row.reason, row.line) for line_no, row in rejected.items()
    } == expected


@pytest.mark.parametrize("job", [loading.load_raw_csv, loading.rejected_csv_lines])
def test_splitting_files_into_blocks_preserves_lines_and_line_numbers(
    spark, messy, monkeypatch, job
):
    monkeypatch.setattr(csv_lines, "LINES_PER_BLOCK", 3)
    assert_matches_job_sql(job, job(spark, messy), messy)


def test_every_line_is_routed_to_state_table_or_quarantine(spark, tables, output):
    uploads = [
        upload_row(1, line(), line(), "remark"),
        upload_row(2, line(), state="WA"),
        upload_row(3, line(), state="AK"),
    ]
    loading.load_raw_csv(
        spark, tables(algae_uploads=[*uploads, upload_row(4), uploads[0]]), output
    )

    warehouse = Warehouse(spark, output)
    row_counts = {
        name: warehouse.read(name).count()
        for name in (*loading.RAW_TABLES, loading.REJECTED_LINES)
    }
    assert row_counts == {
        "algae_ca": 2,
        "algae_or": 0,
        "algae_wa": 1,
        "algae_other": 1,
        "rejected_lines": 1,
    }
    receipts = sorted(map(tuple, warehouse.read(loading.RECEIPTS).collect()))
    assert receipts == [
        (1, "CA", 2, 1),
        (2, "WA", 1, 0),
        (3, "AK", 1, 0),
        (4, "CA", 0, 0),
    ]


def test_load_is_idempotent_across_interruptions_and_reruns(spark, tables, output):
    first_upload = upload_row(1, line())
    second_upload = upload_row(2, line(), "remark")
    loading.load_raw_csv(spark, tables(algae_uploads=[first_upload]), output)
    data_dir = tables(algae_uploads=[first_upload, second_upload])
    with stopped_at_publication(1):
        loading.load_raw_csv(spark, data_dir, output)
    for _ in range(2):
        assert sorted(
            collect_by_key(loading.load_raw_csv(spark, data_dir, output), "upload_id")
        ) == [1, 2]
    assert Warehouse(spark, output).read(loading.REJECTED_LINES).count() == 1


def test_loaded_tables_are_valid_input_and_cannot_be_overwritten_by_other_jobs(
    spark, tables, output
):
    data_dir = tables(algae_uploads=[upload_row(1, sheet_row(), weed_row())])
    loading.load_raw_csv(spark, data_dir, output)
    assert marts.biodiversity_mart(spark, output).first().species_richness == 2
    with pytest.raises(ValueError, match="holds loaded state tables"):
        updates.merge_survey_updates(spark, data_dir, output)


def test_valid_csv_export_can_be_read_as_raw_table(spark, tmp_path):
    rows = [sheet_row(site='Cove, "North"'), weed_row(latitude=None)]
    (tmp_path / "algae_ca.csv").write_text(
        "\n".join([CSV_HEADER, *map(csv_line, rows)])
    )
    assert [
        row.asDict() for row in ALGAE_CA.read(spark, str(tmp_path)).collect()
    ] == rows
    mart = collect_by_key(marts.giant_kelp_mart(spark, str(tmp_path)), "site_name")
    assert {site: row.total_stipes_site for site, row in mart.items()} == {
        'Cove, "North"': 5,
        "Cove": 0,
    }
