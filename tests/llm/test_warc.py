import gzip
import re
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from kelpline.llm.capture_index import domain_ranges, url_key, url_ranges
from kelpline.llm.queries import archived_pages
from kelpline.llm.warc import fetch_pages, write_archive
from tests.llm.support import generate_random_text, table, sort_rows

PAGES_SCHEMA = "page_id long, url string, html string"
DUPLICATE_HTML = "<p>" + "é" * 48 + "x"

# Synthetic pages, some of which mimic WARC record headers.
PAGES = [
    (7, "http://a.example.org/copy", DUPLICATE_HTML),
    (7, "http://a.example.org/copy", DUPLICATE_HTML),
    (9, "http://www.Example.org/copy#part", DUPLICATE_HTML),
    (None, "http://example.org/no-id", DUPLICATE_HTML),
    (10, "http://example.org/small", DUPLICATE_HTML[:-1]),
    (11, "http://example.org/small", DUPLICATE_HTML[:-1]),
    (12, None, None),
    (13, "", ""),
    (
        14,
        "http://example.org/a b\r\nWARC-Type: forged é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0",
    ),
    (15, "http://example.organic/", generate_random_text(1, 400_000)),
    *(
        (20 + i, f"http://example.org/{'long' * 100}/{i}", f"long {i}")
        for i in range(20)
    ),
    *(
        (100 + i, "http://hot.example.net/", generate_random_text(i % 3, 40))
        for i in range(60)
    ),
    *(
        (200 + i, f"http://s{i % 7}.example.com/{i}", generate_random_text(i + 9, 30))
        for i in range(100)
    ),
]


def build_reference_records(pages) -> list[tuple]:
    records = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        min_page_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        original_id = (
            min_page_id if len(payload) >= 100 and min_page_id != page_id else None
        )
        records.append(
            (
                page_id,
                url,
                "response" if original_id is None else "revisit",
                original_id,
                payload,
            )
        )
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = table(spark, PAGES, PAGES_SCHEMA).withColumns(
        {name: lit(0) for name in ("digest", "payload", "original")}
    )
    write_archive(
        pages_df,
        str(archive_dir),
        datetime(2026, 3, 1, tzinfo=UTC),
        file_bytes=20_000,
        block_lines=4,
    )
    return archive_dir


def test_url_key_normalizes_urls_to_surt_form(spark):
    expected = {
        "https://user@WWW2.Blog.Example.org:443/A?b=1#c": "org,example,blog)/a?b=1",
        "example.org": "org,example)/",
        "http://example.org:8080?q": "org,example:8080)/?q",
        "http://example.org/a b\n": "org,example)/a%20b%20",
        None: ")/",
    }
    assert (
        dict(
            table(spark, zip(expected), "url string")
            .select("url", url_key("url"))
            .collect()
        )
        == expected
    )


def test_all_pages_round_trip_through_index(spark, archive):
    fetched_df = fetch_pages(
        url_ranges(table(spark, PAGES, PAGES_SCHEMA)), str(archive)
    )
    assert sort_rows(fetched_df.collect()) == sort_rows(build_reference_records(PAGES))


def test_lookups_return_only_matching_urls_and_domains(spark, archive):
    urls_df = table(
        spark,
        zip(["https://example.org/copy", PAGES[15][1], "http://absent.example/"]),
        "url string",
    )
    fetched_df = fetch_pages(url_ranges(urls_df), str(archive)).select(
        "page_id", "payload"
    )
    assert dict(fetched_df.collect()) == {9: DUPLICATE_HTML.encode(), 25: b"long 5"}

    domains_df = table(
        spark, zip(["example.org", "a.example.org", "hot.example.net"]), "domain string"
    )
    expected = [
        record
        for record in build_reference_records(PAGES)
        if re.search(r"(?i)example\.(org|net)/", record[1] or "")
    ]
    assert sort_rows(
        fetch_pages(domain_ranges(domains_df), str(archive)).collect()
    ) == sort_rows(expected)


def test_writes_valid_warc_and_sorted_cdxj_files(archive):
    record_types = []
    for path in archive.glob("warc/*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                block = file.read(int(headers["Content-Length"]))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert headers["WARC-Date"] == "2026-03-01T00:00:00Z"
                if headers["WARC-Type"] == "response":
                    assert (
                        headers["WARC-Payload-Digest"][7:]
                        == sha256(block.split(b"\r\n\r\n", 1)[1]).hexdigest()
                    )
                record_types.append(headers["WARC-Type"])
    assert sorted(
        record_type for record_type in record_types if record_type != "warcinfo"
    ) == sorted(record[2] for record in build_reference_records(PAGES))
    assert record_types.count("warcinfo") > 3

    shards = sorted(
        gzip.decompress(path.read_bytes()).splitlines()
        for path in archive.glob("index/*.cdxj.gz")
    )
    lines = [line for shard in shards for line in shard]
    assert (len(lines), lines) == (len(PAGES), sorted(lines))


def test_lookup_reads_only_required_byte_ranges(spark, tmp_path):
    pages = [(i, f"http://example.org/{i:03}", f"page {i}") for i in range(200)]
    write_archive(table(spark, pages, PAGES_SCHEMA), str(tmp_path), block_lines=5)
    # Corrupt the first gzip member of every file so that a full scan would fail.
    for path in tmp_path.glob("*/*.gz"):
        path.write_bytes(b"damage" + path.read_bytes()[6:])
    fetched_df = fetch_pages(
        url_ranges(table(spark, pages[-1:], PAGES_SCHEMA)), str(tmp_path)
    )
    assert [row.payload for row in fetched_df.collect()] == [b"page 199"]


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, output):
    write_archive(table(spark, [], PAGES_SCHEMA), output)
    assert (
        fetch_pages(url_ranges(table(spark, PAGES[:1], PAGES_SCHEMA)), output).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(table(spark, PAGES[:1], PAGES_SCHEMA), output)


def test_archived_pages_returns_every_page(spark, generated):
    records = build_reference_records(
        spark.read.parquet(f"{generated}/pages.parquet").collect()
    )
    expected = [
        (page_id, len(payload), sha256(payload).hexdigest(), record_type, original_id)
        for page_id, _, record_type, original_id, payload in records
    ]
    assert sort_rows(archived_pages(spark, generated).collect()) == sort_rows(expected)
