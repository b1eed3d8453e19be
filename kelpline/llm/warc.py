"""Write pages to WARC archives with a capture index, and fetch them by URL or domain.

An archive is a shared folder: ``warc`` holds the record files, and ``index`` and ``shards`` hold the capture index.
``shards`` is written last, so a partially written archive cannot be opened.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    floor,
    from_json,
    inline,
    isnotnull,
    lit,
    sha2,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from kelpline.functions.logic import null_to_false
from kelpline.llm.batches import arrow_schema, iter_rows, batch_rows
from kelpline.llm.capture_index import BLOCK_LINES, search_index, url_key, write_index
from kelpline.llm.expressions import null_to_empty
from kelpline.llm.task_files import create_file, unique_file_name, open_file
from kelpline.llm.warc_records import (
    http_header,
    http_payload,
    pack_record,
    unpack_record,
)
from kelpline.operators.joins import join_lookup
from kelpline.sources.files import Folder
from kelpline.sources.scratch import temporary_tables

# Roll over to a new file at this size, as the WARC standard recommends.
FILE_BYTES = 10**9

# Reads are partitioned across tasks in file chunks of this size.
_CHUNK_BYTES = 8 << 20

_LOCATION_TYPE = "struct<file:string,offset:long,length:long>"
_CAPTURES_SCHEMA = (
    f"url string, digest string, is_revisit boolean, place {_LOCATION_TYPE}"
)
_PAGES_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark duplicate pages as revisits by setting ``original`` and nulling their payload."""
    payload = null_to_empty("html").cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    by_digest = records.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    first_page = F.min(when(isnotnull("page_id"), struct("page_id", "url")))
    originals = (
        by_digest.agg(first_page.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = isnotnull("original") & ~null_to_false(
        col("page_id") == col("original.page_id")
    )
    revisit_columns = {
        "original": when(is_revisit, col("original")),
        "payload": when(~is_revisit, col("payload")),
    }
    return join_lookup(records, originals, ["digest"], "left").withColumns(
        revisit_columns
    )


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")


def _build_warc_fields(record_type: str, date: str, content_type: str) -> dict:
    record_id = f"<{uuid.uuid4().urn}>"
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "Content-Type": content_type,
    }


def _build_page_record(page: dict, date: str, compression_level: int) -> bytes:
    original = page["original"]
    fields = _build_warc_fields(
        "revisit" if original else "response",
        date,
        "application/http; msgtype=response",
    )
    fields |= {
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return pack_record(
        fields, http_header(page["size"]) + (page["payload"] or b""), compression_level
    )


def _write_files(
    records: DataFrame, folder: str, date: str, compression_level: int, file_bytes: int
) -> DataFrame:
    """Write each partition to its own WARC files and return the capture metadata."""
    schema = arrow_schema(_CAPTURES_SCHEMA)

    def write_partition(pages: Iterator[dict]) -> Iterator[dict]:
        for first_page in pages:
            file_name = unique_file_name("warc", ".warc.gz")
            with create_file(folder, file_name) as file:
                warcinfo = b"software: kelpline\r\nformat: WARC File Format 1.1\r\n"
                offset = file.write(
                    pack_record(
                        _build_warc_fields("warcinfo", date, "application/warc-fields"),
                        warcinfo,
                        compression_level,
                    )
                )
                for page in chain([first_page], pages):
                    location = {
                        "file": file_name,
                        "offset": offset,
                        "length": file.write(
                            _build_page_record(page, date, compression_level)
                        ),
                    }
                    is_revisit = page["original"] is not None
                    yield {
                        "url": page["url"],
                        "digest": page["digest"],
                        "is_revisit": is_revisit,
                        "place": location,
                    }
                    if (offset := offset + location["length"]) >= file_bytes:
                        break

    return records.mapInArrow(
        lambda batches: batch_rows(
            write_partition(iter_rows(batches)), schema, "digest"
        ),
        _CAPTURES_SCHEMA,
    )


def _build_index_entries(captures: DataFrame, captured_at: datetime) -> DataFrame:
    """Build CDXJ entries. Revisits include the original's location, so one lookup finds the payload."""
    revisits = captures.filter("is_revisit")
    responses = captures.filter("NOT is_revisit")
    revisited = join_lookup(
        responses, revisits.select("digest").distinct(), ["digest"], "left_semi"
    )
    originals = revisited.groupBy("digest").agg(F.min("place").alias("original"))
    resolved = responses.unionByName(
        join_lookup(revisits, originals, ["digest"]), allowMissingColumns=True
    )
    entry = concat(
        lit(f"{captured_at:%Y%m%d%H%M%S} "),
        to_json(struct("url", "digest", "place", "original")),
    )
    return resolved.select(url_key("url").alias("key"), entry.alias("entry"))


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compression_level: int = 4,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one WARC record per row (page_id, url, html) to a new folder and build the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest page_id is
    stored as a response and the others as revisits of it. Rows that tie for that id, such as duplicate rows, are
    all responses, and a null id is never the smallest. Null html is stored as an empty payload, and a null URL is
    indexed as an empty one. Payloads are never truncated. Other columns are ignored, and empty input produces a
    valid, empty archive.
    """
    archive_dir = Folder(pages.sparkSession, folder)
    captured_at = (captured_at or datetime.now()).astimezone(UTC)
    if archive_dir.has("shards"):
        raise FileExistsError(f"{archive_dir.root} already holds an archive")
    records = _mark_revisits(pages, min_revisit_bytes)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    with temporary_tables(pages.sparkSession) as store:
        captures = store(
            _write_files(records, archive_dir.root, date, compression_level, file_bytes)
        )
        write_index(
            store(_build_index_entries(captures, captured_at)),
            archive_dir.root,
            block_lines,
        )


def _read_captures(captures: Iterator[dict], folder: str) -> Iterator[dict]:
    open_cached = lru_cache(maxsize=16)(lambda name: open_file(folder, name))

    @lru_cache(maxsize=4)
    def read_record(
        file: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        return unpack_record(open_cached(file).read_at(length, offset))

    for capture in captures:
        fields, _ = read_record(**capture["place"])
        page_id, refers_to = (
            int(fields[key]) if key in fields else None
            for key in ("Page-ID", "Refers-To-Page-ID")
        )
        page = {
            "page_id": page_id,
            "url": capture["url"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to,
        }
        yield page | {
            "payload": http_payload(
                read_record(**capture["original"] or capture["place"])[1]
            )
        }


def fetch_pages(ranges: DataFrame, folder: str) -> DataFrame:
    """Fetch each record matching the ``url_ranges`` or ``domain_ranges`` once, using byte-range reads.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page, else null) and the
    full ``payload``, which for a revisit comes from its original.
    """
    root = Folder(ranges.sparkSession, folder).root
    schema = arrow_schema(_PAGES_SCHEMA)
    parsed_entry = from_json(
        split("entry", " ", 2)[1],
        f"url string, place {_LOCATION_TYPE}, original {_LOCATION_TYPE}",
    )
    captures = search_index(ranges, root).select(inline(array(parsed_entry)))
    chunk_key = xxhash64("place.file", floor(col("place.offset") / _CHUNK_BYTES))
    sorted_captures = (
        captures.withColumn("stretch", chunk_key)
        .hint("rebalance", "stretch")
        .sortWithinPartitions("place")
    )
    return sorted_captures.mapInArrow(
        lambda batches: batch_rows(
            _read_captures(iter_rows(batches), root), schema, "payload"
        ),
        _PAGES_SCHEMA,
    )
