"""A two-level index of web archive captures, modeled on ZipNum CDX clusters.

Index lines are sorted by a SURT-style key with the host labels reversed, so a domain and its subdomains are
contiguous. Each task writes its key range as a shard: one file of independently compressed blocks of lines, plus a
sparse block index with one entry per block. A lookup binary-searches the shard list and then the shard's block
index, reads only the byte ranges of the required blocks, and binary-searches their lines.
"""

import gzip
import json
import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substring_index,
)

from kelpline.llm.batches import arrow_schema, iter_rows, batch_rows
from kelpline.llm.expressions import let, null_to_empty
from kelpline.llm.task_files import create_file, unique_file_name, open_file
from kelpline.sources.scratch import materialize

BLOCK_LINES = 1_000
SHARD_LINES = 1_000_000

# The shard list is sent to every search task. Like the block indexes, it stores only key prefixes, which suffice
# for binary search, so it is bounded by MAX_SHARDS entries of 2 * _BOUNDARY_KEY_CHARS key characters each.
MAX_SHARDS = 8_192
_BOUNDARY_KEY_CHARS = 200

# Skips the scheme, user info and 'www', then captures the host, any non-default port, and the path with its query.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(?:www\d*\.)?([^/?#]*?)(?::80|:443|(:\d+))?([/?][^#]*+)?(?:#|\z)"


def url_key(url: Column | str) -> Column:
    """Return a URL's sort key, e.g. 'org,example,blog)/a?b' for 'http://www.Blog.Example.org:80/a?b#c'.

    Ignores the scheme, user info, a leading 'www', default ports, the fragment and case. Null is treated as empty.
    """

    def build_key(normalized_url: Column) -> Column:
        host, port, path = (
            regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2, 3)
        )
        reversed_host = array_join(reverse(split(host, re.escape("."))), ",")
        return concat(reversed_host, port, lit(")"), regexp_replace(path, "^/?", "/"))

    return let(
        regexp_replace(lower(null_to_empty(url)), r"[\x00-\x20]", "%20"), build_key
    )


def url_ranges(urls: DataFrame) -> DataFrame:
    """Return the key range (low, high) of each distinct ``url``, for use with ``search_index``."""
    return (
        urls.select(url_key("url").alias("low"))
        .distinct()
        .withColumn("high", col("low"))
    )


def domain_ranges(domains: DataFrame) -> DataFrame:
    """Return the key range (low, high) covering each distinct ``domain`` and its subdomains, on default ports."""
    host = substring_index(url_key("domain"), ")", 1)
    return domains.select(
        concat(host, lit(")")).alias("low"), concat(host, lit("-")).alias("high")
    ).distinct()


def write_index(
    entries: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of a materialized (``key``, ``entry``) DataFrame under the archive folder.

    Entries must not contain newlines. The entry is part of the sort order, so the captures of a hot key can span
    multiple blocks and shards.
    """

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        blocks = iter(lambda: list(islice(rows, block_lines)), [])
        if not (first_block := next(blocks, None)):
            return
        file_name = unique_file_name("index", ".cdxj.gz")
        block_index = []
        with create_file(folder, file_name) as file:
            for block in chain([first_block], blocks):
                data = gzip.compress(
                    "".join(f"{row['key']} {row['entry']}\n" for row in block).encode(),
                    6,
                    mtime=0,
                )
                block_index.append(
                    [
                        *(block[i]["key"][:_BOUNDARY_KEY_CHARS] for i in (0, -1)),
                        file.tell(),
                        len(data),
                    ]
                )
                file.write(data)
        with create_file(folder, f"{file_name}.json") as file:
            file.write(json.dumps(block_index).encode())
        yield pa.record_batch(
            {
                "first": [block_index[0][0]],
                "last": [block_index[-1][1]],
                "file": [file_name],
            }
        )

    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        MAX_SHARDS, max(parallelism, math.ceil(entries.count() / SHARD_LINES))
    )
    sorted_entries = entries.repartitionByRange(
        num_shards, "key", "entry"
    ).sortWithinPartitions("key", "entry")
    materialize(
        sorted_entries.mapInArrow(
            write_shard, "first string, last string, file string"
        ),
        f"{folder}/shards",
    )


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Given sorted (first key, last key, ...) entries, return those that may contain keys in [low, high]."""
    start = bisect_left(entries, low[:_BOUNDARY_KEY_CHARS], key=itemgetter(1))
    return entries[
        start : bisect_right(entries, high[:_BOUNDARY_KEY_CHARS], key=itemgetter(0))
    ]


def _find_blocks_to_read(ranges: DataFrame, folder: str) -> DataFrame:
    """Pair each key range with the location (file, offset, length) of every block that may contain its keys."""
    shards = sorted(
        map(tuple, ranges.sparkSession.read.parquet(f"{folder}/shards").collect())
    )
    schema_ddl = "low string, high string, file string, offset long, length long"
    schema = arrow_schema(schema_ddl)

    def locate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def load_block_index(file_name: str) -> list[list]:
            with open_file(folder, f"{file_name}.json") as file:
                return json.loads(file.read())

        locations = (
            key_range | {"file": file_name, "offset": offset, "length": length}
            for key_range in iter_rows(batches)
            for _, _, file_name in _find_overlapping_entries(shards, **key_range)
            for _, _, offset, length in _find_overlapping_entries(
                load_block_index(file_name), **key_range
            )
        )
        return batch_rows(locations, schema, "low")

    return (
        ranges.select("low", "high")
        .orderBy("low")
        .mapInArrow(locate_blocks, schema_ddl)
    )


def search_index(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the ``key`` and ``entry`` of every capture whose key is in one of the inclusive (low, high) ranges."""

    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (file_name, offset, length), rows in groupby(
            iter_rows(batches), itemgetter("file", "offset", "length")
        ):
            with open_file(folder, file_name) as file:
                block = gzip.decompress(file.read_at(length, offset)).decode()
            keys, entries = zip(
                *(line.split(" ", 1) for line in block.split("\n")[:-1])
            )
            matched_indices = set()
            for row in rows:
                matched_indices.update(
                    range(
                        bisect_left(keys, row["low"]), bisect_right(keys, row["high"])
                    )
                )
            yield from (
                {"key": keys[i], "entry": entries[i]} for i in sorted(matched_indices)
            )

    def read_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_rows(
            iter_matches(batches),
            pa.schema({"key": pa.string(), "entry": pa.string()}),
            "entry",
        )

    blocks = (
        _find_blocks_to_read(ranges, folder)
        .repartition("file", "offset")
        .sortWithinPartitions("file", "offset")
    )
    return blocks.mapInArrow(read_matches, "key string, entry string")
