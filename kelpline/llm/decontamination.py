"""Benchmark decontamination by size-partitioned MinHash containment search, in built-in functions only.

A test item of ten shingles inside a long document has a Jaccard similarity near zero, so the usual MinHash of
both sides would never collide. This search is asymmetric:

- An item's sketch is its smallest shingle hashes (bottom-k MinHash), cut into bands.
- A document's sketch is all its hashes up to the largest in any item's sketch, so it grows with the document.
- They are candidates if the document's sketch holds a whole band. For containment c and bands of r hashes,
  that has a chance of c ** r per band, whatever the document's length.

Items are partitioned by size, and each partition has its own number and length of bands, as in LSH Ensemble
(Zhu et al., VLDB 2016). Every candidate is then verified by the exact containment of the shingles themselves.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from kelpline.llm.corpus import ROW_KEY, wrap_with_row_key, row_key
from kelpline.llm.expressions import (
    nested_literal,
    index_range,
    let,
    min_count_for_fraction,
    shingles,
    extract_words,
)
from kelpline.operators.joins import join_lookup
from kelpline.sources.scratch import materialize, temporary_tables

# Case, punctuation and spacing do not hide an item.
_WORD = r"[\p{L}\p{M}\p{N}]+"

# The greatest chance of missing an item that a document contains just to the threshold.
MISS_RATE = 1e-12

# Lists of hashes or row keys, of 16 bytes at most, are broadcast up to this length. Beyond it, the join is a shuffle.
MAX_BROADCAST_ROWS = 2_000_000


def band_layout(partition: int, threshold: float) -> dict[str, int]:
    """The number of ``bands`` and their ``length`` for items of 2 ** partition shingles up to twice as many.

    Small items get one band more than the shingles that a match may lack, so one band is certain to be whole.
    Large items need no more bands than bring the chance of a miss below ``MISS_RATE``.
    """
    least = 2**partition
    most = 2 ** (partition + 1) - 1
    certain = most - math.ceil(Fraction(repr(threshold)) * most) + 1
    for length in (3, 2, 1):
        likely = (
            math.ceil(math.log(MISS_RATE) / math.log1p(-(threshold**length)))
            if threshold < 1
            else 1
        )
        if (bands := min(certain, likely)) * length <= least:
            break
    return {"bands": bands, "length": length}


def _tokenize(text: str) -> Column:
    return extract_words(lower(text), _WORD)


def _shingle_set(text: str, size: int) -> Column:
    return array_distinct(
        shingles(_tokenize(text), size, lambda shingle: array_join(shingle, " "))
    )


def _shingle_hashes(text: str, size: int) -> Column:
    return shingles(_tokenize(text), size, xxhash64)


def _build_item_bands(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Each item's bands, with their ``lead``: the hash by which the band is looked up.

    The lead is the band's rarest hash, so a stock phrase of many items does not call them all up.
    """
    layouts = nested_literal(
        [band_layout(size, threshold) for size in range(31)],
        "array<struct<bands:int,length:int>>",
    )

    def bands_of(sketch: Column) -> Column:
        layout = layouts[F.length(F.bin(F.size(sketch))) - 1]
        numbers = index_range(F.least(layout["bands"], F.size(sketch)))
        return transform(
            numbers,
            lambda number: F.slice(
                sketch, number * layout["length"] + 1, layout["length"]
            ),
        )

    ordered = sort_array(array_distinct(_shingle_hashes("text", shingle_words)))
    bands = items.select("item", explode(let(ordered, bands_of)).alias("band"))
    members = bands.withColumn("hash", explode("band"))
    counted = join_lookup(members, members.groupBy("hash").count(), ["hash"])
    return counted.groupBy("item", "band").agg(
        F.min(struct("count", "hash"))["hash"].alias("lead")
    )


def _filter_by_item_hashes(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows whose ``hash`` is one of the items'. Those above the largest are dropped before the join."""
    count, ceiling = hashes.agg(F.count("*"), F.max("hash")).first()
    wanted = broadcast(hashes) if count <= MAX_BROADCAST_ROWS else hashes.distinct()
    return rows.filter(col("hash") <= lit(ceiling)).join(wanted, "hash", "left_semi")


def _select_row_keys(pairs: DataFrame) -> DataFrame:
    """The row keys in a stored table. Contamination is rare, so joining them seldom has to move the texts."""
    keys = pairs.select(*ROW_KEY)
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys.distinct()


def _generate_candidates(
    docs: DataFrame, bands: DataFrame, shingle_words: int, store: Callable
) -> DataFrame:
    """The pairs of a document and an ``item`` that has a whole band in the document's sketch."""
    hashes = docs.select(
        *ROW_KEY, explode(_shingle_hashes("text", shingle_words)).alias("hash")
    )
    held = store(
        _filter_by_item_hashes(
            hashes, bands.select(explode("band").alias("hash"))
        ).distinct()
    )
    called = join_lookup(
        held.withColumnRenamed("hash", "lead"), bands, ["lead"]
    ).withColumn("hash", explode("band"))
    present = (
        join_lookup(called, held, [*ROW_KEY, "hash"], "left_semi")
        .groupBy(*ROW_KEY, "item", "band")
        .count()
    )
    return (
        present.filter(col("count") == F.size("band"))
        .select(*ROW_KEY, "item")
        .distinct()
    )


def _count_shared_shingles(
    docs: DataFrame, items: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """For each candidate pair, how many distinct shingles the item has and how many of them the document holds."""
    listed = items.select("item", _shingle_set("text", shingle_words).alias("all"))
    listed = listed.select(
        "item", F.size("all").alias("n_shingles"), explode("all").alias("shingle")
    )
    suspects = join_lookup(docs, _select_row_keys(candidates), ROW_KEY, "left_semi")
    held = suspects.select(
        *ROW_KEY, explode(_shingle_set("text", shingle_words)).alias("shingle")
    )
    hashed = xxhash64("shingle").alias("hash")
    held = (
        _filter_by_item_hashes(held.select("*", hashed), listed.select(hashed))
        .drop("hash")
        .distinct()
    )
    shared = join_lookup(
        join_lookup(candidates, listed, ["item"]),
        held,
        [*ROW_KEY, "shingle"],
        "left_semi",
    )
    return shared.groupBy(*ROW_KEY, "item", "n_shingles").agg(
        F.count("*").alias("n_shared")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """The stored pairs of a document's row key and an ``item_id`` that it contains, with their ``containment``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    docs = docs.select(*row_key(), "text")
    named = benchmark.select("item_id", "text", unhex(sha2("text", 256)).alias("item"))
    with temporary_tables(docs.sparkSession) as store:
        items = store(named.select("item", "text").distinct())
        candidates = store(
            _generate_candidates(
                docs,
                store(_build_item_bands(items, shingle_words, threshold)),
                shingle_words,
                store,
            )
        )
        verified = _count_shared_shingles(docs, items, candidates, shingle_words)
        verified = verified.filter(
            col("n_shared") >= min_count_for_fraction(col("n_shingles"), threshold)
        )
        pairs = join_lookup(
            verified, named.select("item", "item_id").distinct(), ["item"]
        )
        return materialize(
            pairs.select(
                *ROW_KEY, "item_id", expr("n_shared / n_shingles").alias("containment")
            )
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Tell for every row whether it holds at least ``threshold`` of the distinct shingles of a benchmark item.

    The benchmark has ``item_id`` and ``text``. Returns doc_id, ``contaminated``, the sorted ``item_ids`` and the
    highest ``containment`` among them, which is 0 for a clean document.

    Null and empty texts match nothing, on either side. An item with fewer words than a shingle is too short to
    be evidence, and matches only a document of exactly its words. Long texts count whole. Repeated rows and rows
    with a null id are judged like any other; a null item_id counts but is not listed. Other columns are
    ignored. An empty benchmark finds every document clean.
    """
    found = _find_matches(docs, benchmark, shingle_words, threshold).groupBy(*ROW_KEY)
    found = found.agg(
        sort_array(collect_set("item_id")).alias("ids"),
        F.max("containment").alias("highest"),
    )
    return join_lookup(docs.select(*row_key()), found, ROW_KEY, "left").select(
        "doc_id",
        isnotnull("highest").alias("contaminated"),
        coalesce("highest", lit(0.0)).alias("containment"),
        coalesce("ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """The rows that ``find_contamination`` finds clean, with all their columns."""
    found = _select_row_keys(_find_matches(docs, benchmark, shingle_words, threshold))
    return join_lookup(wrap_with_row_key(docs), found, ROW_KEY, "left_anti").select(
        "row.*"
    )
