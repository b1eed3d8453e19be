"""Bootstrap confidence intervals for the Shannon index, resampling each site's transects.

A site's rows are first aggregated into *cells*, one per transect and species. A typical site is then resampled
in one NumPy call. An oversized site is split into chunks of whole transects. Its chunks use a shared seed to
derive the same multinomial allocation of draws for each resample, and then sample locally. The result is an
exact bootstrap even though no task processes the whole site.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    least,
    lit,
    percentile,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from kelpline.functions.indices import INDEX_DECIMAL_PLACES, shannon_entropy
from kelpline.functions.logic import all_not_null
from kelpline.operators.diversity import abundance_term
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY
from kelpline.operators.staging import stage_counts
from kelpline.protocol import REPORT_YEAR
from kelpline.sources.scratch import checkpoint

NUM_RESAMPLES = 1000
CI_QUANTILES = (0.025, 0.975)
ROWS_PER_CHUNK = 30_000

_MAX_VALUES_IN_MEMORY = 2_000_000
_INTERVALS_SCHEMA = "state string, site_name string, transects bigint, shannon_low double, shannon_high double"
_AMOUNTS_SCHEMA = "state string, site_name string, transects bigint, resample bigint, species bigint, amount double"


def _resample_chunk(
    cells: pa.StructArray, seed: int, chunk_sizes: np.ndarray, chunk_idx: int
) -> Iterator[np.ndarray]:
    """Yield the amounts that chunk ``chunk_idx`` contributes, in blocks of shape (resamples, species).

    ``chunk_sizes`` holds the transect counts of all the site's chunks. ``cells`` must be sorted by species.
    """
    _, transect_idx = np.unique(cells.field("transect").to_numpy(), return_inverse=True)
    _, species_offsets = np.unique(cells.field("species").to_numpy(), return_index=True)
    amounts = cells.field("amount").to_numpy()
    size = chunk_sizes[chunk_idx]
    site_rng, chunk_rng = (
        np.random.default_rng([stream, seed % 2**64]) for stream in (0, chunk_idx + 1)
    )
    block_size = max(_MAX_VALUES_IN_MEMORY // max(len(cells), len(chunk_sizes)), 1)
    for offset in range(0, NUM_RESAMPLES, block_size):
        count = min(block_size, NUM_RESAMPLES - offset)
        draw_counts = site_rng.multinomial(
            chunk_sizes.sum(), chunk_sizes / chunk_sizes.sum(), count
        )[:, chunk_idx]
        sampled_idx = np.repeat(
            np.arange(count) * size, draw_counts
        ) + chunk_rng.integers(size, size=draw_counts.sum())
        weights = np.bincount(sampled_idx, minlength=count * size).reshape(count, size)
        yield np.add.reduceat(
            weights[:, transect_idx] * amounts, species_offsets, axis=1
        )


def _compute_entropies(amounts: np.ndarray) -> np.ndarray:
    abundance = np.maximum(amounts, 0)
    shares = np.divide(
        abundance,
        abundance.sum(axis=1, keepdims=True),
        out=np.ones_like(amounts),
        where=amounts > 0,
    )
    return -(shares * np.log(shares)).sum(axis=1)


def _bootstrap_single_chunk_sites(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entropies = [
            np.concatenate(
                [
                    _compute_entropies(block)
                    for block in _resample_chunk(
                        cells.values, seed, np.array([size]), 0
                    )
                ]
            )
            for cells, seed, size in zip(
                batch["cells"],
                batch["seed"].to_pylist(),
                batch["transects"].to_pylist(),
            )
        ]
        low, high = map(pa.array, np.quantile(entropies, CI_QUANTILES, axis=1))
        yield batch.select([*SITE_KEY, "transects"]).append_column(
            "shannon_low", low
        ).append_column("shannon_high", high)


def _resample_chunk_amounts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, chunk in enumerate(
            batch.select(["seed", "sizes", "place"]).to_pylist()
        ):
            cells, offset = batch["cells"][row_idx].values, 0
            species = np.unique(cells.field("species").to_numpy())
            for block in _resample_chunk(
                cells, chunk["seed"], np.array(chunk["sizes"]), chunk["place"]
            ):
                # Emit the first species even when its amount is zero, so that empty resamples are not dropped.
                resample, column = np.nonzero((block != 0) | (species == species[0]))
                site = batch.select([*SITE_KEY, "transects"]).take(
                    np.full(len(resample), row_idx)
                )
                amounts = {
                    "resample": resample + offset,
                    "species": species[column],
                    "amount": block[resample, column],
                }
                yield pa.record_batch(
                    dict(zip(site.schema.names, site.columns)) | amounts
                )
                offset += len(block)


def _bootstrap_multi_chunk_sites(chunks: DataFrame) -> DataFrame:
    """Resample each chunk separately, then sum the chunks' amounts per resample to compute each site's interval."""
    sites = chunks.groupBy(*SITE_KEY).agg(
        F.sum("transects").alias("transects"),
        sort_array(collect_list(struct("chunk", "transects"))).alias("layout"),
    )
    chunk_sizes = col("layout.transects")
    chunk_idx = array_position("layout.chunk", col("chunk")) - 1
    low, high = (percentile("index", quantile) for quantile in CI_QUANTILES)
    return (
        join_lookup(chunks.drop("transects"), sites, SITE_KEY)
        .select(
            *SITE_KEY,
            "transects",
            "cells",
            "seed",
            chunk_sizes.alias("sizes"),
            chunk_idx.alias("place"),
        )
        .mapInArrow(_resample_chunk_amounts, _AMOUNTS_SCHEMA)
        .groupBy(*SITE_KEY, "transects", "resample", "species")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*SITE_KEY, "transects", "resample")
        .agg(shannon_entropy(when(col("amount") > 0, col("amount"))).alias("index"))
        .groupBy(*SITE_KEY, "transects")
        .agg(low.alias("shannon_low"), high.alias("shannon_high"))
    )


def _build_site_chunks(observations: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Return one row per site and ``chunk`` with its cells sorted by species. ``chunk`` is null for unsplit sites."""
    staged_df = stage_counts(observations, "survey_date", "transect")
    cell_key = xxhash64("species").alias("species"), xxhash64(
        "survey_date", "transect"
    ).alias("transect")
    cells = staged_df.groupBy(*SITE_KEY, *cell_key).agg(
        coalesce(F.sum(abundance_term()), lit(0.0)).alias("amount")
    )
    # Every chunk carries the sizes of all its site's chunks, so cap the chunk count at sqrt(row count).
    num_chunks = ceil(least(F.count("*") / rows_per_chunk, sqrt(F.count("*"))))
    large_sites = (
        staged_df.groupBy(*SITE_KEY)
        .agg(num_chunks.alias("pieces"))
        .filter(col("pieces") > 1)
    )
    # Resampling is CPU-heavy for its input size, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(
        observations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        join_lookup(cells, large_sites, SITE_KEY, "left")
        .withColumn("chunk", pmod("transect", "pieces"))
        .repartition(num_partitions, *SITE_KEY, "chunk")
        .groupBy(*SITE_KEY, "chunk")
        .agg(
            sort_array(collect_list(struct("species", "transect", "amount"))).alias(
                "cells"
            ),
            F.size(collect_set("transect")).cast("long").alias("transects"),
        )
        .withColumn("seed", xxhash64(*SITE_KEY))
    )


def bootstrap_shannon_intervals(
    observations: DataFrame,
    year: int = REPORT_YEAR,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return each site's transect count and the 95% confidence interval of its Shannon index, seeded by site key."""
    is_eligible = (col("survey_year") == year) & all_not_null(
        "site", "survey_date", "transect"
    )
    chunks = checkpoint(
        _build_site_chunks(observations.filter(is_eligible), rows_per_chunk)
    )
    intervals = chunks.filter(col("chunk").isNull()).mapInArrow(
        _bootstrap_single_chunk_sites, _INTERVALS_SCHEMA
    )
    large_site_chunks = chunks.filter(col("chunk").isNotNull())
    if not large_site_chunks.isEmpty():
        intervals = intervals.unionByName(
            _bootstrap_multi_chunk_sites(large_site_chunks)
        )
    return intervals.withColumns(
        {
            name: F.round(name, INDEX_DECIMAL_PLACES)
            for name in ("shannon_low", "shannon_high")
        }
    )
