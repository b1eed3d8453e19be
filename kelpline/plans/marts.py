"""Marts: the materialized tables that dashboards read. Each job writes its table and returns it from storage."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnull, lit, xxhash64

from kelpline.functions.logic import all_not_null
from kelpline.operators import kelp, staging
from kelpline.operators.diversity import (
    biodiversity,
    compute_fauna_diversity,
    aggregate_species,
)
from kelpline.operators.sites import SITE_KEY, filter_named_sites, site_positions
from kelpline.plans.models import INVALID_DATES, warn_of_invalid_dates
from kelpline.protocol import CALIFORNIA, GIANT_KELP, REPORT_YEAR
from kelpline.sources.raw import (
    ALGAE_CA,
    BAJA,
    FISH,
    INVERTEBRATES,
    WEST_COAST,
    RawTable,
    read_observations,
)
from kelpline.sources.scratch import checkpoint, materialize
from kelpline.sources.warehouse import Warehouse, publish_table, publish_tables

BIODIVERSITY_MART = "biodiversity_mart"
KELP_MART = "giant_kelp_mart"
ALL_YEARS_MART = "biodiversity_all_years"

# Maximum number of backfill batches. If mistyped years would exceed it, the batch size grows instead.
_MOST_STEPS = 16


def build_biodiversity_mart(
    observations: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the biodiversity mart for one year of observations."""
    return biodiversity(aggregate_species(staging.stage_snapshot(observations, year)))


def build_kelp_mart(raw: DataFrame, species: str = GIANT_KELP) -> DataFrame:
    """Build the kelp mart from one region's raw rows."""
    return kelp.kelp_mart(kelp.aggregate_fragments(staging.stage_history(raw), species))


@dataclass(frozen=True)
class SiteMart:
    """A mart that can be refreshed incrementally, as each site's rows depend only on that site's observations."""

    name: str
    regions: Mapping[str, RawTable]
    build: Callable[[DataFrame], DataFrame]

    def patch(
        self, warehouse: Warehouse, sites: DataFrame, observations: DataFrame
    ) -> None:
        """Rebuild and replace the rows for ``sites`` (see ``distinct_sites``) from all their ``observations``."""
        updates, sites = self.build(observations), sites.withColumnRenamed(
            "site", "site_name"
        )
        warehouse.patch(
            self.name,
            sites.select(*(key for key in sites.columns if key in updates.columns)),
            updates,
        )


GIANT_KELP_BY_SITE = SiteMart(KELP_MART, {CALIFORNIA: ALGAE_CA}, build_kelp_mart)


def biodiversity_by_site(year: int) -> SiteMart:
    """Return the biodiversity mart for the given year as a ``SiteMart``."""
    return SiteMart(
        BIODIVERSITY_MART, WEST_COAST, partial(build_biodiversity_mart, year=year)
    )


def biodiversity_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    regions: Mapping[str, RawTable] = WEST_COAST,
) -> DataFrame:
    """Publish the coordinates, diversity indices and region of every site surveyed in the given year."""
    mart = build_biodiversity_mart(read_observations(spark, data_dir, regions), year)
    return publish_table(BIODIVERSITY_MART, mart, output_dir).orderBy(*SITE_KEY)


def new_region_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish the biodiversity mart with Baja California as a fourth source; the other rows are unchanged."""
    return biodiversity_mart(spark, data_dir, output_dir, year, WEST_COAST | BAJA)


def giant_kelp_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish California's Giant Kelp density per site and year, with explicit rows for absences."""
    summary = checkpoint(kelp.summarize_observations(ALGAE_CA.read(spark, data_dir)))
    tables = {
        KELP_MART: kelp.kelp_mart(kelp.fragments_from_summary(summary)),
        INVALID_DATES: kelp.invalid_dates_from_summary(summary),
    }
    warehouse = publish_tables(spark, output_dir, tables)
    warn_of_invalid_dates(warehouse)
    return warehouse.read(KELP_MART)


def west_coast_kelp_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    species: str = GIANT_KELP,
) -> DataFrame:
    """Publish the kelp marts of all three states as one table, for Giant Kelp or another canopy kelp."""
    state_marts = (
        build_kelp_mart(table.read(spark, data_dir), species).select(
            lit(state).alias("state"), "*"
        )
        for state, table in WEST_COAST.items()
    )
    return publish_table(
        "west_coast_kelp_mart", reduce(DataFrame.unionByName, state_marts), output_dir
    )


def invertebrate_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish invertebrate diversity for every named site in the year's algae surveys."""
    is_in_year = col("survey_year") == year
    sites = site_positions(
        filter_named_sites(read_observations(spark, data_dir).filter(is_in_year))
    )
    mart = compute_fauna_diversity(
        sites, INVERTEBRATES.read(spark, data_dir).filter(is_in_year)
    )
    return publish_table("invertebrate_mart", mart, output_dir)


def fish_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish fish diversity for every row of the biodiversity mart, including those with a null site name."""
    sites = site_positions(
        staging.stage_snapshot(read_observations(spark, data_dir), year)
    )
    mart = compute_fauna_diversity(
        sites, FISH.read(spark, data_dir).filter(col("survey_year") == year)
    )
    return publish_table("fish_mart", mart, output_dir)


def biodiversity_all_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo_years: Sequence[int] = (),
    years_per_step: int = 4,
) -> DataFrame:
    """Backfill the biodiversity mart for all survey years, so that sites can be compared over time.

    The table is partitioned by year, with a fingerprint of each year's observations. Missing or changed partitions
    are built from one shared aggregate and published in batches, so an interrupted backfill can resume.
    If ``redo_years`` is given, only those years are read and overwritten.
    """
    warehouse = Warehouse(spark, output_dir)
    year_col = col("year")
    staged = staging.stage_counts(
        read_observations(spark, data_dir).filter(all_not_null("site", "survey_year"))
    )
    staged = staged.filter(year_col.isin(*redo_years)) if redo_years else staged
    row_hash = F.hash(
        *(expr for name in staged.columns for expr in (name, isnull(name)))
    )
    species_totals = materialize(
        aggregate_species(staged, F.sum(row_hash).alias("row_hashes"))
    )

    stored_hashes = warehouse.notes.setdefault(ALL_YEARS_MART, {})
    source_hashes = dict(
        species_totals.groupBy(year_col.cast("string"))
        .agg(bit_xor(xxhash64("row_hashes")))
        .collect()
    )
    all_years = {*source_hashes, *warehouse.parts(ALL_YEARS_MART)}
    pending = sorted(
        redo_years
        or (
            int(y) for y in all_years if source_hashes.get(y, 0) != stored_hashes.get(y)
        )
    )
    if ALL_YEARS_MART not in warehouse:
        warehouse.declare(ALL_YEARS_MART, biodiversity(species_totals).schema)
    batch_size = max(years_per_step, math.ceil(len(pending) / _MOST_STEPS))
    for years in [
        pending[start : start + batch_size]
        for start in range(0, len(pending), batch_size)
    ] or [[]]:
        warehouse.replace_parts(
            ALL_YEARS_MART,
            biodiversity(species_totals.filter(year_col.isin(years))),
            year_col,
            emptied=years,
        )
        stored_hashes |= {str(y): source_hashes.get(str(y)) for y in years}
        warehouse.publish()
    return warehouse.read(ALL_YEARS_MART)
