"""Jobs that repair reported data-quality issues in copies of the state tables and preview the impact."""

from pyspark.sql import DataFrame, SparkSession

from kelpline.operators import repairs
from kelpline.plans.marts import build_biodiversity_mart
from kelpline.protocol import REPORT_YEAR
from kelpline.sources.raw import (
    SPECIES_LIST,
    claim_state_tables,
    read_observations,
    replace_state_tables,
)
from kelpline.sources.warehouse import Warehouse

CORRECTIONS = ("site_corrections", "code_corrections")


def _build_repaired_observations(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Return repaired observations. Corrections are persisted for review, which also gives Spark size statistics."""
    observations = read_observations(warehouse.spark, data_dir)
    code_corrections = repairs.code_corrections(
        observations, SPECIES_LIST.read(warehouse.spark, data_dir)
    )
    warehouse.replace(
        dict(
            zip(CORRECTIONS, (repairs.site_corrections(observations), code_corrections))
        )
    )
    return repairs.repair_observations(observations, *map(warehouse.read, CORRECTIONS))


def read_corrections(source: Warehouse) -> dict[str, DataFrame]:
    """Return the corrections applied to the source's state tables, keyed by name; empty if they are unrepaired."""
    return (
        {name: source.read(name) for name in CORRECTIONS}
        if source.notes.get("is_repaired")
        else {}
    )


def repair_typing_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the state tables with misspelled names, missing minus signs and nonstandard date formats corrected.

    The output directory can be passed to other jobs as their ``data_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    claim_state_tables(warehouse, "repaired")
    warehouse.notes["is_repaired"] = True
    repaired = replace_state_tables(
        warehouse, _build_repaired_observations(warehouse, data_dir)
    )
    warehouse.publish()
    return repaired


def repair_effect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Preview which biodiversity mart rows would change after switching to the repaired tables."""
    warehouse = Warehouse(spark, output_dir)
    repaired_mart = build_biodiversity_mart(
        _build_repaired_observations(warehouse, data_dir), year
    )
    warehouse.publish()
    return repairs.diff_marts(
        build_biodiversity_mart(read_observations(spark, data_dir), year), repaired_mart
    )
