"""Full pipeline runs: build all models, test them, or run end to end from uploaded files to tested marts."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, when

from kelpline.operators import diversity, kelp, sites, staging
from kelpline.operators.expectations import (
    check,
    failure_counts,
    has_failed,
    build_test_report,
)
from kelpline.plans.data_tests import BIODIVERSITY_TESTS, KELP_TESTS
from kelpline.plans.descriptions import MODELS
from kelpline.plans.loading import load_uploads
from kelpline.plans.marts import BIODIVERSITY_MART, KELP_MART, build_biodiversity_mart
from kelpline.plans.models import INVALID_DATES, warn_of_invalid_dates
from kelpline.plans.views import publish_views
from kelpline.protocol import CALIFORNIA, REPORT_YEAR
from kelpline.sources.catalog import qualified_name, identifier, quoted
from kelpline.sources.raw import (
    ALGAE_CA,
    UPLOADS,
    WEST_COAST,
    combine_regions,
    read_observations,
)
from kelpline.sources.scratch import checkpoint, run_concurrently
from kelpline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING = ("stage_history", "stage_west_coast")
MARTS = (BIODIVERSITY_MART, KELP_MART)
TEST_REPORT = "data_test_report"


def _summarize_with_test_counts(california_raw: DataFrame) -> DataFrame:
    """Checkpoint the ``summarize_observations`` output, counting staging test failures in the same scan."""
    return checkpoint(
        kelp.summarize_observations(
            california_raw, *failure_counts(KELP_TESTS["stage_history"])
        )
    )


def derive_kelp_models(summary: DataFrame) -> dict[str, DataFrame]:
    """Return the post-staging Giant Kelp models by name, from checkpointed ``summarize_observations`` output."""
    fragments = kelp.fragments_from_summary(summary)
    return {
        "site_history": sites.site_history(summary, weight=col("row_count")),
        "kelp_transect_density": kelp.transect_density(fragments),
        "kelp_absences": kelp.infer_absences(fragments),
        KELP_MART: kelp.kelp_mart(fragments),
    }


def _build_kelp(warehouse: Warehouse, summary: DataFrame) -> dict[str, DataFrame]:
    """Write the kelp mart and invalid-date report without publishing. Return the models, with the mart read back."""
    models = derive_kelp_models(summary)
    warehouse.replace(
        {
            KELP_MART: models[KELP_MART],
            INVALID_DATES: kelp.invalid_dates_from_summary(summary),
        }
    )
    warn_of_invalid_dates(warehouse)
    return models | {KELP_MART: warehouse.read(KELP_MART)}


def _count(rows: DataFrame, weight_expr: str = "1L") -> DataFrame:
    return rows.selectExpr(f"coalesce(sum({weight_expr}), 0) AS row_count")


def _run_kelp(warehouse: Warehouse, california_raw: DataFrame) -> dict[str, DataFrame]:
    """Build the five Giant Kelp models from one scan, and return them by name."""
    summary = checkpoint(kelp.summarize_observations(california_raw))
    return {"stage_history": summary} | _build_kelp(warehouse, summary)


def _run_biodiversity(
    warehouse: Warehouse, observations: DataFrame, year: int
) -> dict[str, DataFrame]:
    """Build the five biodiversity models from one scan, and return them by name."""
    snapshot = staging.stage_snapshot(observations, year)
    species_totals = checkpoint(
        diversity.aggregate_species(snapshot, count("*").alias("row_count"))
    )
    abundance = diversity.normalized_abundance(species_totals)
    return {
        "stage_west_coast": species_totals,
        "normalized_abundance": abundance,
        "shannon_diversity": diversity.compute_diversity(abundance),
        "west_coast_sites": diversity.aggregate_communities(species_totals),
        BIODIVERSITY_MART: warehouse.store(
            BIODIVERSITY_MART, diversity.biodiversity(species_totals)
        ),
    }


def _run_models(
    spark: SparkSession, data_dir: str, output_dir: str | None, year: int
) -> dict[str, DataFrame]:
    """Build and publish the ten models, and return them by name as DataFrames that do not rescan the raw tables.

    ``STAGING`` models are returned as checkpointed aggregates, where each row represents ``row_count`` observations.
    """
    warehouse = Warehouse(spark, output_dir)
    kelp_models, biodiversity_models, _ = run_concurrently(
        spark,
        lambda: _run_kelp(warehouse, ALGAE_CA.read(spark, data_dir)),
        lambda: _run_biodiversity(warehouse, read_observations(spark, data_dir), year),
        lambda: publish_views(spark, data_dir, year),
    )
    for name in MARTS:
        warehouse.register(name, MODELS[name])
    warehouse.publish()
    return kelp_models | biodiversity_models


def _union_model_results(results: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(lit(name).alias("model"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _store_test_report(
    warehouse: Warehouse, summary: DataFrame, models: Mapping[str, DataFrame]
) -> DataFrame:
    reports = {"stage_history": build_test_report(summary, KELP_TESTS["stage_history"])}
    reports |= {name: check(df, KELP_TESTS[name]) for name, df in models.items()}
    report = warehouse.store(TEST_REPORT, _union_model_results(reports))
    warehouse.notes["tests_failed"] = has_failed(report)
    if warehouse.notes["tests_failed"]:
        log.error("the data tests have failed; see %s", warehouse.location(TEST_REPORT))
    return report


def run_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Build all ten models, eight as catalog views and both marts as catalog tables, and count their rows.

    The marts are published together, so an interrupted run leaves both previous versions in place. Row counts for
    the views come from the marts' upstream aggregates, which saves one scan per view.
    """
    models = _run_models(spark, data_dir, output_dir, year)
    counts = {
        name: _count(df, "row_count") if name in STAGING else _count(df)
        for name, df in models.items()
    }
    is_mart = col("model").isin(*MARTS)
    is_staging = col("model").startswith("stage_")
    return _union_model_results(counts).select(
        "model",
        when(is_mart, "marts")
        .when(is_staging, "staging")
        .otherwise("intermediate")
        .alias("layer"),
        when(is_mart, "table").otherwise("view").alias("materialized"),
        "row_count",
    )


def _row_and_null_counts(model: str, condition: str = "true") -> Column:
    """Aggregate matching rows into a struct of ``row_count`` and per-column null counts, aliased as ``model``."""
    predicates = {"row_count": "true"} | {
        name: f"{name} IS NULL" for name in map(identifier, MODELS[model].columns)
    }
    counts = (
        f"coalesce(sum(bigint({condition} AND {expr})), 0) AS {name}"
        for name, expr in predicates.items()
    )
    return F.expr(f"struct({', '.join(counts)})").alias(model)


def _staging_counts(observations: DataFrame, year: int) -> DataFrame:
    """Compute and checkpoint ``_row_and_null_counts`` for both staging models in one scan.

    The summaries could include these counts, but that would increase the memory used by every aggregation group.
    """
    return checkpoint(
        staging.stage_history_and_counts(observations).agg(
            _row_and_null_counts("stage_history", f"state = {quoted(CALIFORNIA)}"),
            _row_and_null_counts("stage_west_coast", f"year = {year:d}"),
        )
    )


def _build_data_dictionary(
    spark: SparkSession, model: str, counts: DataFrame
) -> DataFrame:
    """Return one row per model column, with its catalog metadata and ``_row_and_null_counts`` from ``counts``."""
    table_name = qualified_name(spark, model)
    # Unlike resolving a view's schema, DESCRIBE does not open the underlying files.
    table = spark.catalog.getTable(table_name)
    column_rows = spark.sql(f"DESCRIBE TABLE {table_name}").collect()
    column_structs = (f"""struct(
            {quoted(column)} AS column_name, '{"view" if table.tableType == "VIEW" else "table"}' AS materialized,
            {position}L AS column_position, {quoted(data_type)} AS data_type,
            {model}.row_count AS row_count, {model}.{identifier(column)} AS null_count,
            {quoted(table.description)} AS model_description, {quoted(comment)} AS column_description
        )""" for position, (column, data_type, comment) in enumerate(column_rows, 1))
    return counts.selectExpr(f"array({', '.join(column_structs)}) AS columns").select(
        inline("columns")
    )


def publish_model_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish the ten models as documented views and tables for dashboards, and return their data dictionary.

    They are registered in the session's current database, with the state tables as sources. Each has a ``lineage``
    property that lists its inputs. The views reflect the current raw files; the marts refresh on the next run.

    Row and null counts come from the run's materialized results, since each view would rescan the raw tables.
    """
    models = _run_models(spark, data_dir, output_dir, year)
    models["kelp_absences"] = kelp.absences_from_summary(
        summary=models["stage_history"]
    )
    staging_counts = _staging_counts(read_observations(spark, data_dir), year)
    counts = {
        name: staging_counts if name in STAGING else df.agg(_row_and_null_counts(name))
        for name, df in models.items()
    }
    return _union_model_results(
        {name: _build_data_dictionary(spark, name, counts[name]) for name in MODELS}
    )


def run_data_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the 37 column tests on the Giant Kelp models, then publish and return the report.

    Error-severity failures are logged and make the CLI exit with status 1; warnings do not.
    """
    warehouse = Warehouse(spark, output_dir)
    summary = _summarize_with_test_counts(ALGAE_CA.read(spark, data_dir))
    report = _store_test_report(warehouse, summary, derive_kelp_models(summary))
    warehouse.publish()
    return report


def check_biodiversity_mart(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Validate the biodiversity mart's key, coordinates and diversity index ranges."""
    mart = build_biodiversity_mart(read_observations(spark, data_dir), year)
    return check(mart, BIODIVERSITY_TESTS).drop("column_name")


def rebuild_from_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Load the uploaded CSV files, build and test the marts from them, and return the biodiversity mart.

    The load is published first, so a restarted run resumes at the marts. Test failures do not drop any rows.
    """
    warehouse = Warehouse(spark, output_dir)
    load_uploads(warehouse, UPLOADS.read(spark, data_dir))
    raw_by_state = {
        state: warehouse.read(table.name).drop("state")
        for state, table in WEST_COAST.items()
    }
    summary = _summarize_with_test_counts(raw_by_state[CALIFORNIA])
    mart, _ = run_concurrently(
        spark,
        lambda: warehouse.store(
            BIODIVERSITY_MART,
            build_biodiversity_mart(combine_regions(raw_by_state), year),
        ),
        lambda: _store_test_report(warehouse, summary, _build_kelp(warehouse, summary)),
    )
    warehouse.publish()
    return mart.orderBy(*sites.SITE_KEY)
