"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, xxhash64

from kelpline.cli import JOBS
from kelpline.operators import checklist, joins, species, updates
from kelpline.operators.joins import join_lookup
from kelpline.plans import community, marts, models, runs
from kelpline.sources.raw import (
    ALGAE_CA,
    SPECIES_LIST,
    UPDATES,
    RawTable,
    read_california,
    read_observations,
)
from kelpline.sources.scratch import checkpoint
from tests.support import assert_same_rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan (the final plan if it has been executed)."""

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def test_biodiversity_mart_scans_each_state_once_with_year_filter(
    spark, generated, plan
):
    plan_text = plan(marts.build_biodiversity_mart(read_observations(spark, generated)))
    assert (
        plan_text.count("FileScan") == plan_text.count("EqualTo(survey_year,2025)") == 3
    )
    assert plan_text.count("Exchange") == 2
    assert not any(
        token in plan_text
        for token in ("Join", "Window", "Python", "survey_date", "depth_ft")
    )


def test_year_partitioned_raw_table_returns_same_rows_and_uses_partition_pruning(
    spark, messy, tmp_path, plan
):
    raw_df = ALGAE_CA.read(spark, messy)
    raw_df.write.partitionBy("survey_year").parquet(str(tmp_path / "algae_ca.parquet"))
    assert_same_rows(ALGAE_CA.read(spark, str(tmp_path)), raw_df)
    plan_text = plan(
        marts.build_biodiversity_mart(read_california(spark, str(tmp_path)))
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2025", plan_text)


def test_kelp_mart_uses_one_scan_and_no_joins(spark, generated, plan):
    plan_text = plan(marts.build_kelp_mart(ALGAE_CA.read(spark, generated)))
    assert plan_text.count("FileScan") == 1
    assert not any(
        token in plan_text for token in ("Join", "Expand", "Python", "SortAggregate")
    )


def test_intermediate_kelp_models_use_predicate_pushdown(spark, generated, plan):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(survey_year,2018)" in plan(
            models.kelp_absences(spark, generated)
        )
        assert "EqualTo(amount,1)" in plan(
            models.kelp_transect_density(spark, generated)
        )


def test_absence_anti_join_reuses_one_scan_for_both_sides(spark, generated, plan):
    absences_df = models.kelp_absences(spark, generated)
    absences_df.collect()
    plan_text = plan(absences_df)
    assert "LeftAnti" in plan_text
    assert plan_text.count("FileScan") == 1


@pytest.mark.parametrize(
    "others, is_pushed", [(1_000, True), (joins.MAX_FILTER_VALUES, False)]
)
def test_semi_join_pushes_down_site_filter_unless_keys_exceed_limit(
    spark, messy, plan, others, is_pushed
):
    observations_df = read_observations(spark, messy)
    site_keys_df = spark.createDataFrame(
        [("Cove", "CA"), (None, "OR"), ("it's ${a}\\", "CA")],
        "site string, state string",
    )
    matched_df = joins.semi_join(
        observations_df,
        site_keys_df.union(spark.range(others).selectExpr("string(id)", "'CA'")),
    )
    assert ("In(site" in plan(matched_df)) == is_pushed
    assert_same_rows(
        matched_df,
        observations_df.filter(
            "state = 'CA' AND site = 'Cove' OR state = 'OR' AND site IS NULL"
        ),
    )


def test_data_dictionary_skips_view_evaluation_and_counts_staging_models_in_one_scan(
    spark, messy, plan, monkeypatch
):
    checkpoint_inputs = []
    monkeypatch.setattr(
        runs, "checkpoint", lambda df: checkpoint_inputs.append(df) or checkpoint(df)
    )
    plan_text = plan(runs.publish_model_catalog(spark, messy))
    assert plan_text.count("FileScan") == len(runs.MARTS)
    assert plan_text.count("LeftAnti") == 1
    assert sorted(plan(df).count("FileScan") for df in checkpoint_inputs) == [1, 3, 3]


@pytest.mark.parametrize("job", [marts.giant_kelp_mart, runs.run_data_tests])
def test_kelp_jobs_read_california_table_once(spark, messy, monkeypatch, job):
    raw_df = ALGAE_CA.read(spark, messy)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        RawTable, "read", lambda *_: raw_df.mapInArrow(count_rows, raw_df.schema)
    )
    job(spark, messy).collect()
    assert rows_read.value == raw_df.count()


def test_zero_fill_uses_one_shuffle_at_transect_grain(spark, generated, plan):
    plan_text = plan(
        checklist.zero_filled_counts(
            read_observations(spark, generated), SPECIES_LIST.read(spark, generated)
        )
    )
    [shuffle_key] = re.findall(r"Exchange hashpartitioning\((.*)", plan_text)
    assert "transect_number" in shuffle_key and "species" not in shuffle_key
    assert "partial_sum" in plan_text and "collect_list" not in plan_text


def test_species_density_shuffles_by_survey_not_transect(spark, generated, plan):
    plan_text = plan(species.species_density(read_observations(spark, generated)))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", plan_text)
    assert any("survey_date" in key and "species" in key for key in shuffle_keys)
    assert not any("transect_number" in key for key in shuffle_keys)


def test_top_sites_applies_partial_limit_before_shuffle(spark, generated, plan):
    assert "10, Partial" in plan(community.top_sites_by_hill(spark, generated))


@pytest.mark.parametrize(
    "name",
    [
        "unknown_species_codes",
        "species_occupancy",
        "species_gains_and_losses",
        "stipe_outliers",
        "nearest_sites",
    ],
)
def test_jobs_use_equi_joins_when_broadcast_is_disabled(spark, messy, plan, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan_text = plan(JOBS[name](spark, messy))
    assert not any(
        token in plan_text for token in ("Cartesian", "NestedLoop", "Broadcast")
    )


@pytest.mark.filterwarnings("error:this session")
@pytest.mark.parametrize("partitions", ["32", "2500"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, plan, partitions):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    skewed_df = spark.range(0, 90_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("value")
    )
    with settings(
        spark, AGGRESSIVE_SKEW_JOIN_CONF | {"spark.sql.shuffle.partitions": partitions}
    ):
        max_df = skewed_df.groupBy("key").agg(F.max("value").alias("largest"))
        counts_df = (
            join_lookup(skewed_df, max_df, ["key"])
            .groupBy("key")
            .agg(count_if(col("value") < col("largest")))
        )
        assert dict(counts_df.collect())[0] > 30_000
    assert "skew=true" in plan(counts_df)


def test_join_lookup_warns_about_skew_when_aqe_is_disabled(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), pytest.warns(
        UserWarning, match="hot join keys"
    ):
        join_lookup(spark.range(1), spark.range(1), ["id"])


def test_merge_uses_skew_join_for_hot_survey_key(spark, generated, plan):
    is_hot = col("transect") <= 2
    hot_key_cols = {
        name: when(is_hot, "hot").otherwise(col(name))
        for name in ("site", "survey_date")
    }
    observations_df = (
        read_observations(spark, generated).repartition(8).withColumns(hot_key_cols)
    )
    updates_df = UPDATES.read(spark, generated)
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        merged_df = updates.replace_surveys(
            observations_df, updates.distinct_surveys(updates_df), updates_df
        )
        merged_df.toArrow()
    assert "skew=true" in plan(merged_df)
