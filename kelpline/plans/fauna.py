"""Analyses of the fish and invertebrate surveys."""

from pyspark.sql import DataFrame, SparkSession

from kelpline.operators import fauna
from kelpline.sources.raw import FISH, INVERTEBRATES, read_observations


def fish_size_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length distributions per species, state and year to track juveniles and the loss of large fish."""
    return fauna.size_structure(FISH.read(spark, data_dir))


def kelp_loss_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each animal species' change in density between sites that lost and retained Giant Kelp."""
    programmes = {
        "fish": FISH.read(spark, data_dir),
        "invertebrate": INVERTEBRATES.read(spark, data_dir),
    }
    return fauna.kelp_loss_effects(read_observations(spark, data_dir), programmes)
