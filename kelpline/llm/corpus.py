"""Helpers for reading corpus tables and identifying rows with null or duplicate ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, struct, xxhash64

from kelpline.llm.expressions import nested_literal

# Join key for attaching results to their source rows. The text hash disambiguates rows that share an id.
ROW_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as 'documents', from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def create_literal_table(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows. They are embedded in the query plan, so no Python runs on executors."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions for a DataFrame of documents."""
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_hash")]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Select the row key and nest all original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))
