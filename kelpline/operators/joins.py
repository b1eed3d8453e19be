"""Join helpers that handle skewed keys and minimise shuffling."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

# Maximum number of distinct key values to push down to the scan as a filter.
MAX_FILTER_VALUES = 20_000


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive skew join handling is enabled and gets accurate sizes for skewed partitions."""
    get_conf = spark.conf.get
    if "false" in (
        get_conf("spark.sql.adaptive.enabled"),
        get_conf("spark.sql.adaptive.skewJoin.enabled"),
    ):
        return False
    has_exact_sizes = int(get_conf("spark.sql.shuffle.partitions")) <= 2000
    return (
        has_exact_sizes
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup table if its runtime size allows, and otherwise splits
    skewed partitions of ``df``. It can only split a join that reads directly from two shuffles and whose output
    partitioning is not required downstream, which rules out the usual "aggregate by key, join back, aggregate again".
    Adding a hash of the keys to the join condition forces dedicated shuffles, so the split always applies.
    The key columns must have the same types on both sides.
    """
    if not _is_skew_join_enabled(df.sparkSession):
        warnings.warn(
            "this session cannot split hot join keys; see kelpline.session.SETTINGS",
            stacklevel=1,
        )
    lookup_keys = [f"_matched_{key}" for key in keys]
    condition = [xxhash64(*keys) == xxhash64(*lookup_keys)]
    condition += [
        col(key).eqNullSafe(col(lookup_key))
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    return df.join(
        lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys))), condition, how
    ).drop(*lookup_keys)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of the materialized ``keys_df`` on all of its columns.

    The distinct values of its first column are also pushed down to the scan, unless there are more than
    ``MAX_FILTER_VALUES``. Parquet statistics and dictionaries then prune row groups, and only rows with those
    values reach the join.
    """
    key_col, data_type = keys_df.dtypes[0]
    values = (
        keys_df.select(F.hex(col(key_col).cast("string")))
        .distinct()
        .limit(MAX_FILTER_VALUES + 1)
        .collect()
    )
    if len(values) <= MAX_FILTER_VALUES:
        in_list = ", ".join(
            f"{data_type}(string(X'{value}'))"
            for [value] in values
            if value is not None
        )
        key_filter = expr(f"`{key_col}` IN ({in_list})" if in_list else "false")
        df = df.filter(
            key_filter | col(key_col).isNull() if (None,) in values else key_filter
        )
    return join_lookup(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``, the complement of ``semi_join``."""
    return join_lookup(df, keys_df, keys_df.columns, "left_anti")
