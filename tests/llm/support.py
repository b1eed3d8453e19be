"""Helpers for building small test corpora."""

import random
import re
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kelpline.llm.batches import arrow_schema
from tests.support import assert_same_rows

# Output and intermediate column names used by the operators, for testing name collisions.
COLLIDING_COLUMN_NAMES = "row key text_hash spans start end hash item fingerprint family score ids kept n_words n_removed".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    schema = arrow_schema(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with an extra column for each name in ``COLLIDING_COLUMN_NAMES``."""
    return table(spark, rows, "doc_id long, text string").withColumns(
        {name: lit("mine") for name in COLLIDING_COLUMN_NAMES}
    )


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def generate_random_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate reproducible random text from a synthetic vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Sort rows into a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python on the executors."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def assert_matches_sql(sql: str, actual_df: DataFrame, data_dir: str) -> None:
    """Run the SQL in DuckDB on the documents in ``data_dir`` and assert that ``actual_df`` matches on its columns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(actual_df.select(expected.column_names), expected)
