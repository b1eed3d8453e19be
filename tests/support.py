"""Helpers for building small tables and for comparing results with DuckDB."""

import importlib
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kelpline.sources import raw
from kelpline.sources.warehouse import Warehouse

RAW_TABLES = {
    table.name: table for table in vars(raw).values() if isinstance(table, raw.RawTable)
}
CSV_HEADER = "Site,Latitude,Longitude,Year,Date,Depth_ft,Transect,Classcode,Amount,Stipes,Distance"


def get_shared_data_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def sheet_row(**changes) -> dict:
    """Build a valid observation of one Giant Kelp plant, with the given fields overridden or added."""
    return {
        "site": "Cove",
        "latitude": 36.0,
        "longitude": -122.0,
        "survey_year": 2025,
        "survey_date": f"{changes.get('survey_year') or 2025}-06-04",
        "depth_ft": 30.0,
        "transect": 1,
        "classcode": "Giant Kelp",
        "amount": 1,
        "stipes": 5,
        "distance": 30.0,
    } | changes


def weed_row(**changes) -> dict:
    """Build a valid observation of an understory species, with optional overrides."""
    return sheet_row(
        **{"classcode": "Wire Weed", "amount": 4, "stipes": None} | changes
    )


def update_row(row_id: int, batch_id: int, row: Mapping, state: str = "CA") -> dict:
    """Build an incremental update row by adding batch metadata to an observation."""
    return {
        "row_id": row_id,
        "batch_id": batch_id,
        "received_at": datetime(2026, 3, 1),
        "state": state,
    } | row


def csv_line(row: Mapping) -> str:
    """Serialize an observation as a well-formed CSV line with all strings quoted."""

    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "NA" if value is None else str(value)

    return ",".join(map(format_field, row.values()))


def upload_row(upload_id: int, *lines: str | Mapping, state: str = "CA") -> dict:
    """Build an upload row whose CSV content holds the given raw lines or observations."""
    content = "\n".join(
        [
            CSV_HEADER,
            *(line if isinstance(line, str) else csv_line(line) for line in lines),
        ]
    )
    metadata = {
        "upload_id": upload_id,
        "uploaded_at": datetime(2026, 3, 1),
        "state": state,
    }
    return metadata | {"file_name": f"sheet-{upload_id}.csv", "content": content}


def write_parquet_file(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using a raw table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(RAW_TABLES[table_name].schema)
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to a data directory and return its path. Unspecified tables are empty."""
    for name in RAW_TABLES:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"no such raw tables: {list(tables)}"
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the raw tables in a data directory."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference SQL from its companion module, or None if the module does not define it."""
    is_streaming = job.__module__.startswith("kelpline.streaming")
    module = importlib.import_module(
        "kelpline.streaming.results_sql" if is_streaming else f"{job.__module__}_sql"
    )
    return getattr(module, f"{job.__name__.upper()}_SQL", None)


def _sort_table(table: pa.Table) -> pa.Table:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.add(pc.round(table[name], 7), 0.0) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and using a 1e-9 tolerance for floats."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        sample_rows = [
            table.take(mismatches[:3]).to_pylist() for table in (actual, expected)
        ]
        assert not len(
            mismatches
        ), f"{len(mismatches)} rows differ in {name}:\n{sample_rows[0]}\n{sample_rows[1]}"


def assert_matches_job_sql(job: Callable, result_df: DataFrame, data_dir: str) -> None:
    """Assert that a result matches the output of the job's reference SQL on a data directory."""
    assert_same_rows(result_df, run_sql(get_job_sql(job), data_dir))


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict keyed by the given columns, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def to_indexed_pandas(result: DataFrame | pa.Table, *key_columns: str) -> pd.DataFrame:
    """Convert a result to a pandas DataFrame indexed and sorted by the key columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pandas().set_index(list(key_columns)).sort_index()


def count_written_rows(output_dir: str) -> int:
    """Count all rows ever written to an output directory, including superseded ones."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(output_dir, "data").rglob("*.parquet")
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_at_publication(number: int, just_after: bool = False) -> Iterator[None]:
    """Inject a failure just before or just after the nth publish, and assert that the enclosed job raises it."""
    original_publish, calls = Warehouse.publish, []

    def publish_or_fail(warehouse: Warehouse) -> None:
        calls.append(warehouse)
        if len(calls) < number or just_after:
            original_publish(warehouse)
        if len(calls) >= number:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Warehouse, "publish", publish_or_fail)
        yield
