"""Versioned Parquet tables in a job's output directory, with staged writes and atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, so an interrupted job loses both.
Here every write goes to a new directory, and ``publish`` commits a small manifest listing the current paths
of all tables. Readers therefore see all of a job's changes or none, and an interrupted job can safely be rerun.
Files are never deleted or overwritten; ``unused_folders`` lists the directories a retention job can remove.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kelpline.operators.joins import anti_join
from kelpline.sources.catalog import (
    TableDescription,
    identifier,
    publish_external_table,
    publish_view,
)
from kelpline.sources.files import Folder
from kelpline.sources.scratch import new_scratch_folder, run_concurrently

_DATA_DIR = "data"
_VERSIONS_DIR = "editions"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that, unlike ``createDataFrame([])``, the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).limit(0).selectExpr(*null_exprs)


def _version_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"


def _read_latest_version(folder: Folder) -> dict:
    """Read the latest manifest. Versions are consecutive, so exponential search avoids a directory listing."""
    version, step = 0, 1
    while folder.has(_version_path(version + step)):
        version, step = version + step, step * 2
    while step := step // 2:
        if folder.has(_version_path(version + step)):
            version += step
    return json.loads(folder.read_text(_version_path(version))) if version else {}


class Warehouse:
    """The latest published snapshot of the tables under ``root``, plus this instance's staged writes.

    Each root supports a single writer: ``publish`` fails if another job has published in the meantime.
    ``notes`` holds small job metadata, which is committed together with the tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_folder(spark))
        self.root = self._folder.root
        manifest = _read_latest_version(self._folder)
        self._edition: int = manifest.get("edition", 0)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._catalog: dict[str, Sequence] = manifest.get("catalog", {})
        self.notes: dict = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def parts(self, name: str) -> dict[str, str]:
        """Return the path of each partition of a table, or an empty dict if the table does not exist."""
        return {
            partition: f"{self.root}/{path}"
            for partition, path in self._stored_parts(name).items()
        }

    def location(self, name: str) -> str:
        """Return the single directory of a table written by ``replace``."""
        return self.parts(name)[_DEFAULT_PARTITION]

    def folders(self, name: str) -> list[str]:
        """Return all directories backing a table, including patches. Any write to the table changes this list."""
        patch_paths = (
            patch[field] for patch in self._patches(name) for field in ("keys", "rows")
        )
        return [
            *self.parts(name).values(),
            *(f"{self.root}/{path}" for path in patch_paths),
        ]

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, or only the given partitions of it."""
        paths = self.parts(name)
        selected = (
            paths
            if partitions is None
            else [key for key in map(str, partitions) if key in paths]
        )
        return self._patched(
            name,
            self._scan(name, [paths[key] for key in selected]),
            self._patches(name),
        )

    def query(self, name: str) -> str:
        """Return SQL that reads the table's current snapshot."""

        def parquet_source(path: str) -> str:
            return f"parquet.{identifier(f'{self.root}/{path}')}"

        schema = self._schema(name)
        columns = ", ".join(map(identifier, schema.names))
        scans = [
            f"SELECT {columns} FROM {parquet_source(path)}"
            for path in self._stored_parts(name).values()
        ]
        sql = (
            " UNION ALL ".join(scans)
            or f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>))"
        )
        for patch in self._patches(name):
            join_condition = " AND ".join(
                f"old.{key} <=> new.{key}" for key in map(identifier, patch["key"])
            )
            retained_sql = f"SELECT * FROM ({sql}) old ANTI JOIN {parquet_source(patch['keys'])} new ON {join_condition}"
            sql = f"{retained_sql} UNION ALL SELECT {columns} FROM {parquet_source(patch['rows'])}"
        return sql

    def read_all(self, *names: str) -> DataFrame:
        """Read several tables with the same schema as one DataFrame."""
        return self._scan(
            names[0], [path for name in names for path in self.parts(name).values()]
        )

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table."""
        self._record(name, schema, {})

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the given tables in full, writing them concurrently."""

        def write_table(name: str) -> None:
            self._record(
                name,
                tables[name].schema,
                {_DEFAULT_PARTITION: self._write(name, tables[name])},
            )

        run_concurrently(self.spark, *(partial(write_table, name) for name in tables))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in full and read it back."""
        self.replace({name: df})
        return self.read(name)

    def replace_parts(
        self, name: str, df: DataFrame, partition: Column, emptied: Iterable = ()
    ) -> None:
        """Replace only the partitions present in ``df``, as given by the integer expression ``partition``.

        Partitions listed in ``emptied`` are truncated even if ``df`` has no rows for them.
        """
        # The rebalance hint lets Spark split large partitions across tasks and coalesce small ones into fewer files.
        new_paths = self._write_parts(
            name,
            df.withColumn(_PARTITION_COLUMN, partition).hint(
                "rebalance", _PARTITION_COLUMN
            ),
        )
        truncated = set(map(str, emptied))
        retained_paths = {
            key: path
            for key, path in self._stored_parts(name).items()
            if key not in truncated
        }
        self._record(name, df.schema, retained_paths | new_paths)

    def patch(self, name: str, keys_df: DataFrame, df: DataFrame) -> DataFrame:
        """Upsert by key: replace all rows matching ``keys_df`` with ``df``, and read the new rows back.

        This is merge-on-read: only the keys and new rows are written, and readers filter out superseded rows.
        A patch is compacted with earlier ones once they are at most twice its size, and eventually with the base
        table. Both the number of patches and the write amplification are therefore logarithmic.
        """
        rows_path = self._write(name, df.sortWithinPartitions(*keys_df.columns))
        if not self.folders(name):
            self._record(name, self._schema(name), {_DEFAULT_PARTITION: rows_path})
        else:
            patch = {
                "key": keys_df.columns,
                "keys": self._write(name, keys_df),
                "rows": rows_path,
                "size": keys_df.count(),
            }
            self._tables[name]["patches"] = [*self._patches(name), patch]
            self._merge_patches(name)
        return self._scan(name, [f"{self.root}/{rows_path}"])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._add_part(name, df.schema, self._write(name, df))

    def append_routed(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``destination``, in a single pass.

        ``columns_by_table`` lists each table's columns. Returns each table's appended rows, read back from storage.
        """
        new_paths = self._write_parts(
            "loads", df.withColumn(_PARTITION_COLUMN, destination)
        )
        for name, columns in columns_by_table.items():
            self._add_part(
                name,
                StructType([df.schema[column] for column in columns]),
                new_paths.get(name),
            )
        return {
            name: self.read(name, [new_paths.get(name)]) for name in columns_by_table
        }

    def register(self, name: str, description: TableDescription) -> None:
        """Expose the table in the catalog for SQL and BI tools on every subsequent ``publish``.

        While the table has patches, it is registered as a view that applies them.
        """
        self._catalog[name] = description

    def publish(self) -> None:
        """Atomically commit all staged writes, making them visible to other readers."""
        version = self._edition + 1
        manifest = {
            "edition": version,
            "tables": self._tables,
            "catalog": self._catalog,
            "notes": self.notes,
        }
        self._folder.create_text(_version_path(version), json.dumps(manifest))
        self._edition = version
        for name, description in self._catalog.items():
            if self._patches(name):
                publish_view(
                    self.spark, name, self.query(name), TableDescription(*description)
                )
            else:
                publish_external_table(
                    self.spark,
                    name,
                    self.location(name),
                    self._schema(name),
                    TableDescription(*description),
                )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced tables and interrupted jobs, safe to delete once no job uses them."""
        referenced_paths = {
            path.partition(f"/{_PARTITION_COLUMN}=")[0]
            for name in self._tables
            for path in self.folders(name)
        }
        all_paths = (
            f"{self.root}/{_DATA_DIR}/{name}/{write_id}"
            for name in self._folder.names(_DATA_DIR)
            for write_id in self._folder.names(f"{_DATA_DIR}/{name}")
        )
        return [path for path in all_paths if path not in referenced_paths]

    def _patches(self, name: str) -> list[dict]:
        return self._tables.get(name, {}).get("patches", [])

    def _patched_keys(self, name: str, patches: Sequence[dict]) -> DataFrame:
        return self._scan(
            name, [f"{self.root}/{patch['keys']}" for patch in patches]
        ).select(*patches[0]["key"])

    def _patched(self, name: str, df: DataFrame, patches: Sequence[dict]) -> DataFrame:
        for patch in patches:
            patch_df = self._scan(name, [f"{self.root}/{patch['rows']}"])
            df = anti_join(df, self._patched_keys(name, [patch])).unionByName(patch_df)
        return df

    def _merge_patches(self, name: str) -> None:
        *remaining, latest = self._patches(name)
        to_compact = [latest]
        size = latest["size"]
        key_columns = latest["key"]
        while remaining and remaining[-1]["size"] <= 2 * size:
            to_compact.insert(0, remaining.pop())
            size += to_compact[0]["size"]
        if (
            not remaining
            and self._scan(name, list(self.parts(name).values())).count() <= 2 * size
        ):
            self.replace({name: self.read(name).orderBy(*key_columns)})
        elif len(to_compact) > 1:
            df = self._patched(name, self._scan(name, []), to_compact).orderBy(
                *key_columns
            )
            keys_df = self._patched_keys(name, to_compact).distinct()
            patch = {
                "key": key_columns,
                "keys": self._write(name, keys_df),
                "rows": self._write(name, df),
                "size": size,
            }
            self._tables[name]["patches"] = [*remaining, patch]

    def _schema(self, name: str) -> StructType:
        if name not in self:
            raise LookupError(
                f"{self.root} has no table {name!r}, only {sorted(self._tables)}"
            )
        return StructType.fromJson(self._tables[name]["schema"])

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        schema = self._schema(name)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        path = f"{_DATA_DIR}/{name}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{path}")
        return path

    def _write_parts(self, name: str, df: DataFrame) -> dict[str, str]:
        path = self._write(name, df, _PARTITION_COLUMN)
        partition_dirs = (
            entry
            for entry in self._folder.names(path)
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {entry.partition("=")[2]: f"{path}/{entry}" for entry in partition_dirs}

    def _stored_parts(self, name: str) -> dict[str, str]:
        return self._tables.get(name, {}).get("parts", {})

    def _add_part(self, name: str, schema: StructType, path: str | None) -> None:
        self._record(
            name, schema, self._stored_parts(name) | ({path: path} if path else {})
        )

    def _record(
        self, name: str, schema: StructType, partitions: dict[str, str]
    ) -> None:
        self._tables[name] = {"schema": schema.jsonValue(), "parts": partitions}


def publish_tables(
    spark: SparkSession, output_dir: str | None, tables: Mapping[str, DataFrame]
) -> Warehouse:
    """Replace the given tables in an output directory and publish them atomically."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace(tables)
    warehouse.publish()
    return warehouse


def publish_table(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    """Replace and publish one table in an output directory, then read it back."""
    return publish_tables(df.sparkSession, output_dir, {name: df}).read(name)
