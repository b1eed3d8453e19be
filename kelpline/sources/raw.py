"""Raw table sources. Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory.

A well-formed CSV export ``<name>.csv`` can be used instead. The output directory of a job that loads, merges or
repairs the state tables is also a valid data directory.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, split_part, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from kelpline.functions.text import parse_number
from kelpline.protocol import CALIFORNIA
from kelpline.sources import schemas
from kelpline.sources.catalog import identifier, quoted
from kelpline.sources.files import Folder
from kelpline.sources.warehouse import Warehouse

_CSV_EXPORT = {
    "header": "true",
    "nullValue": "NA",
    "emptyValue": "NA",
    "escape": '"',
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class RawTable:
    """A raw table's name and declared schema."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table."""
        return self._open(spark, data_dir).select(*self.schema.names)

    def _open(self, spark: SparkSession, data_dir: str) -> DataFrame:
        folder = Folder(spark, data_dir)
        if not folder.has(f"{self.name}.parquet"):
            if folder.has(f"{self.name}.csv"):
                return read_csv_export(
                    spark, f"{data_dir}/{self.name}.csv", self.schema
                )
            if self.name in (warehouse := Warehouse(spark, data_dir)):
                return warehouse.read(self.name)
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def query(self, spark: SparkSession, data_dir: str) -> str:
        """Return SQL that reads the table directly by path, so file changes are visible without a refresh."""
        folder = Folder(spark, data_dir)
        source = f"parquet.{identifier(f'{folder.root}/{self.name}.parquet')}"
        if not folder.has(f"{self.name}.parquet"):
            if folder.has(f"{self.name}.csv"):
                options = ", ".join(
                    f"{quoted(option)} = {quoted(value)}"
                    for option, value in _CSV_EXPORT.items()
                )
                csv_source = f"csv.{identifier(f'{folder.root}/{self.name}.csv')} WITH ({options})"
                source = f"{csv_source} AS export ({', '.join(self.schema.names)})"
            elif self.name in (warehouse := Warehouse(spark, data_dir)):
                source = f"({warehouse.query(self.name)})"
        columns = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        return f"SELECT {', '.join(columns)} FROM {source}"

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table's Parquet files as a stream."""
        if not Folder(spark, data_dir).has(f"{self.name}.parquet"):
            raise FileNotFoundError(f"{data_dir} has no {self.name}.parquet to follow")
        # Use a glob so the path can match a single file; otherwise the file source requires a directory.
        path = f"{data_dir}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )


class LandingZone(RawTable):
    """Uploaded files, stored either as a table with one row per file or as ``<name>/<STATE>/*.csv``.

    A file's upload_id is a hash of its state, name and content, so repeated reads can be deduplicated.
    """

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        if not Folder(spark, data_dir).has(self.name):
            return super().read_stream(spark, data_dir, files_per_batch)
        return self._files(
            spark.readStream.option("maxFilesPerTrigger", files_per_batch), data_dir
        )

    def _open(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if not Folder(spark, data_dir).has(self.name):
            return super()._open(spark, data_dir)
        return self._files(spark.read, data_dir)

    def _files(
        self, reader: DataFrameReader | DataStreamReader, data_dir: str
    ) -> DataFrame:
        read_options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{csv,CSV}"}
        files_df = reader.load(
            f"{data_dir}/{self.name}",
            "binaryFile",
            schemas.BINARY_FILES,
            **read_options,
        ).select(
            col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
            split_part("path", lit("/"), lit(-2)).alias("state"),
            split_part("path", lit("/"), lit(-1)).alias("file_name"),
            make_valid_utf8(col("content").cast("string")).alias("content"),
        )
        return files_df.select(
            xxhash64("state", "file_name", "content").alias("upload_id"), "*"
        )


ALGAE_CA = RawTable("algae_ca", schemas.OBSERVATIONS)
ALGAE_OR = RawTable("algae_or", schemas.OBSERVATIONS)
ALGAE_WA = RawTable("algae_wa", schemas.OBSERVATIONS)
ALGAE_BAJA = RawTable("algae_baja", schemas.TEXT_OBSERVATIONS)
INVERTEBRATES = RawTable("invert_counts", schemas.INVERTEBRATES)
FISH = RawTable("fish_counts", schemas.FISH)
UPDATES = RawTable("algae_updates", schemas.UPDATES)
UPLOADS = LandingZone("algae_uploads", schemas.UPLOADS)
SPECIES_LIST = RawTable("indicator_species", schemas.SPECIES_LIST)

# Source tables keyed by state code. To support a new region, add an entry to one of these mappings.
WEST_COAST = {CALIFORNIA: ALGAE_CA, "OR": ALGAE_OR, "WA": ALGAE_WA}
BAJA = {"BC": ALGAE_BAJA}


def combine_regions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union raw tables into one *observations* DataFrame with a leading ``state`` column.

    String-typed counts and distances are parsed as numbers; unparseable values become null.
    """

    def normalize_schema(state: str, df: DataFrame) -> DataFrame:
        string_columns = [
            name
            for name in schemas.MEASURE_COLUMNS
            if df.schema[name].dataType == StringType()
        ]
        if string_columns:
            df = df.withColumns(
                {name: parse_number(col(name)) for name in string_columns}
            )
        return df.select(lit(state).alias("state"), "*")

    return reduce(
        DataFrame.unionByName,
        (normalize_schema(state, df) for state, df in tables.items()),
    )


def read_observations(
    spark: SparkSession, data_dir: str, regions: Mapping[str, RawTable] = WEST_COAST
) -> DataFrame:
    """Read the observations for the given regions."""
    return combine_regions(
        {state: table.read(spark, data_dir) for state, table in regions.items()}
    )


def read_california(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations for California only."""
    return read_observations(spark, data_dir, {CALIFORNIA: ALGAE_CA})


def claim_state_tables(warehouse: Warehouse, kind: str) -> None:
    """Reserve a warehouse's state tables for one kind of job, so other kinds cannot accidentally overwrite them."""
    owner_kind = warehouse.notes.setdefault("state_tables", kind)
    if owner_kind != kind:
        raise ValueError(
            f"{warehouse.root} holds {owner_kind} state tables; write the {kind} ones to another folder"
        )


def replace_state_tables(warehouse: Warehouse, observations_df: DataFrame) -> DataFrame:
    """Write observations to one table per state, then read them back."""
    tables = {
        table.name: observations_df.filter(col("state") == state)
        for state, table in WEST_COAST.items()
    }
    warehouse.replace(tables)
    return warehouse.read_all(*tables)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType = schemas.OBSERVATIONS
) -> DataFrame:
    """Read well-formed CSV exports as a raw table, with NA as null; a malformed line fails the job.

    Files that may be malformed belong in the landing zone, whose loader quarantines bad lines instead.
    """
    return spark.read.options(**_CSV_EXPORT).csv(path, schema)
