"""Register documented views and tables in the catalog so other sessions and BI tools can query them by name."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Table property holding a comma-separated list of a model's upstream sources and models.
LINEAGE_PROPERTY = "lineage"


class TableDescription(NamedTuple):
    """Catalog metadata for a table: its grain, column comments in schema order, and upstream dependencies."""

    rows: str
    columns: Mapping[str, str]
    reads: Sequence[str] = ()


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def qualified_name(spark: SparkSession, name: str) -> str:
    """Qualify a name with the current database so a temporary view cannot shadow it."""
    return f"{identifier(spark.catalog.currentDatabase())}.{identifier(name)}"


def _metadata_clauses(description: TableDescription) -> str:
    return f"COMMENT {quoted(description.rows)} TBLPROPERTIES ('{LINEAGE_PROPERTY}' = {quoted(','.join(description.reads))})"


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return 'VIEW', 'EXTERNAL' or None. Raise for a managed table, since replacing it would delete its files."""
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type not in (None, "VIEW", "EXTERNAL"):
        raise ValueError(
            f"{name} is a table that holds its own data; publish into another database"
        )
    return table_type


def publish_view(
    spark: SparkSession, name: str, query: str, description: TableDescription
) -> None:
    """Create or replace a persistent view."""
    name = qualified_name(spark, name)
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(
        f"{identifier(column)} COMMENT {quoted(comment)}"
        for column, comment in description.columns.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({columns_ddl}) {_metadata_clauses(description)} AS {query}"
    )


def publish_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    description: TableDescription,
) -> None:
    """Create or update an external Parquet table. It stays available to readers unless its schema changes."""
    name = qualified_name(spark, name)
    columns = [
        (field.name, field.dataType, description.columns[field.name])
        for field in schema
    ]
    table_type = _get_table_type(spark, name)
    existing_schema = spark.table(name).schema if table_type == "EXTERNAL" else []
    if columns == [
        (field.name, field.dataType, field.metadata.get("comment"))
        for field in existing_schema
    ]:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(location)}")
        properties = f"'comment' = {quoted(description.rows)}, '{LINEAGE_PROPERTY}' = {quoted(','.join(description.reads))}"
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties})")
        spark.catalog.refreshTable(name)
        return
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
    columns_ddl = ", ".join(
        f"{identifier(column)} {data_type.simpleString()} COMMENT {quoted(comment)}"
        for column, data_type, comment in columns
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {quoted(location)} {_metadata_clauses(description)}"
    )
