"""Catalog schemas and table definitions.

Without a metastore, Spark's catalog loses its table metadata when the session ends. A schema with a location
therefore writes a small definition file to each table's folder, so later sessions can restore the table.
"""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from outlay.files import list_child_names, exists, read_text, write_text
from outlay.scale.scratch import create_scratch_folder

# Plain file formats, which lack the transaction support of a table format.
PLAIN_FORMATS = ("parquet", "orc", "json", "csv", "avro")
_DEFINITION_FILE = "_definition.json"


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier, such as a column name or a qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class TableDefinition:
    """A table's format, column names and types, and partition columns."""

    format: str
    columns: dict[str, str]
    partition_by: tuple[str, ...]

    def sql(self) -> str:
        """Return the DDL that follows the table name in a CREATE TABLE statement."""
        columns_ddl = ", ".join(
            f"{quote_identifier(name)} {data_type}"
            for name, data_type in self.columns.items()
        )
        partition_ddl = ", ".join(map(quote_identifier, self.partition_by))
        return f"({columns_ddl}) USING {self.format}" + (
            f" PARTITIONED BY ({partition_ddl})" if partition_ddl else ""
        )


@dataclass(frozen=True)
class CatalogSchema:
    """A catalog schema for managed tables, created lazily at ``location`` when a table first needs it."""

    spark: SparkSession
    catalog: str
    name: str
    location: str | None = None

    @property
    def full_name(self) -> str:
        return quote_identifier(self.catalog, self.name)

    def table_name(self, name: str) -> str:
        """Return the fully qualified name of a table in this schema."""
        return f"{self.full_name}.{quote_identifier(name)}"

    def create(self) -> None:
        """Create the schema if it does not exist."""
        if self.spark.catalog.databaseExists(self.full_name):
            return
        if self._forgotten_tables():
            raise FileExistsError(
                f"{self.location} holds tables of an earlier session; use Lake.open"
            )
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.full_name}"
        if self.location:
            self.spark.sql(statement + " LOCATION {folder}", folder=self.location)
        else:
            self.spark.sql(statement)

    def record(self, name: str, definition: TableDefinition) -> None:
        """Save a table's definition alongside its data files, so it is renamed and dropped with them."""
        if self.location:
            write_text(
                self.spark, self._definition_file(name), json.dumps(asdict(definition))
            )

    def reopen(self) -> None:
        """Re-register the schema and its tables if the schema is missing from the catalog."""
        if unregistered_tables := self._forgotten_tables():
            # Spark cannot create a managed table over existing files, so create the tables in a temporary
            # location and then point them at their data.
            replace(self, location=create_scratch_folder(self.spark, "schema")).create()
            for name in unregistered_tables:
                self._restore_table(name)
            self.spark.sql(
                f"ALTER SCHEMA {self.full_name} SET LOCATION {{folder}}",
                folder=self.location,
            )

    def _definition_file(self, name: str) -> str:
        return f"{self.location}/{name.lower()}/{_DEFINITION_FILE}"

    def _forgotten_tables(self) -> list[str]:
        folders = list_child_names(self.spark, self.location) if self.location else []
        is_unregistered = folders and not self.spark.catalog.databaseExists(
            self.full_name
        )
        return [
            name
            for name in folders
            if is_unregistered and exists(self.spark, self._definition_file(name))
        ]

    def _restore_table(self, name: str) -> None:
        definition = TableDefinition(
            **json.loads(read_text(self.spark, self._definition_file(name)))
        )
        qualified_name = self.table_name(name)
        folder = f"{self.location}/{name.lower()}"
        self.spark.sql(f"CREATE TABLE {qualified_name} {definition.sql()}")
        self.spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {{folder}}", folder=folder
        )
        if (
            definition.format in PLAIN_FORMATS
            and definition.partition_by
            and list_child_names(self.spark, folder)
        ):
            self.spark.catalog.recoverPartitions(qualified_name)
