"""Access to the tables in a lake's bronze, silver and gold layers."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

from outlay.columns import YEAR
from outlay.config import LakeConfig
from outlay.files import qualify_path
from outlay.scale.scratch import create_scratch_folder, get_shared_root
from outlay.sources.schemas import CatalogSchema
from outlay.sources.tables import Table

BY_YEAR = (YEAR,)


@dataclass(frozen=True)
class Lake:
    """A medallion data lake with raw data in bronze, cleaned data in silver and aggregates in gold.

    Tables are partitioned by report year by default, so one year can be read or overwritten
    without touching the others.
    """

    spark: SparkSession
    config: LakeConfig = LakeConfig()

    @classmethod
    def open(cls, spark: SparkSession, config: LakeConfig) -> "Lake":
        """Open a lake and restore tables that earlier sessions wrote to its location, with or without a metastore."""
        lake = cls(spark, config)
        for schema_name in (
            config.bronze_schema,
            config.silver_schema,
            config.gold_schema,
        ):
            lake._schema(schema_name).reopen()
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession, **config_overrides) -> "Lake":
        """Create an empty temporary lake with unique schema names. Its files last until the application exits."""
        prefix = f"scratch_{uuid4().hex[:12]}"
        config = LakeConfig(
            bronze_schema=f"{prefix}_bronze",
            silver_schema=f"{prefix}_silver",
            gold_schema=f"{prefix}_gold",
            location=create_scratch_folder(spark, "lake"),
            **config_overrides,
        )
        return cls(spark, config)

    @property
    def input_folder(self) -> str:
        if not self.config.input_folder:
            raise ValueError("the lake's configuration names no input_folder")
        return self.config.input_folder

    def bronze(
        self, name: str = "expenses", partition_by: tuple[str, ...] = BY_YEAR
    ) -> Table:
        """Return a bronze table, by default the raw expenses."""
        return self._table(self.config.bronze_schema, name, partition_by)

    def silver(
        self, name: str = "expenses", partition_by: tuple[str, ...] = BY_YEAR
    ) -> Table:
        """Return a silver table, by default the cleaned expenses."""
        return self._table(self.config.silver_schema, name, partition_by)

    def gold(self, name: str, partition_by: tuple[str, ...] = BY_YEAR) -> Table:
        """Return a gold table."""
        return self._table(self.config.gold_schema, name, partition_by)

    def checkpoint_for(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        checkpoint_root = (
            self.config.checkpoint_folder
            or f"{self._location or get_shared_root(self.spark)}/streams"
        )
        return (
            f"{checkpoint_root}/{table.schema.catalog}.{table.schema.name}.{table.name}"
        )

    @cached_property
    def _location(self) -> str | None:
        """The fully qualified location, since the catalog resolves relative paths against its warehouse directory."""
        return self.config.location and qualify_path(self.spark, self.config.location)

    def _schema(self, name: str) -> CatalogSchema:
        return CatalogSchema(
            self.spark,
            self.config.catalog,
            name,
            self._location and f"{self._location}/{name}",
        )

    def _table(
        self, schema_name: str, name: str, partition_by: tuple[str, ...]
    ) -> Table:
        return Table(
            self._schema(schema_name), name, self.config.table_format, partition_by
        )
