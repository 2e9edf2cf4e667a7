"""Catalog table operations: overwrite, append, replace partitions, upsert and verify.

Plain file formats are not transactional. A write that cannot simply be retried from its source goes to a
staging table first, which is renamed on completion and only then swapped in. A failure before the rename
leaves the existing data intact. After the rename, the staged data is retained until the swap completes,
and the next write or ``Table.repair`` finishes an interrupted swap.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit
from pyspark.sql.types import StructType

from outlay.columns import OPTIONAL_COLUMNS, YEAR
from outlay.files import list_child_names, move
from outlay.functions.years import Years, in_years, isin_null_safe
from outlay.scale.scratch import Stored, materialize
from outlay.sources.schemas import (
    PLAIN_FORMATS,
    TableDefinition,
    CatalogSchema,
    quote_identifier,
)

log = logging.getLogger(__name__)

SAMPLE_SIZE = 5
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Staging table suffixes: write in progress, ready to replace the table, ready to replace partitions.
_DRAFT = "__draft"
_SUCCESSOR = "__successor"
_PATCH = "__patch"

Partition = tuple[int | None, ...]


class SchemaMismatchError(ValueError):
    """Raised when a write does not match the target table's columns or partitioning."""


class IncompleteWriteError(RuntimeError):
    """Raised when a table is read before its staged data has been fully swapped in."""


@dataclass(frozen=True)
class VerificationResult:
    """The row count and sample rows read back from a table."""

    table: str
    row_count: int
    sample: list[Row]


@dataclass(frozen=True)
class Table:
    """A handle to a catalog table that may not exist yet. All writes resolve columns by name.

    Partition columns must contain integers, such as report years.
    """

    schema: CatalogSchema
    name: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        return self.schema.spark

    @property
    def full_name(self) -> str:
        return self.schema.table_name(self.name)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name)

    def read(self, years: Years | None = None) -> DataFrame:
        """Read the table, optionally filtered by report year."""
        if self._staging(_SUCCESSOR).exists() or self._staging(_PATCH).exists():
            raise IncompleteWriteError(
                f"a write to {self.full_name} is not finished; if it was stopped, repair the table"
            )
        df = self.spark.table(self.full_name)
        return df if years is None else df.filter(in_years(years))

    def as_stored(self) -> "Table":
        """Return a copy of this handle with the partition columns registered in the catalog."""
        describe_lines = [
            row["col_name"]
            for row in self.spark.sql(f"DESCRIBE TABLE {self.full_name}").collect()
        ]
        partition_section = dropwhile(
            lambda line: line != "# Partition Information", describe_lines
        )
        return replace(
            self,
            partition_by=tuple(
                line for line in partition_section if line and not line.startswith("#")
            ),
        )

    def partitions(self) -> list[Partition]:
        """Return the values of every partition registered in the catalog."""
        return list(self._partition_folders())

    def prepare(self, source_schema: StructType) -> StructType:
        """Create the table from ``source_schema`` or validate that it is compatible, and return the table schema.

        The source may omit ``OPTIONAL_COLUMNS``. New optional columns are added without rewriting the table.
        """
        if not self.repair().exists():
            self._create(source_schema)
            return self.spark.table(self.full_name).schema
        table_schema = self.spark.table(self.full_name).schema
        table_columns, source_columns = (
            {name.lower() for name in schema.names}
            for schema in (table_schema, source_schema)
        )
        if (table_columns ^ source_columns) - OPTIONAL_COLUMNS:
            raise SchemaMismatchError(
                f"rows for {self.full_name} lack the columns {sorted(table_columns - source_columns)} "
                f"and have the unknown columns {sorted(source_columns - table_columns)}"
            )
        if (partition_columns := self.as_stored().partition_by) != self.partition_by:
            raise SchemaMismatchError(
                f"{self.full_name} is partitioned by {partition_columns}, not by {self.partition_by}"
            )
        for name in source_columns - table_columns:
            self._alter(
                f"ADD COLUMN {quote_identifier(name)} {source_schema[name].dataType.simpleString()}"
            )
            self.schema.record(
                self.name,
                self._definition(
                    table_schema := self.spark.table(self.full_name).schema
                ),
            )
        return table_schema

    def attach(self, path: str) -> "Table":
        """Register the files at ``path`` as an external table without copying them."""
        self.schema.create()
        self.spark.catalog.createTable(self.full_name, path=path, source=self.format)
        if self._is_plain and self.as_stored().partition_by:
            self.spark.catalog.recoverPartitions(self.full_name)
        return self

    def overwrite(self, rows: DataFrame) -> int:
        """Atomically overwrite the table's data and schema, and return the new row count."""
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("rows"))
        if not self._is_plain:
            self.schema.create()
            writer = rows.write.option("overwriteSchema", True)
            writer.saveAsTable(
                self.full_name, self.format, "overwrite", list(self.partition_by)
            )
            self.schema.record(self.name, self._definition(rows.schema))
        elif self.repair().exists():
            self._draft_of(rows, rows.schema)._rename_to(self._staging(_SUCCESSOR))
            self.repair()
        else:
            self._create_from(rows, rows.schema)
        return self._report(observation.get["rows"])

    def insert(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        _conform_to_schema(rows, self.prepare(rows.schema)).write.insertInto(
            self.full_name
        )
        self._refresh()

    def append(self, rows: DataFrame) -> int:
        """Append rows to the table and return its new row count."""
        self.insert(rows)
        return self.count()

    def replace_partitions(self, rows: DataFrame) -> list[int | None]:
        """Dynamically overwrite the partitions present in ``rows``, leaving all others untouched.

        Returns the written values of the first partition column. An interrupted write must be retried, so
        use ``rewrite_partitions`` instead when ``rows`` is derived from this table.
        """
        observation = Observation()
        rows = _conform_to_schema(rows, self.prepare(rows.schema)).observe(
            observation, self._partition_values().alias("values")
        )
        if self._is_plain:
            # Only SQL honours the mode per statement; the DataFrame writer would truncate the whole table.
            statement = f"INSERT OVERWRITE TABLE {self.full_name} WITH ('partitionOverwriteMode' = 'dynamic')"
            rows.sparkSession.sql(statement + " SELECT * FROM {rows}", rows=rows)
        else:
            rows.writeTo(self.full_name).overwritePartitions()
        self._refresh()
        return sorted(
            (value for (value,) in observation.get["values"]), key=_nulls_last_key
        )

    def rewrite_partitions(
        self, rows: DataFrame, emptied: Collection[Partition] = ()
    ) -> None:
        """Overwrite partitions like ``replace_partitions``, without losing or duplicating rows if interrupted.

        Partitions listed in ``emptied`` are cleared even if ``rows`` contains no data for them.
        """
        table_schema = self.prepare(rows.schema)
        if self._is_plain:
            if self._detail("Type") != "MANAGED":
                raise PermissionError(
                    f"the files of {self.full_name} were attached and are not the lake's to replace"
                )
            staging_table = self._draft_of(rows, table_schema)
            if emptied:
                staging_table._alter(
                    "ADD IF NOT EXISTS " + " ".join(map(self._clause, emptied))
                )
            staging_table._rename_to(self._staging(_PATCH))
            self.repair()
        else:
            partition_key = array(*self.partition_by).cast("array<long>")
            materialized = materialize(
                _conform_to_schema(rows, table_schema),
                filled=collect_set(partition_key),
            )
            affected_partitions = [
                lit(list(partition)).cast("array<long>")
                for partition in [*materialized.metrics["filled"], *emptied]
            ]
            materialized.rows.writeTo(self.full_name).overwrite(
                partition_key.isin(affected_partitions)
            )

    def store(self, rows: DataFrame, years: Years | None = None) -> "Table":
        """Overwrite the given report years with ``rows``, or the whole table if ``years`` is None."""
        if years is None:
            self.overwrite(rows)
        elif self._is_plain:
            for year in set(years) - set(
                self.replace_partitions(rows.filter(in_years(years)))
            ):
                self._alter(f"DROP IF EXISTS {self._clause((year,))}")
        else:
            rows = _conform_to_schema(
                rows.filter(in_years(years)), self.prepare(rows.schema)
            )
            rows.writeTo(self.full_name).overwrite(in_years(years))
        return self

    def upsert(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame, Stored], DataFrame]
    ) -> None:
        """Atomically replace the affected partitions with ``merge_fn(existing rows, materialized changes)``."""
        if not self.repair().exists():
            self._create(changes_df.schema)
        materialized = materialize(changes_df, partitions=self._partition_values())
        if affected_partitions := [
            value for (value,) in materialized.metrics["partitions"]
        ]:
            self.rewrite_partitions(
                merge_fn(
                    self.read().filter(
                        isin_null_safe(col(self.partition_by[0]), affected_partitions)
                    ),
                    materialized,
                )
            )
        materialized.discard()

    def repair(self) -> "Table":
        """Complete any pending swap of fully staged data. Only the table's single writer may call this."""
        if (replacement_table := self._staging(_SUCCESSOR)).exists():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")
            replacement_table._rename_to(self)
            if self.as_stored().partition_by:
                self._sync_partitions()
        if (patch_table := self._staging(_PATCH)).exists():
            self.as_stored()._take_partitions_of(patch_table)
        return self

    def year_view(self, year: int | None) -> "Table":
        """Create or replace a view of one report year, such as ``expenses_2024``."""
        suffix = "undated" if year is None else str(year).replace("-", "minus_")
        view = replace(self, name=f"{self.name}_{suffix}", partition_by=())
        query = (
            f"SELECT * FROM {self.full_name} WHERE {YEAR} <=> {_to_sql_literal(year)}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view.full_name} WITH SCHEMA EVOLUTION AS {query}"
        )
        return view

    def count(self) -> int:
        """Log and return the table's row count."""
        return self._report(self.read().count())

    def count_by_year(self, years: Years | None = None) -> dict[int | None, int]:
        """Log and return the row count for each report year."""
        counts = dict(
            sorted(
                self.read(years).groupBy(YEAR).count().collect(),
                key=lambda row: _nulls_last_key(row[0]),
            )
        )
        log.info(
            "%s holds %d rows, by report year: %s",
            self.full_name,
            sum(counts.values()),
            counts,
        )
        return counts

    def verify(self, sample_size: int = SAMPLE_SIZE) -> VerificationResult:
        """Read the table back and return its row count and up to ``sample_size`` rows."""
        df = self.read()
        result = VerificationResult(
            self.full_name, self._report(df.count()), df.take(sample_size)
        )
        for row in result.sample:
            log.info("%s sample: %s", self.full_name, row)
        return result

    @property
    def _is_plain(self) -> bool:
        return self.format in PLAIN_FORMATS

    def _definition(self, table_schema: StructType) -> TableDefinition:
        columns = {field.name: field.dataType.simpleString() for field in table_schema}
        return TableDefinition(self.format, columns, self.partition_by)

    def _create(self, table_schema: StructType) -> None:
        self.schema.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} {self._definition(table_schema).sql()}"
        )
        self.schema.record(self.name, self._definition(table_schema))

    def _create_from(self, rows: DataFrame, table_schema: StructType) -> None:
        self._create(table_schema)
        _conform_to_schema(
            rows, self.spark.table(self.full_name).schema
        ).write.insertInto(self.full_name)
        self._refresh()

    def _staging(self, suffix: str) -> "Table":
        return replace(self, name=self.name + suffix)

    def _draft_of(self, rows: DataFrame, table_schema: StructType) -> "Table":
        staging_table = self._staging(_DRAFT)
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_table.full_name}")
        staging_table._create_from(rows, table_schema)
        return staging_table

    def _take_partitions_of(self, patch_table: "Table") -> None:
        """Move the staged partitions into this table.

        Safe to retry after any failure, since a partition is only removed from ``patch_table`` by being moved here.
        """
        patch_table._sync_partitions()
        source_path = patch_table._detail("Location")
        target_path = self._detail("Location")
        if folders := patch_table._partition_folders():
            self._sync_partitions()
            self._alter("DROP IF EXISTS " + ", ".join(map(self._clause, folders)))
        for folder in folders.values():
            if list_child_names(self.spark, f"{source_path}/{folder}"):
                move(self.spark, f"{source_path}/{folder}", f"{target_path}/{folder}")
        self._sync_partitions()
        self.spark.sql(f"DROP TABLE {patch_table.full_name}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.full_name} {clause}")

    def _rename_to(self, target_table: "Table") -> None:
        self._alter(
            f"RENAME TO {quote_identifier(self.schema.name, target_table.name)}"
        )

    def _sync_partitions(self) -> None:
        self.spark.sql(f"REPAIR TABLE {self.full_name} SYNC PARTITIONS")

    def _detail(self, label: str) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name}").collect()
        return {name: value for name, value, _ in details}[label]

    def _partition_folders(self) -> dict[Partition, str]:
        def parse_partition_value(segment: str) -> int | None:
            raw_value = segment.partition("=")[2]
            return None if raw_value == _NULL_PARTITION else int(raw_value)

        folders = self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()
        return {
            tuple(map(parse_partition_value, folder.split("/"))): folder
            for (folder,) in folders
        }

    def _clause(self, partition: Partition) -> str:
        assignments = (
            f"{quote_identifier(name)} = {_to_sql_literal(value)}"
            for name, value in zip(self.partition_by, partition)
        )
        return f"PARTITION ({', '.join(assignments)})"

    def _partition_values(self) -> Column:
        """Aggregate the first partition column's distinct values, wrapping each in an array to preserve nulls."""
        return collect_set(array(self.partition_by[0]))

    def _refresh(self) -> None:
        """Invalidate cached file listings, since a streaming micro-batch writes through a separate session."""
        self.spark.catalog.refreshTable(self.full_name)

    def _report(self, row_count: int) -> int:
        log.info("%s holds %d rows", self.full_name, row_count)
        return row_count


def _conform_to_schema(rows: DataFrame, table_schema: StructType) -> DataFrame:
    """Select the schema's columns in order, filling missing columns with nulls."""
    source_columns = {name.lower() for name in rows.columns}
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in table_schema
        if field.name.lower() not in source_columns
    }
    return (rows.withColumns(missing_columns) if missing_columns else rows).selectExpr(
        *map(quote_identifier, table_schema.names)
    )


def _to_sql_literal(value: int | None) -> str:
    return "NULL" if value is None else f"{value:d}"


def _nulls_last_key(value: int | None) -> tuple[bool, int]:
    return value is None, value or 0


def get_partition_values(rows: DataFrame, partition_column: str) -> list[int | None]:
    """Return a partition column's distinct values, such as report years, sorted ascending with nulls last."""
    return sorted(
        (row[0] for row in rows.select(partition_column).distinct().collect()),
        key=_nulls_last_key,
    )
