"""Write a DataFrame of report lines back out as CSV files in a landing folder.

Source paths can have any length and character set, so each report is written to a folder named after its
year and a hash of its path, and a manifest alongside the folders records the original paths. Large reports
are split into parts, each starting with the header, so no single task has to write an entire report.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    floor,
    lit,
    lpad,
    raise_error,
    regexp_extract,
    sha2,
    when,
)

from outlay.files import exists
from outlay.functions.years import report_year
from outlay.scale.joins import Lookup, join_lookups
from outlay.scale.scratch import materialize

LINES_PER_PART = 1_000_000
_REPORT_FOLDER_PATTERN = r"/report=((\d{4}|undated)_[0-9a-f]{64})"
LANDED_REPORT_PATTERN = rf"{_REPORT_FOLDER_PATTERN}/part=[^/]+/[^/]+$"
_MANIFEST_PATH = "_landed/paths"


def extract_landed_year(file_path: Column) -> Column:
    """Extract the report year from a landed file's path."""
    return regexp_extract(file_path, LANDED_REPORT_PATTERN, 2).try_cast("int")


def get_landing_folders(paths: Sequence[str]) -> list[str]:
    """Return the distinct landing folders for the paths, ignoring paths that are not landed reports."""
    return sorted(
        {
            match[1]
            for path in paths
            if (match := re.fullmatch(f"(.*){_REPORT_FOLDER_PATTERN}", path))
        }
    )


def _read_manifests(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    manifest_paths = [
        path
        for folder in folders
        if exists(spark, path := f"{folder}/{_MANIFEST_PATH}")
    ]
    return (
        spark.read.schema("report string, landed_path string")
        .parquet(*manifest_paths)
        .distinct()
    )


def list_landed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the original path (``landed_path``) and current ``path`` of each report in a landing folder."""
    path = concat(lit(f"{folder}/report="), "report")
    return _read_manifests(spark, [folder]).select("landed_path", path.alias("path"))


def with_landed_paths(files_df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Add ``landed_path``, the original path of each ``file`` landed in the folders, or null for non-landed files."""
    file_path = col("file")
    landed_path = col("landed_path")
    missing_manifest_error = raise_error(
        concat(file_path, lit(" must be read from the folder that it was landed in"))
    )
    return (
        files_df.withColumn(
            "report", regexp_extract(file_path, LANDED_REPORT_PATTERN, 1)
        )
        .join(_read_manifests(files_df.sparkSession, folders), "report", "left")
        .select(
            *files_df.columns,
            coalesce(
                landed_path, when(col("report") != "", missing_manifest_error)
            ).alias("landed_path"),
        )
    )


def land_reports(
    lines_df: DataFrame,
    folder: str,
    partition_columns: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
    manifest_folder: str | None = None,
) -> None:
    """Append the reports in ``lines_df`` (``file_path``, ``line_no``, ``line_text``) to a folder as UTF-8.

    ``partition_columns`` lists extra columns to partition the output by, which must be constant within a
    report. If the reports will be moved and read elsewhere, set ``manifest_folder`` to that destination.
    """
    path = col("file_path")
    year = coalesce(lpad(report_year(path), 4, "0"), lit("undated"))
    report_id = concat_ws("_", year, sha2(path, 256)).alias("report")
    part_no = floor(col("line_no") / lines_per_part).alias("part")
    part_lines_df = lines_df.select(
        *partition_columns, path, part_no, "line_no", "line_text"
    )
    parts = materialize(
        part_lines_df.groupBy(path, "part")
        .agg(F.min("line_no").alias("opening_no"))
        .withColumn("line_no", F.min("opening_no").over(Window.partitionBy(path))),
        later_parts=count_if(col("opening_no") != col("line_no")),
    )
    if parts.metrics["later_parts"]:
        headerless_parts = parts.narrowed(
            parts.rows.filter("opening_no != line_no").drop("opening_no")
        )
        headers_df = join_lookups(
            part_lines_df.drop("part"),
            Lookup(headerless_parts, ["file_path", "line_no"], bulky_rows=True),
        )
        part_lines_df = part_lines_df.unionByName(headers_df)

    manifest_df = parts.rows.filter("opening_no = line_no").select(
        report_id, path.alias("landed_path")
    )
    manifest_df.write.parquet(
        f"{manifest_folder or folder}/{_MANIFEST_PATH}", mode="append"
    )
    all_partition_columns = [*partition_columns, "report", "part"]
    (
        part_lines_df.repartition(path, "part")
        .select(*partition_columns, report_id, "part", "line_no", "line_text")
        .sortWithinPartitions(*all_partition_columns, "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy(*all_partition_columns)
        .text(folder)
    )
    parts.discard()
