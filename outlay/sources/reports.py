"""Read CSV expense reports whose headers differ from file to file.

Spark's CSV reader applies one schema to all files by position, so each file's header is read first.
A single pass then parses all lines into positional fields, which are mapped to columns using that file's
header. Large files are read in parallel splits. Data lines are not shuffled as long as the headers are
small enough to broadcast, which holds up to a few hundred thousand files.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    first,
    from_csv,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from outlay.columns import BRONZE_COLUMNS, DELIVERED, RAW_COLUMNS, YEAR
from outlay.functions.csv_text import header_names
from outlay.functions.text import is_blank
from outlay.functions.years import Years, isin_null_safe, report_year
from outlay.scale.joins import Lookup, join_lookups
from outlay.scale.scratch import materialize
from outlay.sources.landing import (
    LANDED_REPORT_PATTERN,
    extract_landed_year,
    get_landing_folders,
    with_landed_paths,
)

log = logging.getLogger(__name__)

# A report is a .csv file (optionally compressed) or a *.csv folder of part files that each have a header.
_CSV_PART_FILE_PATTERN = r"(?i)(?<=\.csv)/[^/]+$"
_REPORT_FILE_PATTERN = rf"{_CSV_PART_FILE_PATTERN}|\.csv(\.(gz|gzip|bz2|deflate|zst|zstd|lz4|snappy))?$|{LANDED_REPORT_PATTERN}"
_UNSUPPORTED_ARCHIVE_PATTERN = (
    r"(?i)\.csv\.(zip|7z|rar|xz|lzma|lzo|br|z|tgz|tar(\.\w+)?)$"
)
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}
REPORT_READ_OPTIONS = _RECURSIVE_READ_OPTIONS | {
    "pathGlobFilter": "{*.[cC][sS][vV]*,part-*}"
}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# The lower 33 bits of monotonically_increasing_id() are the row index within the partition.
_ROW_INDEX_MASK = 2**33 - 1


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def escape_glob_path(path: Column) -> Column:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return regexp_replace(path, r"[\\*?\[\]{}]", r"\\$0")


def get_report_path(file_path: Column) -> Column:
    """Return the path of the report that a physical file belongs to. Does not apply to landed files."""
    return percent_decode(regexp_replace(file_path, _CSV_PART_FILE_PATTERN, ""))


def get_ingestion_timestamp() -> Column:
    """Return the current UTC timestamp as a literal, so every action on a load sees the same value."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _build_lineage_columns(path: Column, year: int | None) -> dict[str, Column]:
    return {
        "source_file": substring_index(path, "/", -1),
        YEAR: report_year(path) if year is None else lit(year),
    }


def _extract_file_year(file_path: Column) -> Column:
    return when(
        file_path.rlike(LANDED_REPORT_PATTERN), extract_landed_year(file_path)
    ).otherwise(report_year(get_report_path(file_path)))


def _build_year_path_filter(years: Years | None) -> Column:
    """Build a path predicate that lets Spark prune files from other years without opening them.

    Spark re-evaluates it on every line, so it is kept cheap and allows some false positives.
    """
    if years is None:
        return lit(True)
    file_path = col("_metadata.file_path")
    predicates = [
        file_path.contains(f"{year:04d}") for year in years if year is not None
    ]
    if None in years:
        predicates.append(_extract_file_year(file_path).isNull())
    return reduce(or_, predicates, lit(False))


@lru_cache(maxsize=8)
def _clone_session(
    spark: SparkSession, conf_items: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a cached clone of the session with the given configuration.

    Spark never frees a session that has observed a write, so a stream must not create one per micro-batch.
    """
    session = spark.newSession()
    for key, value in conf_items - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _get_split_per_partition_session(
    spark: SparkSession, split_bytes: str
) -> SparkSession:
    """Return a cloned session in which each file scan partition is a single split of a single file."""
    split_conf = dict.fromkeys(
        [_MAX_PARTITION_BYTES_KEY, "spark.sql.files.openCostInBytes"], split_bytes
    )
    return _clone_session(spark, frozenset((spark.conf.getAll | split_conf).items()))


def _read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    options: Mapping[str, str],
    years: Years | None,
) -> DataFrame:
    """Read lines as ``file``, ``split_start``, ``line_text`` and ``seen``, an ID that increases in read order."""
    return (
        spark.read.schema("value string")
        .options(**options)
        .text(list(paths))
        .filter(_build_year_path_filter(years))
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
            monotonically_increasing_id().alias("seen"),
        )
    )


def _take_first_lines(lines_df: DataFrame) -> DataFrame:
    """Return the first line of each file without scanning the rest.

    Uses the per-partition ``LocalLimit`` node of the ``limit`` plan, which the DataFrame API does not expose.
    """
    spark = lines_df.sparkSession
    local_limit_plan = lines_df.limit(1)._jdf.queryExecution().analyzed().child()
    first_lines_jdf = getattr(
        spark._jvm, "org.apache.spark.sql.classic.Dataset"
    ).ofRows(spark._jsparkSession, local_limit_plan)
    return DataFrame(first_lines_jdf, spark).filter("split_start = 0").hint("rebalance")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each physical report file as rows of ``file_path``, 1-based ``line_no`` and ``line_text``.

    Line numbers are derived from the read order within each split, which avoids sorting the lines.
    """
    lines_df = materialize(
        _read_lines(spark, [folder], REPORT_READ_OPTIONS, years=None)
    ).rows
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split_start")
    )
    # Match on an aggregate so the regex runs once per split instead of once per line.
    is_report = first("file").rlike(_REPORT_FILE_PATTERN).alias("is_report")
    split_offsets = materialize(
        lines_df.groupBy("file", "split_start")
        .agg(count("*").alias("lines"), F.max("seen").alias("last_seen"), is_report)
        .filter("is_report")
        .withColumns(
            {
                "offset": last_line_no - col("last_seen"),
                "file_path": percent_decode(col("file")),
            }
        )
    )
    joined_df = join_lookups(
        lines_df, Lookup(split_offsets, ["file", "split_start"], bulky_rows=True)
    )
    return joined_df.selectExpr("file_path", "seen + offset AS line_no", "line_text")


class ReportFiles:
    """A fixed set of report files and their headers. Files that arrive later are not included."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        landing_folders: Sequence[str],
        years: Years | None = None,
        any_name: bool = False,
    ):
        """Discover reports at or under ``paths``, resolving landed ones via the manifests in ``landing_folders``.

        Raises ``ValueError`` if a report is in an archive format that Spark cannot read. Other files that
        match the glob filter but not the report name pattern are skipped with a warning.
        """
        self._spark = spark
        self._scan = (
            paths,
            _RECURSIVE_READ_OPTIONS if any_name else REPORT_READ_OPTIONS,
            years,
        )
        file_path = col("file")
        is_report = lit(any_name) | file_path.rlike(_REPORT_FILE_PATTERN)
        is_unsupported_archive = file_path.rlike(_UNSUPPORTED_ARCHIVE_PATTERN)
        unsplit_lines_df = _read_lines(
            _get_split_per_partition_session(spark, "1t"), *self._scan
        )
        header_lines = materialize(
            with_landed_paths(_take_first_lines(unsplit_lines_df), landing_folders)
            .filter(
                lit(True)
                if years is None
                else isin_null_safe(_extract_file_year(file_path), years)
            )
            .select(
                file_path,
                coalesce("landed_path", get_report_path(file_path)).alias("file_path"),
                "line_text",
            ),
            width=F.max(size(header_names(col("line_text")))),
            packed=F.min(when(is_unsupported_archive, file_path)),
            ignored=count_if(~is_report),
            first_ignored=F.min(when(~is_report, file_path)),
        )
        if header_lines.metrics["packed"]:
            raise ValueError(
                f"Spark cannot read {header_lines.metrics['packed']}; unpack it or compress it with gzip"
            )
        if header_lines.metrics["ignored"]:
            log.warning(
                "%(ignored)d files are not taken for reports, such as %(first_ignored)s",
                header_lines.metrics,
            )
        self._found = header_lines.narrowed(header_lines.rows.filter(is_report))

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, years: Years | None = None
    ) -> "ReportFiles":
        """Discover reports recursively under a folder, optionally filtered by report year."""
        return cls(spark, [folder], [folder], years)

    @classmethod
    def named(cls, spark: SparkSession, paths: Sequence[str]) -> "ReportFiles":
        """Load reports from explicit paths, bypassing the report name pattern. Paths are deduplicated."""
        paths = list(dict.fromkeys(path.rstrip("/") for path in paths))
        if hidden_paths := [
            path for path in paths if path.rpartition("/")[2].startswith(("_", "."))
        ]:
            raise ValueError(
                f"Spark does not read files that are named like {hidden_paths[0]}"
            )
        return cls(spark, paths, get_landing_folders(paths), any_name=True)

    def headers(self) -> DataFrame:
        """Return one row per physical ``file``, with its report's ``file_path`` and its column ``names``."""
        return self._found.rows.select(
            "file", "file_path", header_names(col("line_text")).alias("names")
        )

    def records(self) -> DataFrame:
        """Return one row per data line, with its physical ``file`` and ``fields`` (null if empty or missing).

        Only lines from files listed by ``headers`` belong to this file set.
        """
        line_text = col("line_text")
        field_indices = range(self._found.metrics["width"] or 1)
        is_header = (col("split_start") == 0) & (
            col("seen").bitwiseAND(_ROW_INDEX_MASK) == 0
        )
        schema_ddl = ", ".join(f"field_{index} string" for index in field_indices)
        # Most lines have no quotes, and splitting those is several times faster than parsing them.
        parsed_fields = when(
            line_text.contains('"'), from_csv(line_text, schema_ddl, {"escape": '"'})
        ).alias("parsed")
        split_fields = when(~line_text.contains('"'), split(line_text, ",")).alias(
            "split"
        )
        fields = (
            coalesce(get("split", index), f"parsed.field_{index}")
            for index in field_indices
        )
        return (
            _read_lines(
                _get_split_per_partition_session(
                    self._spark, self._spark.conf.get(_MAX_PARTITION_BYTES_KEY)
                ),
                *self._scan,
            )
            .filter(~is_header & ~is_blank(line_text))
            .select("file", parsed_fields, split_fields)
            .select(
                "file",
                array(*(when(field != "", field) for field in fields)).alias("fields"),
            )
        )

    def bronze_rows(
        self, year: int | None = None, with_delivered: bool = False
    ) -> DataFrame:
        """Return the records as raw strings in the bronze schema, all with the same ingestion timestamp.

        ``year`` overrides the year in the file names. ``with_delivered`` adds a ``delivered`` column with
        the ``name`` and ``value`` of every column in the source header, including unrecognized ones.
        """
        known_columns = (*RAW_COLUMNS, "quantity")
        lowercase_names = transform("names", lambda name: lower(name))
        column_positions_df = self.headers().select(
            "file",
            "names",
            *(
                (array_position(lowercase_names, name) - 1)
                .cast("int")
                .alias(f"{name}_at")
                for name in known_columns
            ),
            *(
                value.alias(name)
                for name, value in _build_lineage_columns(
                    col("file_path"), year
                ).items()
            ),
        )
        column_exprs = {name: get("fields", f"{name}_at") for name in known_columns}
        column_exprs["quanitity"] = coalesce(
            column_exprs["quanitity"], column_exprs.pop("quantity")
        )
        source_fields = transform(
            "names",
            lambda name, index: struct(
                name.alias("name"), get("fields", index).alias("value")
            ),
        )
        return (
            join_lookups(
                self.records(),
                Lookup(
                    self._found.narrowed(column_positions_df), ["file"], bulky_rows=True
                ),
            )
            .withColumns(
                {**column_exprs, "ingestion_timestamp": get_ingestion_timestamp()}
            )
            .select(*BRONZE_COLUMNS, *[source_fields.alias(DELIVERED)] * with_delivered)
        )


def read_reports(
    spark: SparkSession, folder: str, years: Years | None = None
) -> DataFrame:
    """Read all reports under a folder as raw strings in the bronze schema."""
    return ReportFiles.in_folder(spark, folder, years).bronze_rows()


def read_typed_report(
    spark: SparkSession, path: str, year: int | None = None
) -> DataFrame:
    """Read a single report with its source column names and an inferred schema.

    Inferred types vary between files and are normalized by ``clean_expenses``. ``year`` overrides the
    year in the file name.
    """
    lineage_columns = _build_lineage_columns(
        get_report_path(col("_metadata.file_path")), year
    )
    report_df = spark.read.csv(path, header=True, inferSchema=True, escape='"')
    return report_df.withColumns(
        {**lineage_columns, "ingestion_timestamp": get_ingestion_timestamp()}
    )
