"""Lossless CSV export of cleaned expenses, partitioned by report year.

Files follow RFC 4180: null is written as an empty field and an empty string as ``""``.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outlay.columns import YEAR
from outlay.files import count_files, count_matches

# Values may contain newlines, so files are not splittable and must be small enough for a single task.
ROWS_PER_FILE = 500_000

# Files that a completed or interrupted export leaves in its output folder.
_PART_FILE_GLOB = f"{YEAR}=*/part-*.csv"
_EXPORT_FILE_GLOBS = (
    "_SUCCESS",
    _PART_FILE_GLOB,
    f"_temporary/*/*/{_PART_FILE_GLOB}",
    f"_temporary/*/_temporary/*/{_PART_FILE_GLOB}",
)
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_by_year(df: DataFrame, folder: str) -> None:
    """Write CSV partitioned by year, overwriting any previous export. Fail if the folder contains other files."""
    spark = df.sparkSession
    if count_files(spark, folder) != sum(
        count_matches(spark, folder, pattern) for pattern in _EXPORT_FILE_GLOBS
    ):
        raise FileExistsError(
            f"{folder} is not an earlier export: it holds other files"
        )
    writer = df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
    )
    writer.partitionBy(YEAR).csv(folder, mode="overwrite")


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export with the given schema. Malformed records fail the read instead of producing nulls."""
    # Spark reads any field equal to nullValue as null, so use a sentinel that cannot occur in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex
    )
    return reader.schema(schema).csv(folder).select(*schema.names)
