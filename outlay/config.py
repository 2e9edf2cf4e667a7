"""Lake configuration: catalog and schema names, storage locations and cleaning rules."""

from dataclasses import dataclass

from outlay.functions.dates import ISO_DATE


@dataclass(frozen=True)
class CleaningRules:
    """Rules for parsing raw values. Dates are parsed with the first matching format in ``date_formats``."""

    date_formats: tuple[str, ...] = (ISO_DATE,)
    missing_remark: str = "N/A"
    blank_remarks_are_missing: bool = False

    def __post_init__(self) -> None:
        if not self.date_formats:
            raise ValueError("at least one date format is needed")


@dataclass(frozen=True)
class LakeConfig:
    """Input and storage settings for a lake.

    ``location`` is the root folder for schemas and tables; if unset, the catalog's default is
    used. ``checkpoint_folder`` holds streaming checkpoints; if unset, they are stored under
    ``location``, falling back to ``spark.checkpoint.dir``.
    """

    input_folder: str | None = None
    catalog: str = "spark_catalog"
    bronze_schema: str = "bronze"
    silver_schema: str = "silver"
    gold_schema: str = "gold"
    table_format: str = "parquet"
    location: str | None = None
    checkpoint_folder: str | None = None
    cleaning: CleaningRules = CleaningRules()
