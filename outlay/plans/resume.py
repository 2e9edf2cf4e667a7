"""A checkpointed pipeline run that can resume after an interruption at any point.

A step processes one report year of one layer. It is recorded in a progress table only after its write
commits, and every write overwrites whole years. An interrupted step is therefore safe to retry,
and a completed step is never rewritten. Years absent from the input are untouched.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from outlay.plans import gold
from outlay.plans.layers import Publisher
from outlay.plans.silver import write_silver
from outlay.sources.lake import Lake

log = logging.getLogger(__name__)


class ResumableRun:
    """A pipeline run identified by ``name``. All progress between calls is persisted in the lake."""

    def __init__(self, lake: Lake, name: str, publish: Publisher = gold.publish_gold):
        self._lake, self._name = lake, name
        self._progress = lake.bronze("run_progress", partition_by=())
        self._builders = {"silver": write_silver, "gold": publish}

    def advance(
        self, bronze_df: DataFrame | None = None, max_steps: int | None = None
    ) -> bool:
        """Run the pending steps and return whether the run is complete.

        ``bronze_df`` is required only until bronze is written. ``max_steps`` limits the silver and
        gold steps in this call, so a long backfill can be split across maintenance windows.
        """
        completed = self.finished_years()
        if "bronze" not in completed:
            if bronze_df is None:
                raise ValueError(
                    f"run {self._name!r} has not stored bronze yet and needs its input rows"
                )
            completed["bronze"] = self._lake.bronze().replace_partitions(bronze_df)
            self._record("bronze", completed["bronze"])

        for layer, build in self._builders.items():
            pending_years = [
                year
                for year in completed["bronze"]
                if year not in completed.get(layer, [])
            ]
            years = pending_years[:max_steps]
            if years or not (pending_years or layer in completed):
                build(self._lake, years)
                self._record(layer, years)
            if years != pending_years:
                return False
            if max_steps is not None:
                max_steps -= len(years)
        return True

    def finished_years(self) -> dict[str, list[int | None]]:
        """Return the completed report years for each layer this run has reached."""
        completed = {}
        if self._progress.exists():
            for row in self._progress.read().filter(col("run") == self._name).collect():
                completed.setdefault(row["layer"], []).extend(row["years"])
        return completed

    def _record(self, layer: str, years: list[int | None]) -> None:
        progress_df = self._lake.spark.range(1, numPartitions=1).select(
            lit(self._name).alias("run"),
            lit(layer).alias("layer"),
            lit(years).cast("array<int>").alias("years"),
        )
        self._progress.insert(progress_df)
        log.info("run %s finished %s for the report years %s", self._name, layer, years)
